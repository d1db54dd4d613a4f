-- Every row of the six tables.
SELECT 'customers' AS table_name, customer_id AS row_id, customer_id FROM customers
UNION ALL SELECT 'subscriptions', subscription_id, customer_id FROM subscriptions
UNION ALL SELECT 'usage_data', usage_id, customer_id FROM usage_data
UNION ALL SELECT 'customer_support', support_id, customer_id FROM customer_support
UNION ALL SELECT 'payments', payment_id, customer_id FROM payments
UNION ALL SELECT 'additional_features', feature_id, customer_id FROM additional_features
