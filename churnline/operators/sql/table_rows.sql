-- The rows of the six tables in one result, from `new_customers` and the stored records `accepted`.
SELECT 'customers' AS table_name, customer_id, age, gender, location FROM new_customers
UNION ALL BY NAME
SELECT 'subscriptions' AS table_name, customer_id, plan_type, tenure_months, monthly_charges,
    billing_cycle
FROM accepted
UNION ALL BY NAME
SELECT 'usage_data' AS table_name, customer_id, total_call_minutes, data_usage_gb, num_sms_sent,
    streaming_services, roaming_usage
FROM accepted
UNION ALL BY NAME
SELECT 'customer_support' AS table_name, customer_id, customer_service_calls,
    customer_feedback_score, network_quality_score
FROM accepted
UNION ALL BY NAME
SELECT 'payments' AS table_name, customer_id, payment_method, payment_failures, discount_applied
FROM accepted
UNION ALL BY NAME
SELECT 'additional_features' AS table_name, customer_id, device_type, multiple_lines, family_plan,
    premium_support, churn
FROM accepted
