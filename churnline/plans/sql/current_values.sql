-- Each customer with their highest-id row of every child table.
SELECT *
FROM customers
LEFT JOIN ${latest_subscriptions} USING (customer_id)
LEFT JOIN (
    SELECT * FROM usage_data
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY usage_id DESC) = 1
) USING (customer_id)
LEFT JOIN (
    SELECT * FROM customer_support
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY support_id DESC) = 1
) USING (customer_id)
LEFT JOIN (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY payment_id DESC) = 1
) USING (customer_id)
LEFT JOIN ${latest_features} USING (customer_id)
