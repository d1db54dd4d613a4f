WITH days AS (
    SELECT created_at::DATE AS load_day, 'customers' AS source FROM customers
    UNION ALL SELECT usage_month, 'usage_data' FROM usage_data
    UNION ALL SELECT interaction_date, 'customer_support' FROM customer_support
    UNION ALL SELECT payment_date, 'payments' FROM payments
)
SELECT load_day,
    count(*) FILTER (source = 'customers') AS new_customers,
    count(*) FILTER (source = 'usage_data') AS usage_rows,
    count(*) FILTER (source = 'customer_support') AS support_rows,
    count(*) FILTER (source = 'payments') AS payment_rows,
    nullif(concat_ws(',', CASE usage_rows WHEN 0 THEN 'usage_data' END,
                          CASE support_rows WHEN 0 THEN 'customer_support' END,
                          CASE payment_rows WHEN 0 THEN 'payments' END), '') AS empty_tables
FROM days
WHERE load_day IS NOT NULL
GROUP BY load_day
