WITH members AS (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
)
SELECT cohort_month, date_diff('month', cohort_month, usage_month)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM members JOIN usage_data USING (customer_id)
WHERE usage_month >= cohort_month
GROUP BY 1, 2, 3
