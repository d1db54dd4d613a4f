WITH compared AS (
    SELECT usage_id, customer_id, usage_month, data_usage_gb,
        count(*) OVER baseline AS baseline_rows, sum(data_usage_gb) OVER baseline AS used
    FROM usage_data
    WHERE customer_id IS NOT NULL AND usage_month IS NOT NULL AND data_usage_gb >= 0
    WINDOW baseline AS (
        PARTITION BY customer_id ORDER BY usage_month
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT * EXCLUDE (used), used / baseline_rows AS baseline_gb
FROM compared
WHERE 2 * baseline_rows * data_usage_gb < used
