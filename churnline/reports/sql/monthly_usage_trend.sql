WITH months AS (
    SELECT plan_type, date_trunc('month', usage_month)::DATE AS month_start, count(*) AS readings,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(total_call_minutes), 0)::BIGINT AS call_minutes,
        coalesce(sum(data_usage_gb), 0)::DECIMAL(20, 2) AS data_gb,
        coalesce(sum(num_sms_sent), 0)::BIGINT AS sms,
        coalesce(sum(roaming_usage), 0)::DECIMAL(20, 2) AS roaming
    FROM usage_data LEFT JOIN ${latest_subscriptions} USING (customer_id)
    WHERE customer_id IS NOT NULL AND usage_month IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.*, (this.data_gb - earlier.data_gb)::DECIMAL(20, 2) AS data_gb_change
FROM months AS this
LEFT JOIN months AS earlier ON this.plan_type IS NOT DISTINCT FROM earlier.plan_type
    AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
