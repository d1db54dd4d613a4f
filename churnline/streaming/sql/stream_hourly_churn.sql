SELECT date_trunc('hour', sent_at) AS hour_start, plan_type, count(*) AS messages,
    count(*) FILTER (churn = 1) AS churn_messages, churn_messages / messages AS churn_share
FROM ${message_records}
WHERE customer_id IS NOT NULL
GROUP BY 1, 2
