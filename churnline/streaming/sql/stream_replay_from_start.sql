SELECT plan_type, churn, count(*) AS messages, count(DISTINCT customer_id) AS customers
FROM ${message_records}
GROUP BY ALL
