SELECT message_id, customer_id, sent_at,
    CASE WHEN m.churn = 1 THEN 'churned' ELSE 'returned' END AS transition
FROM ${message_records} AS m
LEFT JOIN ${latest_features} AS f USING (customer_id)
WHERE customer_id IS NOT NULL AND m.churn IN (0, 1)
QUALIFY m.churn
    <> coalesce(lag(m.churn) OVER (PARTITION BY customer_id ORDER BY message_id), f.churn::INTEGER)
