WITH newest AS MATERIALIZED (
    SELECT * FROM ${accepted_messages}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT n.customer_id, n.age, n.gender, n.location,
    CASE WHEN c.customer_id IS NULL THEN TIMESTAMP '2024-02-01' ELSE c.created_at END AS created_at,
    CASE WHEN c.customer_id IS NULL THEN 'inserted'
         WHEN (n.age, n.gender, n.location) IS DISTINCT FROM (c.age, c.gender, c.location)
             THEN 'updated'
         ELSE 'unchanged' END AS change_type
FROM newest AS n LEFT JOIN customers AS c ON n.customer_id = c.customer_id
UNION ALL
SELECT *, 'unchanged' FROM customers ANTI JOIN newest USING (customer_id)
