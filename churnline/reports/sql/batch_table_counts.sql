SELECT time_bucket(INTERVAL 10 SECONDS, sent_at) AS batch_start, count(*) AS messages,
    count(*) FILTER (NOT blank) AS parsed, count(customer_id) AS child_rows,
    count(DISTINCT (customer_id, age, gender, location)) FILTER (customer_id IS NOT NULL)
        AS customer_rows
FROM ${message_records}
GROUP BY ALL
