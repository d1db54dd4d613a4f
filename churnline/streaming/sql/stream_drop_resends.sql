SELECT message_id, sent_at, customer_id
FROM ${message_records}
WHERE NOT blank
QUALIFY row_number() OVER (PARTITION BY value ORDER BY message_id) = 1
