SELECT DISTINCT customer_id, age, gender, location
FROM ${message_records}
WHERE customer_id IS NOT NULL
