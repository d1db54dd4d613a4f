WITH texts AS (
    SELECT id, raw_data AS text, false AS blank FROM data_quality_errors
), decided AS (
    SELECT id, customer_id,
        CASE WHEN malformed THEN 'unreadable'
             WHEN customer_id IS NULL THEN 'missing_key'
             WHEN NOT fits THEN 'unfit'
             WHEN id > min(id) OVER (PARTITION BY text) THEN 'duplicate'
             ELSE 'loaded' END AS outcome
    FROM ${text_records}
)
SELECT *,
    outcome = 'loaded' AND id = min(id) OVER (PARTITION BY customer_id, outcome)
        AND customer_id NOT IN (SELECT customer_id FROM customers) AS new_customer
FROM decided
