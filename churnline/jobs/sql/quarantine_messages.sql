-- Leaves out the generated `id`.
SELECT message_id,
    CASE WHEN malformed OR (customer_id IS NULL AND len(mistyped) > 0) THEN 'malformed_record'
         WHEN customer_id IS NULL THEN 'missing_key'
         WHEN len(too_long) > 0 THEN 'value_too_long'
         WHEN len(too_large) > 0 THEN 'numeric_out_of_range' END AS error_reason,
    coalesce(text, lower(hex(value))) AS raw_data
FROM ${message_records}
WHERE NOT blank AND error_reason IS NOT NULL
