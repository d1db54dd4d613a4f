-- The record in each value that the object loader publishes.
WITH texts AS MATERIALIZED (SELECT *, false AS blank FROM ${file_items} WHERE is_json)
SELECT * FROM ${text_records}
