-- Leaves out `value`, whose spelling may differ.
SELECT file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY place) AS position,
    CASE json_type(text) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                         WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    customer_id
FROM ${file_records}
