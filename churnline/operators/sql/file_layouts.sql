-- The files that the loaders take, with their stripped `text` and their `layout`.
WITH candidates AS (
    SELECT *,
        regexp_replace(content, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM landing_files
    WHERE file_path NOT LIKE '%/%' AND lower(file_path) LIKE '%.json'
)
SELECT *,
    CASE WHEN NOT is_json THEN 'lines'
         WHEN text[1] = '[' THEN 'array'
         WHEN text[1] = '{' THEN 'object'
         ELSE 'scalar' END AS layout
FROM ${checked_json}
