-- The stripped, non-blank lines of the files that the loaders take.
WITH numbered AS (
    SELECT file_path, layout, unnest(lines) AS raw, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM ${file_layouts})
)
SELECT file_path, layout, line_number,
    regexp_replace(raw, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS line
FROM numbered
WHERE line <> ''
