-- What the object loader tries to publish from each file, with its `place` and whether it `is_json`.
WITH files AS MATERIALIZED ${file_layouts}, candidates AS (
    SELECT file_path, line_number AS place, line, regexp_replace(line, ',$', '') AS text
    FROM ${stripped_lines}
    WHERE layout = 'lines' AND line NOT IN ('[', ']', ',')
), arrays AS (
    SELECT file_path, json_extract(CASE WHEN layout = 'array' THEN text END, '$[*]') AS elements
    FROM files
)
SELECT * FROM ${checked_json}
UNION ALL
SELECT file_path, generate_subscripts(elements, 1), NULL, unnest(elements)::VARCHAR, true FROM arrays
UNION ALL
SELECT file_path, 1, NULL, text, true FROM files WHERE layout = 'object'
