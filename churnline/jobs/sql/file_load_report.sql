WITH per_file AS MATERIALIZED (
    SELECT file_path, layout, 1::BIGINT AS files, coalesce(sent, 0) AS sent,
        coalesce(failed, 0) AS failed, coalesce(raw_lines, 0) AS raw_lines
    FROM ${file_layouts}
    LEFT JOIN (
        SELECT file_path, count(*) FILTER (is_json) AS sent, count(*) FILTER (NOT is_json) AS failed
        FROM ${file_items}
        GROUP BY ALL
    ) USING (file_path)
    LEFT JOIN (
        SELECT file_path, count(*) AS raw_lines FROM ${stripped_lines} GROUP BY ALL
    ) USING (file_path)
), report AS (
    SELECT * FROM per_file
    UNION ALL
    SELECT NULL, NULL, count(*), coalesce(sum(sent), 0)::BIGINT, coalesce(sum(failed), 0)::BIGINT,
        coalesce(sum(raw_lines), 0)::BIGINT
    FROM per_file
)
SELECT *, CASE WHEN failed > 0 THEN 'failed' WHEN files > 0 THEN 'clean' ELSE 'empty' END AS outcome
FROM report
