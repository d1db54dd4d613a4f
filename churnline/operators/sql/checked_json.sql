-- Each row of `candidates` with `is_json` for its `text`. DuckDB alone would allow a final comma.
SELECT *,
    json_valid(text)
        AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
        AS is_json
FROM candidates
