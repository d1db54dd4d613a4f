SELECT modified_at::DATE AS landing_day, count(*) AS files, sum(sent)::BIGINT AS sent,
    sum(failed)::BIGINT AS failed
FROM ${file_load_report} JOIN landing_files USING (file_path)
GROUP BY ALL
