SELECT error_timestamp::DATE AS error_day, error_reason, count(*) AS errors,
    count(DISTINCT batch_id) AS batches, count(DISTINCT raw_data) AS distinct_messages,
    min(error_timestamp) AS first_at, max(error_timestamp) AS last_at
FROM data_quality_errors
GROUP BY ALL
