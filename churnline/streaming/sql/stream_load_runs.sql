WITH marked AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY topic_partition ORDER BY sent_at)
        > INTERVAL 10 MINUTES AS begins_run
    FROM topic_messages
), numbered AS (
    SELECT *, count(*) FILTER (begins_run) OVER (PARTITION BY topic_partition ORDER BY sent_at) AS run
    FROM marked
)
SELECT topic_partition, min(sent_at) AS run_start, max(sent_at) AS run_end, count(*) AS messages,
    sum(coalesce(octet_length(value), 0))::BIGINT AS total_bytes
FROM numbered
GROUP BY topic_partition, run
