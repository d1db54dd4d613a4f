WITH looked_back AS (
    SELECT *,
        topic_offset - lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset)
            AS step,
        max(sent_at) OVER (PARTITION BY topic_partition ORDER BY message_id) AS newest
    FROM topic_messages
)
SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset,
    max(topic_offset) AS last_offset,
    coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS lost_offsets,
    count(*) FILTER (step > 1) AS gaps,
    count(*) FILTER (newest - sent_at > INTERVAL 10 MINUTES) AS late_messages
FROM looked_back
GROUP BY ALL
