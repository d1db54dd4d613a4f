WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        CASE WHEN blank THEN 'blank' WHEN malformed THEN 'malformed'
             WHEN customer_id IS NULL THEN 'keyless' WHEN NOT fits THEN 'unfit'
             ELSE 'accepted' END AS verdict
    FROM ${message_records}
)
SELECT window_start, count(*) AS messages,
    count(*) FILTER (verdict = 'blank') AS blank,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'keyless') AS keyless,
    count(*) FILTER (verdict = 'unfit') AS unfit,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    (malformed + keyless + unfit) / messages AS reject_share
FROM windowed
GROUP BY window_start
