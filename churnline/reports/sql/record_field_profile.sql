WITH taken AS MATERIALIZED (
    SELECT * FROM ${message_records} WHERE j IS NOT NULL
), filled AS (
    UNPIVOT (
        SELECT count(COLUMNS(* EXCLUDE (
            message_id, topic_partition, topic_offset, sent_at, value, text, blank, j, malformed,
            mistyped, too_long, too_large, fits
        )))
        FROM taken
    ) ON COLUMNS(*) INTO NAME field VALUE filled
), counted AS (
    SELECT *,
        (SELECT count(*) FROM taken WHERE field IN taken.mistyped) AS mistyped,
        (SELECT count(*) FROM taken WHERE field IN too_long OR field IN too_large) AS unfit
    FROM filled
)
SELECT field, filled, mistyped, (SELECT count(*) FROM taken) - filled - mistyped AS missing, unfit
FROM counted
