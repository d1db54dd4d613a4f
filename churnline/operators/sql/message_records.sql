-- Every message of the topic with its record.
WITH texts AS (
    SELECT *,
        try(decode(value)) AS text,
        value IS NULL OR coalesce(regexp_full_match(text, '[ \t\r\n]*'), false) AS blank
    FROM topic_messages
)
SELECT * FROM ${text_records}
