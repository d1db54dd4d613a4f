WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id ORDER BY sent_at, message_id) AS place,
        row_number() OVER (
            PARTITION BY customer_id, plan_type, billing_cycle ORDER BY sent_at, message_id
        ) AS place_in_plan
    FROM ${message_records}
    WHERE customer_id IS NOT NULL AND plan_type IS NOT NULL
)
SELECT customer_id, row_number() OVER runs AS version, plan_type, billing_cycle,
    min(sent_at) AS valid_from, lead(min(sent_at)) OVER runs AS valid_to, count(*) AS messages
FROM islands
GROUP BY customer_id, plan_type, billing_cycle, place - place_in_plan
WINDOW runs AS (PARTITION BY customer_id ORDER BY min(place))
