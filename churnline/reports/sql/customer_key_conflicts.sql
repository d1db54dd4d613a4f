WITH keyed AS MATERIALIZED (
    SELECT message_id, customer_id, json_array(age, gender, location) AS profile
    FROM ${message_records}
    WHERE customer_id IS NOT NULL
)
SELECT message_id, customer_id, 'stored' AS conflict,
    profile <> json_array(age, gender, location) AS profile_differs
FROM keyed JOIN customers USING (customer_id)
UNION ALL
SELECT message_id, customer_id, 'earlier_message', profile <> first(profile) OVER arrival
FROM keyed ANTI JOIN customers USING (customer_id)
WINDOW arrival AS (PARTITION BY customer_id ORDER BY message_id)
QUALIFY row_number() OVER arrival > 1
