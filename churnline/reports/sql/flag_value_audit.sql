WITH flags AS (
    SELECT customer_id,
        unnest(['streaming_services', 'multiple_lines', 'family_plan', 'premium_support', 'churn'])
            AS field,
        unnest([streaming_services, multiple_lines, family_plan, premium_support, churn::VARCHAR])
            AS raw_value
    FROM ${message_records}
    WHERE customer_id IS NOT NULL
)
SELECT field, raw_value,
    raw_value IS NOT DISTINCT FROM (CASE field WHEN 'churn' THEN '1' ELSE 'Yes' END) AS stored_as,
    count(*) AS messages, count(DISTINCT customer_id) AS customers
FROM flags
GROUP BY ALL
