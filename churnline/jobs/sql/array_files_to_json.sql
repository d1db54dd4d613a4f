WITH candidates AS (
    SELECT content AS text FROM landing_files
), texts AS MATERIALIZED (
    SELECT unnest(json_extract(CASE WHEN is_json THEN text END, '$[*]'))::VARCHAR AS text,
        false AS blank
    FROM ${checked_json}
)
SELECT customer_id, age, gender, location, plan_type, monthly_charges, churn,
    customer_service_calls, customer_feedback_score
FROM ${text_records}
