WITH records AS MATERIALIZED ${file_records}, accepted AS MATERIALIZED ${stored_records}
SELECT customer_id, c.age, c.gender, c.location, s.plan_type, s.tenure_months, s.monthly_charges,
    u.total_call_minutes, u.data_usage_gb, h.customer_service_calls, h.customer_feedback_score,
    p.payment_failures, f.device_type, f.multiple_lines, f.family_plan, f.premium_support, f.churn
FROM (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_path, place) = 1
) AS c
JOIN accepted AS s USING (customer_id)
JOIN accepted AS u USING (customer_id)
JOIN accepted AS h USING (customer_id)
JOIN accepted AS p USING (customer_id)
JOIN accepted AS f USING (customer_id)
