WITH everything AS (
    SELECT file_path, json_array(
        customer_id, age, gender, location, plan_type, tenure_months, monthly_charges + 0,
        billing_cycle, total_call_minutes, data_usage_gb + 0, num_sms_sent, streaming_services,
        roaming_usage + 0, customer_service_calls, customer_feedback_score + 0,
        network_quality_score + 0, payment_method, payment_failures, discount_applied + 0,
        device_type, multiple_lines, family_plan, premium_support, churn
    ) AS leaves
    FROM (SELECT * FROM ${file_records} UNION ALL BY NAME SELECT * FROM ${message_records})
    WHERE customer_id IS NOT NULL
), matched AS (
    SELECT file_path, bool_or(file_path IS NULL) OVER (PARTITION BY leaves) AS arrived
    FROM everything
)
SELECT file_path, count(*) AS records, count(*) FILTER (arrived) AS delivered,
    CASE delivered WHEN records THEN 'complete' WHEN 0 THEN 'unsent' ELSE 'partial' END AS status
FROM matched
WHERE file_path IS NOT NULL
GROUP BY file_path
