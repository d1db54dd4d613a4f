WITH contents AS (
    SELECT 'subscriptions' AS table_name, subscription_id AS id, customer_id,
        json_array(plan_type, tenure_months, monthly_charges, billing_cycle) AS content
    FROM subscriptions
    UNION ALL
    SELECT 'usage_data', usage_id, customer_id,
        json_array(total_call_minutes, data_usage_gb, num_sms_sent, streaming_services, roaming_usage)
    FROM usage_data
    UNION ALL
    SELECT 'customer_support', support_id, customer_id,
        json_array(customer_service_calls, customer_feedback_score, network_quality_score)
    FROM customer_support
    UNION ALL
    SELECT 'payments', payment_id, customer_id,
        json_array(payment_method, payment_failures, discount_applied)
    FROM payments
    UNION ALL
    SELECT 'additional_features', feature_id, customer_id,
        json_array(device_type, multiple_lines, family_plan, premium_support, churn)
    FROM additional_features
)
SELECT table_name, min(id) AS row_id, customer_id, count(*) - 1 AS copies_removed
FROM contents
WHERE customer_id IS NOT NULL
GROUP BY table_name, customer_id, content
UNION ALL
SELECT table_name, id, customer_id, 0 FROM contents WHERE customer_id IS NULL
