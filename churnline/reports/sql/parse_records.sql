SELECT message_id, malformed, customer_id, age, gender, location, plan_type, tenure_months,
    monthly_charges, billing_cycle, total_call_minutes, data_usage_gb, num_sms_sent,
    streaming_services, roaming_usage, customer_service_calls, customer_feedback_score,
    network_quality_score, payment_method, payment_failures, discount_applied, device_type,
    multiple_lines, family_plan, premium_support, churn
FROM ${message_records}
WHERE NOT blank
