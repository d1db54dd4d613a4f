WITH newest AS MATERIALIZED (
    SELECT customer_id, age, gender, location, plan_type, tenure_months, monthly_charges,
        total_call_minutes, data_usage_gb, customer_service_calls, customer_feedback_score,
        payment_failures, device_type, multiple_lines, family_plan, premium_support, churn
    FROM ${accepted_messages}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT * FROM ${churn_analysis_current} ANTI JOIN newest USING (customer_id)
