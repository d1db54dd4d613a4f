SELECT customer_id, age, gender, location, plan_type, monthly_charges, churn,
    customer_service_calls, customer_feedback_score
FROM ${message_records}
