SELECT customer_id, age, gender, location, plan_type, tenure_months, monthly_charges,
    total_call_minutes, data_usage_gb, customer_service_calls, customer_feedback_score,
    payment_failures, device_type, multiple_lines, family_plan, premium_support, churn
FROM customers
LEFT JOIN subscriptions USING (customer_id)
LEFT JOIN usage_data USING (customer_id)
LEFT JOIN customer_support USING (customer_id)
LEFT JOIN payments USING (customer_id)
LEFT JOIN additional_features USING (customer_id)
