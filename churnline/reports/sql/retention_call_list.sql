SELECT location,
    (row_number() OVER (PARTITION BY location ORDER BY monthly_charges DESC, customer_id))::INTEGER
        AS position,
    customer_id, plan_type, monthly_charges, customer_feedback_score
FROM ${current_values}
WHERE NOT churn AND customer_feedback_score <= 2 AND monthly_charges IS NOT NULL
QUALIFY position <= 20
