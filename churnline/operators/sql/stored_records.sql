-- The accepted rows of `records`, which the including statement defines, in their stored types.
SELECT * REPLACE (
    left(gender, 10) AS gender,
    left(location, 50) AS location,
    left(plan_type, 50) AS plan_type,
    left(billing_cycle, 20) AS billing_cycle,
    left(payment_method, 30) AS payment_method,
    left(device_type, 30) AS device_type,
    try_cast(monthly_charges::VARCHAR AS DECIMAL(10, 2)) AS monthly_charges,
    try_cast(data_usage_gb::VARCHAR AS DECIMAL(10, 2)) AS data_usage_gb,
    try_cast(roaming_usage::VARCHAR AS DECIMAL(10, 2)) AS roaming_usage,
    try_cast(network_quality_score::VARCHAR AS DECIMAL(3, 1)) AS network_quality_score,
    try_cast(trunc(customer_feedback_score) AS INTEGER) AS customer_feedback_score,
    coalesce(streaming_services = 'Yes', false) AS streaming_services,
    coalesce(multiple_lines = 'Yes', false) AS multiple_lines,
    coalesce(family_plan = 'Yes', false) AS family_plan,
    coalesce(premium_support = 'Yes', false) AS premium_support,
    coalesce(discount_applied > 0, false) AS discount_applied,
    coalesce(churn = 1, false) AS churn
)
FROM records
WHERE customer_id IS NOT NULL AND fits
