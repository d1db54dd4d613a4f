WITH numbers AS (
    SELECT * FROM (
        SELECT customer_id, age::DOUBLE AS age, tenure_months, monthly_charges, total_call_minutes,
            data_usage_gb, customer_service_calls, customer_feedback_score, payment_failures,
            churn::INTEGER AS churn
        FROM ${current_values}
        UNION ALL BY NAME
        SELECT NULL AS customer_id
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (customer_id))))
)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.value + b.value) AS customers,
    CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS correlation
FROM numbers AS a
JOIN numbers AS b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.name < b.name
GROUP BY 1, 2
