WITH curve AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY plan_type) AS plan FROM ${churn_survival_curve}
), ahead AS (
    SELECT *, tenure_months::BIGINT + unnest(range(1, 37)) AS month FROM curve WHERE censored > 0
), outlook AS (
    SELECT ahead.plan_type, ahead.tenure_months,
        sum(curve.survival / ahead.survival) AS expected_months
    FROM ahead ASOF JOIN curve ON ahead.plan = curve.plan AND ahead.month >= curve.tenure_months
    GROUP BY ALL
)
SELECT customer_id, active.plan_type, active.tenure_months, monthly_charges, expected_months,
    expected_months * monthly_charges::DOUBLE AS lifetime_value
FROM ${current_values} active
JOIN outlook ON active.plan_type IS NOT DISTINCT FROM outlook.plan_type
    AND active.tenure_months = outlook.tenure_months
WHERE NOT churn
