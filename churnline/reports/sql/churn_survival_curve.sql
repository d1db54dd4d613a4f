WITH months AS (
    SELECT plan_type, tenure_months,
        (sum(count(*)) OVER (PARTITION BY plan_type ORDER BY tenure_months DESC))::BIGINT AS at_risk,
        count(*) FILTER (churn) AS churned, count(*) FILTER (NOT churn) AS censored
    FROM ${current_values}
    WHERE churn IS NOT NULL AND tenure_months >= 0
    GROUP BY plan_type, tenure_months
)
SELECT *,
    product(1 - churned / at_risk) OVER (PARTITION BY plan_type ORDER BY tenure_months) AS survival
FROM months
