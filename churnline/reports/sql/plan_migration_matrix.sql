WITH moves AS (
    SELECT customer_id, lag(plan_type) OVER loads AS from_plan, plan_type AS to_plan,
        monthly_charges - lag(monthly_charges) OVER loads AS change
    FROM subscriptions
    WHERE customer_id IS NOT NULL AND plan_type IS NOT NULL
    WINDOW loads AS (PARTITION BY customer_id ORDER BY subscription_id)
)
SELECT from_plan, to_plan, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (churn) AS churned, avg(change) AS mean_charge_change
FROM moves LEFT JOIN ${latest_features} USING (customer_id)
WHERE from_plan <> to_plan
GROUP BY ALL
