SELECT plan_type, billing_cycle, count(*) AS customers, count(*) FILTER (churn) AS churned,
    sum(monthly_charges)::DECIMAL(20, 2) AS monthly_revenue,
    coalesce(sum(monthly_charges) FILTER (churn), 0)::DECIMAL(20, 2) AS lost_revenue,
    lost_revenue / nullif(monthly_revenue, 0) AS lost_share,
    lost_revenue / nullif(sum(lost_revenue) OVER (), 0) AS share_of_all_lost
FROM ${current_values}
WHERE churn IS NOT NULL AND monthly_charges IS NOT NULL
GROUP BY plan_type, billing_cycle
