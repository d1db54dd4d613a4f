SELECT customer_service_calls, customer_feedback_score, premium_support, count(*) AS customers,
    count(*) FILTER (churn) AS churned, avg(churn::INTEGER) AS churn_rate,
    sqrt(churn_rate * (1 - churn_rate) / customers) AS standard_error
FROM ${current_values}
WHERE churn IS NOT NULL
GROUP BY 1, 2, 3
