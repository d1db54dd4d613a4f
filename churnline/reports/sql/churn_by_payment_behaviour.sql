WITH behaviour AS (
    SELECT payment_method, churn,
        EXISTS (FROM payments AS p WHERE p.customer_id = c.customer_id AND p.payment_failures > 0)
            AS ever_failed,
        EXISTS (FROM payments AS p WHERE p.customer_id = c.customer_id AND p.discount_applied)
            AS ever_discounted
    FROM ${current_values} AS c
    WHERE churn IS NOT NULL
)
SELECT payment_method, ever_failed, ever_discounted, count(*) AS customers,
    count(*) FILTER (churn) AS churned, avg(churn::INTEGER) AS churn_rate,
    churn_rate / (SELECT nullif(avg(churn::INTEGER), 0) FROM behaviour) AS lift
FROM behaviour
GROUP BY 1, 2, 3
