SELECT location, count(*) AS customers, avg(network_quality_score) AS mean_score,
    median((network_quality_score * 10)::INTEGER) / 10 AS median_score,
    rank() OVER (ORDER BY median_score) AS worst_rank, avg(churn::INTEGER) AS churn_rate
FROM ${current_values}
WHERE location IS NOT NULL AND network_quality_score IS NOT NULL
GROUP BY location
