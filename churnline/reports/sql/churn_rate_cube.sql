SELECT
    coalesce(nullif(concat_ws(',', CASE grouping(gender) WHEN 0 THEN 'gender' END,
                                   CASE grouping(age_band) WHEN 0 THEN 'age_band' END,
                                   CASE grouping(location) WHEN 0 THEN 'location' END,
                                   CASE grouping(plan_type) WHEN 0 THEN 'plan_type' END), ''), 'all')
        AS grouped_by,
    gender, age_band, location, plan_type, count(*) AS customers, count(*) FILTER (churn) AS churned,
    avg(churn::INTEGER) AS churn_rate
FROM (SELECT *, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band FROM ${current_values})
WHERE churn IS NOT NULL
GROUP BY CUBE (gender, age_band, location, plan_type)
HAVING count(*) > 0
