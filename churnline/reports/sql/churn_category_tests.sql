WITH attributes(attribute) AS (
    VALUES ('gender'), ('location'), ('plan_type'), ('device_type'), ('multiple_lines'),
        ('family_plan'), ('premium_support')
), cells AS (
    SELECT attribute, value, count(*) AS size, count(*) FILTER (churn) AS gone,
        size * sum(gone) OVER (PARTITION BY attribute) / sum(size) OVER (PARTITION BY attribute)
            AS expected
    FROM (
        UNPIVOT (
            SELECT churn, gender, location, plan_type, device_type,
                multiple_lines::VARCHAR AS multiple_lines, family_plan::VARCHAR AS family_plan,
                premium_support::VARCHAR AS premium_support
            FROM ${current_values}
            WHERE churn IS NOT NULL
        ) ON COLUMNS(* EXCLUDE (churn)) INTO NAME attribute VALUE value
    )
    GROUP BY attribute, value
)
SELECT attribute, coalesce(sum(size), 0)::BIGINT AS customers, count(value) AS categories,
    CASE WHEN categories > 1 AND sum(gone) NOT IN (0, customers)
         THEN sum(pow(gone - expected, 2) / expected + pow(gone - expected, 2) / (size - expected))
    END AS chi_square,
    sqrt(chi_square / customers) AS cramers_v
FROM attributes LEFT JOIN cells USING (attribute)
GROUP BY attribute
