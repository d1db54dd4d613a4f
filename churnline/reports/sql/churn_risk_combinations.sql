WITH labelled AS MATERIALIZED (
    SELECT * FROM ${current_values} WHERE churn IS NOT NULL
), single AS (
    SELECT customer_id, churn, unnest([
        'billing_cycle=' || billing_cycle, 'device_type=' || device_type,
        'discount_applied=' || discount_applied, 'family_plan=' || family_plan,
        'multiple_lines=' || multiple_lines, 'payment_method=' || payment_method,
        'plan_type=' || plan_type, 'premium_support=' || premium_support
    ]) AS trait
    FROM labelled
), combined AS (
    SELECT churn, trait AS traits, 1 AS size FROM single WHERE trait IS NOT NULL
    UNION ALL
    SELECT a.churn, concat_ws(' & ', a.trait, b.trait), 2
    FROM single AS a JOIN single AS b USING (customer_id)
    WHERE a.trait < b.trait
    UNION ALL
    SELECT a.churn, concat_ws(' & ', a.trait, b.trait, c.trait), 3
    FROM single AS a JOIN single AS b USING (customer_id) JOIN single AS c USING (customer_id)
    WHERE a.trait < b.trait AND b.trait < c.trait
), counted AS (
    SELECT traits, size, count(*) AS customers, count(*) FILTER (churn) AS churned,
        (SELECT count(*) FROM labelled) AS everyone,
        (SELECT count(*) FROM labelled WHERE churn) AS leavers
    FROM combined
    GROUP BY traits, size
)
SELECT traits, size, customers, churned, (churned / customers) / (leavers / everyone) AS lift
FROM counted
WHERE 100 * customers >= everyone AND churned > 0 AND 4 * churned * everyone >= 5 * leavers * customers
