WITH loaded AS MATERIALIZED (
    SELECT customer_id FROM ${message_records} WHERE NOT blank AND fits
), counted AS (
    SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_before,
        count(DISTINCT customer_id) AS rows_added, 0::BIGINT AS keyless_added
    FROM loaded ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT name, (SELECT count(*) FROM ${customer_rows} WHERE table_name = name),
        (SELECT count(*) FROM loaded), (SELECT count(*) FROM loaded WHERE customer_id IS NULL)
    FROM unnest(
        ['subscriptions', 'usage_data', 'customer_support', 'payments', 'additional_features']
    ) AS children(name)
)
SELECT *, rows_before + rows_added AS rows_after FROM counted
