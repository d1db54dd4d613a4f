WITH stored_values AS (
    UNPIVOT (
        SELECT monthly_charges::DOUBLE AS monthly_charges, tenure_months::DOUBLE AS tenure_months
        FROM subscriptions
        UNION ALL BY NAME
        SELECT total_call_minutes::DOUBLE AS total_call_minutes, data_usage_gb::DOUBLE AS data_usage_gb
        FROM usage_data
    ) ON COLUMNS(*) INTO NAME field VALUE value
), incoming_values AS (
    UNPIVOT (
        SELECT monthly_charges, tenure_months, total_call_minutes, data_usage_gb
        FROM ${message_records}
        WHERE customer_id IS NOT NULL
    ) ON COLUMNS(*) INTO NAME field VALUE value
), cuts AS (
    SELECT field, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT field, list(value ORDER BY value) AS sorted FROM stored_values GROUP BY field)
), binned AS (
    SELECT field, len(list_filter(cuts, lambda cut: cut < value)) AS bin, side
    FROM (
        SELECT *, 'stored' AS side FROM stored_values
        UNION ALL
        SELECT *, 'incoming' FROM incoming_values WHERE isfinite(value)
    ) JOIN cuts USING (field)
    UNION ALL
    SELECT field, unnest(range(10)), NULL FROM cuts
), shares AS (
    SELECT field, bin::INTEGER AS bin,
        count(*) FILTER (side = 'stored') AS stored_rows,
        count(*) FILTER (side = 'incoming') AS incoming_rows,
        (stored_rows + 0.5) / (sum(stored_rows) OVER (PARTITION BY field) + 5) AS before,
        (incoming_rows + 0.5) / (sum(incoming_rows) OVER (PARTITION BY field) + 5) AS after
    FROM binned
    GROUP BY field, bin
)
SELECT * EXCLUDE (before, after), (after - before) * ln(after / before) AS drift FROM shares
