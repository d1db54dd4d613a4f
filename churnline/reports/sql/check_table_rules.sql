WITH cells AS (
    UNPIVOT (
        SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
        UNION ALL BY NAME SELECT 'subscriptions' AS table_name, COLUMNS(*)::VARCHAR FROM subscriptions
        UNION ALL BY NAME SELECT 'usage_data' AS table_name, COLUMNS(*)::VARCHAR FROM usage_data
        UNION ALL BY NAME SELECT 'payments' AS table_name, COLUMNS(*)::VARCHAR FROM payments
        UNION ALL BY NAME
        SELECT 'customer_support' AS table_name, COLUMNS(*)::VARCHAR FROM customer_support
        UNION ALL BY NAME
        SELECT 'additional_features' AS table_name, COLUMNS(*)::VARCHAR FROM additional_features
        UNION ALL BY NAME
        SELECT 'data_quality_errors' AS table_name, COLUMNS(*)::VARCHAR FROM data_quality_errors
        UNION ALL BY NAME
        SELECT 'registry_users' AS table_name, COLUMNS(*)::VARCHAR FROM registry_users
        UNION ALL BY NAME
        SELECT 'registry_projects' AS table_name, COLUMNS(*)::VARCHAR FROM registry_projects
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value
), sizes AS (
    SELECT table_name, count(*) AS size FROM ${customer_rows} GROUP BY ALL
    UNION ALL SELECT 'data_quality_errors', count(*) FROM data_quality_errors
    UNION ALL SELECT 'registry_users', count(*) FROM registry_users
    UNION ALL SELECT 'registry_projects', count(*) FROM registry_projects
), declared(table_name, column_name, required, is_unique, width, has_parent) AS (
    VALUES
        ('customers', 'customer_id', true, true, NULL, false),
        ('customers', 'gender', false, false, 10, false),
        ('customers', 'location', false, false, 50, false),
        ('subscriptions', 'subscription_id', true, true, NULL, false),
        ('subscriptions', 'customer_id', false, false, NULL, true),
        ('subscriptions', 'plan_type', false, false, 50, false),
        ('subscriptions', 'billing_cycle', false, false, 20, false),
        ('usage_data', 'usage_id', true, true, NULL, false),
        ('usage_data', 'customer_id', false, false, NULL, true),
        ('customer_support', 'support_id', true, true, NULL, false),
        ('customer_support', 'customer_id', false, false, NULL, true),
        ('payments', 'payment_id', true, true, NULL, false),
        ('payments', 'customer_id', false, false, NULL, true),
        ('payments', 'payment_method', false, false, 30, false),
        ('additional_features', 'feature_id', true, true, NULL, false),
        ('additional_features', 'customer_id', false, false, NULL, true),
        ('additional_features', 'device_type', false, false, 30, false),
        ('data_quality_errors', 'id', true, true, NULL, false),
        ('data_quality_errors', 'error_reason', false, false, 255, false),
        ('registry_users', 'id', true, true, NULL, false),
        ('registry_users', 'nombre', true, false, 100, false),
        ('registry_users', 'email', true, true, 150, false),
        ('registry_projects', 'id', true, true, NULL, false),
        ('registry_projects', 'nombre_proyecto', true, false, 200, false),
        ('registry_projects', 'usuario_id', false, false, NULL, true),
        ('registry_projects', 'estado', false, false, 50, false)
), counted AS (
    SELECT table_name, column_name,
        CASE WHEN required THEN coalesce(size, 0) - count(value) END AS missing_value,
        CASE WHEN is_unique THEN count(value) - count(DISTINCT value) END AS repeated_value,
        CASE WHEN width > 0 THEN count(*) FILTER (length(rtrim(value, ' ')) > width) END
            AS value_too_long,
        CASE WHEN has_parent THEN coalesce(orphans, 0) END AS unknown_parent
    FROM declared
    LEFT JOIN cells USING (table_name, column_name)
    LEFT JOIN sizes USING (table_name)
    LEFT JOIN (
        SELECT table_name, count(*) AS orphans FROM ${check_foreign_keys} GROUP BY ALL
    ) USING (table_name)
    GROUP BY table_name, column_name, required, is_unique, width, has_parent, size, orphans
)
UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, column_name)) INTO NAME rule VALUE violations
