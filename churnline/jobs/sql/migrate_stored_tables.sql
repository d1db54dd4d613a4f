WITH people AS (
    SELECT customer_id AS row_id,
        CASE WHEN length(rtrim(gender, ' ')) > 10 OR length(rtrim(location, ' ')) > 50
             THEN 'value_too_long' ELSE 'copied' END AS outcome
    FROM customers
), checked_users AS (
    SELECT id, left(email, 150) AS stored_email,
        CASE WHEN nombre IS NULL OR email IS NULL THEN 'missing_value'
             WHEN length(rtrim(nombre, ' ')) > 100 OR length(rtrim(email, ' ')) > 150
             THEN 'value_too_long' END AS fault
    FROM registry_users
), users AS (
    SELECT id AS row_id,
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN id > min(id) OVER (PARTITION BY stored_email, fault) THEN 'email_exists'
             ELSE 'copied' END AS outcome
    FROM checked_users
), children (table_name, row_id, customer_id, too_long) AS (
    SELECT 'subscriptions', subscription_id, customer_id,
        length(rtrim(plan_type, ' ')) > 50 OR length(rtrim(billing_cycle, ' ')) > 20
    FROM subscriptions
    UNION ALL
    SELECT 'usage_data', usage_id, customer_id, false FROM usage_data
    UNION ALL
    SELECT 'customer_support', support_id, customer_id, false FROM customer_support
    UNION ALL
    SELECT 'payments', payment_id, customer_id, length(rtrim(payment_method, ' ')) > 30
    FROM payments
    UNION ALL
    SELECT 'additional_features', feature_id, customer_id, length(rtrim(device_type, ' ')) > 30
    FROM additional_features
)
SELECT 'customers' AS table_name, * FROM people
UNION ALL
SELECT 'registry_users', * FROM users
UNION ALL
SELECT table_name, row_id,
    CASE WHEN too_long THEN 'value_too_long'
         WHEN customer_id IS NOT NULL
             AND customer_id NOT IN (SELECT row_id FROM people WHERE outcome = 'copied')
         THEN 'missing_parent' ELSE 'copied' END
FROM children
UNION ALL
SELECT 'data_quality_errors', id,
    CASE WHEN length(rtrim(error_reason, ' ')) > 255 THEN 'value_too_long' ELSE 'copied' END
FROM data_quality_errors
UNION ALL
SELECT 'registry_projects', id,
    CASE WHEN nombre_proyecto IS NULL THEN 'missing_value'
         WHEN length(rtrim(nombre_proyecto, ' ')) > 200 OR length(rtrim(estado, ' ')) > 50
         THEN 'value_too_long'
         WHEN usuario_id IS NOT NULL
             AND usuario_id NOT IN (SELECT row_id FROM users WHERE outcome = 'copied')
         THEN 'missing_parent' ELSE 'copied' END
FROM registry_projects
