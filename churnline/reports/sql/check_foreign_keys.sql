SELECT table_name, row_id, customer_id AS missing_id
FROM ${customer_rows}
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'registry_projects', id, usuario_id
FROM registry_projects
WHERE usuario_id IS NOT NULL AND usuario_id NOT IN (SELECT id FROM registry_users)
