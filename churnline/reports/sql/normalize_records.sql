WITH accepted AS MATERIALIZED ${accepted_messages}, new_customers AS (
    SELECT DISTINCT customer_id, age, gender, location FROM accepted
)
SELECT * FROM ${table_rows}
