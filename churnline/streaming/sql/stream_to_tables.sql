WITH accepted AS MATERIALIZED ${accepted_messages}, new_customers AS (
    SELECT * FROM accepted ANTI JOIN customers USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY message_id) = 1
)
SELECT * FROM ${table_rows}
