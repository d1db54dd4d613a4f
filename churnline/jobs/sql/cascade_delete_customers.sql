SELECT *
FROM ${customer_rows}
ANTI JOIN (
    SELECT customer_id FROM customers JOIN change_requests USING (customer_id)
    WHERE request_type = 'delete_customer'
) USING (customer_id)
