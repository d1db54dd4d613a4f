SELECT * FROM ${customer_rows} WHERE customer_id IN (SELECT customer_id FROM change_requests)
