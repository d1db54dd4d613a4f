SELECT message_id, customer_id, s.plan_type AS stored_plan, m.plan_type AS new_plan,
    s.monthly_charges AS stored_charges,
    try_cast(m.monthly_charges::VARCHAR AS DECIMAL(10, 2)) AS new_charges,
    (new_charges - stored_charges)::DECIMAL(11, 2) AS charge_change
FROM ${message_records} AS m
JOIN ${latest_subscriptions} AS s USING (customer_id)
WHERE new_plan <> stored_plan OR new_charges <> stored_charges
