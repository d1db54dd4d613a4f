SELECT * FROM subscriptions
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY subscription_id DESC) = 1
