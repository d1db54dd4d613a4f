SELECT * FROM additional_features
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_id DESC) = 1
