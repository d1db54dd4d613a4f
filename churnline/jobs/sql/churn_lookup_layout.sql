SELECT * FROM additional_features WHERE churn
