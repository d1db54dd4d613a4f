"""Statistical models of churn, price and usage."""
