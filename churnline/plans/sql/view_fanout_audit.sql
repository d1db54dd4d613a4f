WITH counted AS (
    SELECT customer_id,
        (SELECT count(*) FROM subscriptions WHERE customer_id = c.customer_id) AS subscription_rows,
        (SELECT count(*) FROM usage_data WHERE customer_id = c.customer_id) AS usage_rows,
        (SELECT count(*) FROM customer_support WHERE customer_id = c.customer_id) AS support_rows,
        (SELECT count(*) FROM payments WHERE customer_id = c.customer_id) AS payment_rows,
        (SELECT count(*) FROM additional_features WHERE customer_id = c.customer_id) AS feature_rows
    FROM customers AS c
), listed AS (
    SELECT *, [subscription_rows, usage_rows, support_rows, payment_rows, feature_rows] AS counts
    FROM counted
)
SELECT * EXCLUDE (counts),
    list_reduce(list_transform(counts, lambda n: greatest(n, 1)::HUGEINT), lambda a, b: a * b)
        ::DECIMAL(38, 0) AS view_rows,
    list_unique(counts) > 1 AS uneven
FROM listed
WHERE counts <> [1, 1, 1, 1, 1]
