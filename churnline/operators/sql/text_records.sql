-- The record in each row of `texts`, which the including statement defines with `text` and `blank`.
WITH cut AS (
    SELECT *, regexp_extract(
        text,
        '^[ \t\r\n]*\{(?:"(?:[^"\\]|\\.)*"|[^"{}]|\{(?:"(?:[^"\\]|\\.)*"|[^"{}]|\{[^{}]*\})*\})*\}'
    ) AS head
    FROM texts
), objects AS (
    SELECT * EXCLUDE (head), CASE WHEN json_valid(head) THEN head::JSON END AS j FROM cut
), leaves AS (
    SELECT *,
        NOT blank AND j IS NULL AS malformed,
        try_cast(regexp_extract(j -> '$.customer_id', '^-?\d+$') AS BIGINT) AS customer_id,
        try_cast(regexp_extract(j -> '$.personal_info.age', '^-?\d+$') AS INT) AS age,
        j ->> '$.personal_info.gender' AS gender,
        j ->> '$.personal_info.location' AS location,
        j ->> '$.subscription.plan_type' AS plan_type,
        try_cast(regexp_extract(j -> '$.subscription.tenure_months', '^-?\d+$') AS INT)
            AS tenure_months,
        try_cast((j -> '$.subscription.monthly_charges')::VARCHAR AS DOUBLE) AS monthly_charges,
        j ->> '$.subscription.billing_cycle' AS billing_cycle,
        try_cast(regexp_extract(j -> '$.usage.total_call_minutes', '^-?\d+$') AS INT)
            AS total_call_minutes,
        try_cast((j -> '$.usage.data_usage_gb')::VARCHAR AS DOUBLE) AS data_usage_gb,
        try_cast(regexp_extract(j -> '$.usage.num_sms_sent', '^-?\d+$') AS INT) AS num_sms_sent,
        j ->> '$.usage.streaming_services' AS streaming_services,
        try_cast((j -> '$.usage.roaming_usage')::VARCHAR AS DOUBLE) AS roaming_usage,
        try_cast(regexp_extract(j -> '$.customer_support.customer_service_calls', '^-?\d+$') AS INT)
            AS customer_service_calls,
        try_cast((j -> '$.customer_support.customer_feedback_score')::VARCHAR AS DOUBLE)
            AS customer_feedback_score,
        try_cast((j -> '$.customer_support.network_quality_score')::VARCHAR AS DOUBLE)
            AS network_quality_score,
        j ->> '$.payments.payment_method' AS payment_method,
        try_cast(regexp_extract(j -> '$.payments.payment_failures', '^-?\d+$') AS INT)
            AS payment_failures,
        try_cast((j -> '$.payments.discount_applied')::VARCHAR AS DOUBLE) AS discount_applied,
        j ->> '$.additional_features.device_type' AS device_type,
        j ->> '$.additional_features.multiple_lines' AS multiple_lines,
        j ->> '$.additional_features.family_plan' AS family_plan,
        j ->> '$.additional_features.premium_support' AS premium_support,
        try_cast(regexp_extract(j -> '$.additional_features.churn', '^-?\d+$') AS INT) AS churn
    FROM objects
), judged AS (
    SELECT *,
        list_filter([
            if(customer_id IS NULL AND json_type(j, '$.customer_id') <> 'NULL', 'customer_id', NULL),
            if(json_type(j, '$.personal_info') NOT IN ('OBJECT', 'NULL')
               OR age IS NULL
               AND json_type(j, '$.personal_info.age') <> 'NULL',
               'age', NULL),
            if(json_type(j, '$.personal_info') NOT IN ('OBJECT', 'NULL'),
               'gender', NULL),
            if(json_type(j, '$.personal_info') NOT IN ('OBJECT', 'NULL'),
               'location', NULL),
            if(json_type(j, '$.subscription') NOT IN ('OBJECT', 'NULL'),
               'plan_type', NULL),
            if(json_type(j, '$.subscription') NOT IN ('OBJECT', 'NULL')
               OR tenure_months IS NULL
               AND json_type(j, '$.subscription.tenure_months') <> 'NULL',
               'tenure_months', NULL),
            if(json_type(j, '$.subscription') NOT IN ('OBJECT', 'NULL')
               OR monthly_charges IS NULL
               AND json_type(j, '$.subscription.monthly_charges') <> 'NULL',
               'monthly_charges', NULL),
            if(json_type(j, '$.subscription') NOT IN ('OBJECT', 'NULL'),
               'billing_cycle', NULL),
            if(json_type(j, '$.usage') NOT IN ('OBJECT', 'NULL')
               OR total_call_minutes IS NULL
               AND json_type(j, '$.usage.total_call_minutes') <> 'NULL',
               'total_call_minutes', NULL),
            if(json_type(j, '$.usage') NOT IN ('OBJECT', 'NULL')
               OR data_usage_gb IS NULL
               AND json_type(j, '$.usage.data_usage_gb') <> 'NULL',
               'data_usage_gb', NULL),
            if(json_type(j, '$.usage') NOT IN ('OBJECT', 'NULL')
               OR num_sms_sent IS NULL
               AND json_type(j, '$.usage.num_sms_sent') <> 'NULL',
               'num_sms_sent', NULL),
            if(json_type(j, '$.usage') NOT IN ('OBJECT', 'NULL'),
               'streaming_services', NULL),
            if(json_type(j, '$.usage') NOT IN ('OBJECT', 'NULL')
               OR roaming_usage IS NULL
               AND json_type(j, '$.usage.roaming_usage') <> 'NULL',
               'roaming_usage', NULL),
            if(json_type(j, '$.customer_support') NOT IN ('OBJECT', 'NULL')
               OR customer_service_calls IS NULL
               AND json_type(j, '$.customer_support.customer_service_calls') <> 'NULL',
               'customer_service_calls', NULL),
            if(json_type(j, '$.customer_support') NOT IN ('OBJECT', 'NULL')
               OR customer_feedback_score IS NULL
               AND json_type(j, '$.customer_support.customer_feedback_score') <> 'NULL',
               'customer_feedback_score', NULL),
            if(json_type(j, '$.customer_support') NOT IN ('OBJECT', 'NULL')
               OR network_quality_score IS NULL
               AND json_type(j, '$.customer_support.network_quality_score') <> 'NULL',
               'network_quality_score', NULL),
            if(json_type(j, '$.payments') NOT IN ('OBJECT', 'NULL'),
               'payment_method', NULL),
            if(json_type(j, '$.payments') NOT IN ('OBJECT', 'NULL')
               OR payment_failures IS NULL
               AND json_type(j, '$.payments.payment_failures') <> 'NULL',
               'payment_failures', NULL),
            if(json_type(j, '$.payments') NOT IN ('OBJECT', 'NULL')
               OR discount_applied IS NULL
               AND json_type(j, '$.payments.discount_applied') <> 'NULL',
               'discount_applied', NULL),
            if(json_type(j, '$.additional_features') NOT IN ('OBJECT', 'NULL'),
               'device_type', NULL),
            if(json_type(j, '$.additional_features') NOT IN ('OBJECT', 'NULL'),
               'multiple_lines', NULL),
            if(json_type(j, '$.additional_features') NOT IN ('OBJECT', 'NULL'),
               'family_plan', NULL),
            if(json_type(j, '$.additional_features') NOT IN ('OBJECT', 'NULL'),
               'premium_support', NULL),
            if(json_type(j, '$.additional_features') NOT IN ('OBJECT', 'NULL')
               OR churn IS NULL
               AND json_type(j, '$.additional_features.churn') <> 'NULL',
               'churn', NULL)
        ], lambda name: name IS NOT NULL) AS mistyped,
        list_filter([
            CASE WHEN length(rtrim(gender, ' ')) > 10 THEN 'gender' END,
            CASE WHEN length(rtrim(location, ' ')) > 50 THEN 'location' END,
            CASE WHEN length(rtrim(plan_type, ' ')) > 50 THEN 'plan_type' END,
            CASE WHEN length(rtrim(billing_cycle, ' ')) > 20 THEN 'billing_cycle' END,
            CASE WHEN length(rtrim(payment_method, ' ')) > 30 THEN 'payment_method' END,
            CASE WHEN length(rtrim(device_type, ' ')) > 30 THEN 'device_type' END
        ], lambda name: name IS NOT NULL) AS too_long,
        list_filter([
            CASE WHEN abs(monthly_charges) >= 99999999.995 THEN 'monthly_charges' END,
            CASE WHEN abs(data_usage_gb) >= 99999999.995 THEN 'data_usage_gb' END,
            CASE WHEN abs(roaming_usage) >= 99999999.995 THEN 'roaming_usage' END,
            CASE WHEN abs(network_quality_score) >= 99.95 THEN 'network_quality_score' END,
            CASE WHEN trunc(customer_feedback_score) NOT BETWEEN -2147483648 AND 2147483647
                 THEN 'customer_feedback_score' END
        ], lambda name: name IS NOT NULL) AS too_large
    FROM leaves
)
SELECT *, len(too_long) + len(too_large) = 0 AS fits FROM judged
