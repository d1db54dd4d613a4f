WITH known(parent, names) AS (
    VALUES
        ('root', ['customer_id', 'personal_info', 'subscription', 'usage', 'customer_support',
                  'payments', 'additional_features']),
        ('personal_info', ['age', 'gender', 'location']),
        ('subscription', ['plan_type', 'tenure_months', 'monthly_charges', 'billing_cycle']),
        ('usage', ['total_call_minutes', 'data_usage_gb', 'num_sms_sent', 'streaming_services',
                   'roaming_usage']),
        ('customer_support', ['customer_service_calls', 'customer_feedback_score',
                              'network_quality_score']),
        ('payments', ['payment_method', 'payment_failures', 'discount_applied']),
        ('additional_features', ['device_type', 'multiple_lines', 'family_plan', 'premium_support',
                                 'churn'])
), at_top AS MATERIALIZED (
    SELECT message_id, member.key, member.value, member.type
    FROM ${message_records}, json_each(j) AS member
), members AS (
    SELECT message_id, 'root' AS parent, key, type FROM at_top
    UNION ALL
    SELECT message_id, at_top.key, member.key, member.type
    FROM at_top, json_each(at_top.value) AS member
    WHERE at_top.type = 'OBJECT' AND at_top.key <> 'root'
)
SELECT parent, key AS field,
    CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN type = 'VARCHAR' THEN 'string'
         ELSE lower(type) END AS json_type,
    count(*) AS messages, min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM members JOIN known USING (parent)
WHERE key NOT IN names
GROUP BY ALL
