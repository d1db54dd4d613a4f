-- Leaves out the generated `id`.
WITH requested AS (
    SELECT DISTINCT request_id,
        CASE WHEN json_valid(new_row) AND ltrim(new_row)[1] = '{' THEN new_row::JSON END AS j
    FROM change_requests
    WHERE request_type = 'insert_user'
), checked AS (
    SELECT request_id, left(j ->> 'nombre', 100) AS nombre, left(j ->> 'email', 150) AS email,
        CASE WHEN j IS NULL THEN 'malformed_record'
             WHEN nombre IS NULL OR email IS NULL THEN 'missing_value'
             WHEN length(rtrim(j ->> 'nombre', ' ')) > 100
                  OR length(rtrim(j ->> 'email', ' ')) > 150 THEN 'value_too_long' END AS fault
    FROM requested
), decided AS (
    SELECT *,
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN email IN (SELECT email FROM registry_users)
                  OR request_id > min(request_id) OVER (PARTITION BY email, fault) THEN 'email_exists'
             ELSE 'inserted' END AS outcome
    FROM checked
)
SELECT request_id, outcome, nombre, email FROM decided WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT request_id, outcome FROM decided WHERE outcome <> 'inserted'
