-- Leaves out the generated `id`.
WITH requested AS (
    SELECT DISTINCT request_id, usuario_id,
        CASE WHEN json_valid(new_row) AND ltrim(new_row)[1] = '{' THEN new_row::JSON END AS j
    FROM change_requests
    WHERE request_type = 'insert_project'
), decided AS (
    SELECT request_id,
        left(j ->> 'nombre_proyecto', 200) AS nombre_proyecto,
        j ->> 'descripcion' AS descripcion,
        usuario_id,
        try_cast(j ->> 'fecha_inicio' AS DATE) AS fecha_inicio,
        try_cast(j ->> 'fecha_fin' AS DATE) AS fecha_fin,
        CASE WHEN json_exists(j, '$.estado') THEN left(j ->> 'estado', 50) ELSE 'activo' END AS estado,
        CASE WHEN j IS NULL THEN 'malformed_record'
             WHEN nombre_proyecto IS NULL THEN 'missing_value'
             WHEN length(rtrim(j ->> 'nombre_proyecto', ' ')) > 200
                  OR length(rtrim(j ->> 'estado', ' ')) > 50 THEN 'value_too_long'
             WHEN strftime(fecha_inicio, '%Y-%m-%d') IS DISTINCT FROM (j ->> 'fecha_inicio')
                  OR strftime(fecha_fin, '%Y-%m-%d') IS DISTINCT FROM (j ->> 'fecha_fin')
                  THEN 'bad_date'
             WHEN usuario_id IS NOT NULL AND usuario_id NOT IN (SELECT id FROM registry_users)
                  THEN 'unknown_user'
             ELSE 'inserted' END AS outcome
    FROM requested
)
SELECT request_id, outcome, * EXCLUDE (request_id, outcome) FROM decided WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT request_id, outcome FROM decided WHERE outcome <> 'inserted'
