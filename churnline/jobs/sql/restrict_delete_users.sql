WITH counted AS (
    SELECT DISTINCT usuario_id,
        (SELECT count(*) FROM registry_projects WHERE usuario_id = r.usuario_id) AS projects
    FROM change_requests AS r
    WHERE request_type = 'delete_user' AND usuario_id IS NOT NULL
)
SELECT *,
    CASE WHEN usuario_id NOT IN (SELECT id FROM registry_users) THEN 'not_found'
         WHEN projects > 0 THEN 'refused'
         ELSE 'deleted' END AS outcome
FROM counted
