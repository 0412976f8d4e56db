SELECT id, count(*) AS copies,
       count(DISTINCT (timestamp, api_name, payload)) = 1 AS identical
FROM audit_logs GROUP BY id HAVING count(*) > 1
