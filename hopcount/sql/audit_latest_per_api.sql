WITH a AS (
  SELECT CASE WHEN api_name IS NULL OR trim(api_name) = '' THEN '(none)' ELSE lower(trim(api_name)) END AS api,
         id, timestamp
  FROM audit_logs WHERE timestamp IS NOT NULL)
SELECT api, arg_max(id, (timestamp, id)) AS id, max(timestamp) AS timestamp FROM a GROUP BY api
