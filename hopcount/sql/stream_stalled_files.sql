WITH arrivals AS (
  SELECT path, min(updated_at) FILTER (WHERE zone = 'RAW') AS raw_at,
         min(updated_at) FILTER (WHERE zone = 'ANALYTIC') AS analytic_at
  FROM zone_objects GROUP BY path)
SELECT DISTINCT r.dataset, path, raw_at, analytic_at
FROM (SELECT DISTINCT dataset, path FROM routed WHERE zone = 'RAW') r JOIN arrivals USING (path)
WHERE (SELECT max(updated_at) FROM zone_objects) > raw_at + INTERVAL 24 HOUR
  AND (analytic_at IS NULL OR analytic_at > raw_at + INTERVAL 24 HOUR)
