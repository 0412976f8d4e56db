WITH grid AS (
  SELECT a.dataset, a.path, z.zone FROM al a, (VALUES ('RAW'), ('CERT'), ('ANALYTIC')) z(zone)),
st AS (
  SELECT g.dataset, g.path, g.zone,
         CASE WHEN c.path IS NULL THEN 'missing' WHEN c.physical = 0 THEN 'empty'
              WHEN c.records = 0 THEN 'no_records' END AS status
  FROM grid g LEFT JOIN copies c ON c.dataset = g.dataset AND c.path = g.path AND c.zone = g.zone)
SELECT dataset, path, zone, status FROM st WHERE status IS NOT NULL
