WITH g AS (
  SELECT target_table, source_uri, count(*) AS rows FROM warehouse_rows
  WHERE source_uri IS NOT NULL GROUP BY ALL),
f AS (SELECT DISTINCT bucket || '/' || path AS uri, target_table FROM copies WHERE zone = 'ANALYTIC'),
r AS (
  SELECT g.*, CASE WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.uri = g.source_uri) THEN 'no_file'
                   WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.uri = g.source_uri AND f.target_table = g.target_table)
                   THEN 'other_table' END AS reason
  FROM g)
SELECT target_table, source_uri, reason, rows FROM r WHERE reason IS NOT NULL
