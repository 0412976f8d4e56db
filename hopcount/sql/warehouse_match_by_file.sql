WITH f AS (
  SELECT dataset, path, target_table, records, bucket || '/' || path AS uri FROM copies WHERE zone = 'ANALYTIC'),
l AS (
  SELECT source_uri, target_table, count(*) AS loaded, count(DISTINCT record_no) AS dr, count(DISTINCT load_ts) AS loads
  FROM warehouse_rows WHERE source_uri IS NOT NULL GROUP BY ALL),
j AS (
  SELECT f.*, coalesce(l.loaded, 0) AS loaded, coalesce(l.dr, 0) AS dr, coalesce(l.loads, 0) AS loads
  FROM f LEFT JOIN l ON l.source_uri = f.uri AND l.target_table = f.target_table)
SELECT dataset, path, target_table, records AS analytic_records, loaded AS loaded_rows,
       dr AS distinct_records, loads,
       CASE WHEN loaded = 0 THEN 'not_loaded' WHEN loaded = dr AND dr = records THEN 'match'
            WHEN dr = records AND dr < loaded THEN 'duplicated' ELSE 'mismatch' END AS status
FROM j
