WITH raw AS (
  SELECT r.dataset, r.path, r.target_table, c.records, regexp_extract(r.path, '^(.*?/Files/[^/]*)/', 1) AS delivery
  FROM routed r JOIN rcount c ON c.object_id = r.object_id WHERE r.zone = 'RAW'),
l AS (
  SELECT source_uri, target_table, count(*) AS loaded, count(DISTINCT record_no) AS dr
  FROM warehouse_rows WHERE source_uri IS NOT NULL GROUP BY ALL),
ana AS (
  SELECT r.dataset, r.path, r.target_table, c.records,
         coalesce(l.loaded = c.records AND l.dr = c.records, false) AND l.loaded > 0 AS matched
  FROM routed r JOIN rcount c ON c.object_id = r.object_id
  LEFT JOIN l ON l.source_uri = r.bucket || '/' || r.path AND l.target_table = r.target_table
  WHERE r.zone = 'ANALYTIC'),
per AS (
  SELECT raw.dataset, delivery, list(DISTINCT raw.target_table) AS arrived, count(DISTINCT raw.path) AS files,
         count(DISTINCT raw.path) FILTER (WHERE ana.path IS NULL OR ana.records < raw.records) AS lossy_files,
         count(DISTINCT raw.path) FILTER (WHERE ana.path IS NULL OR (ana.records > 0 AND NOT ana.matched)) AS unloaded_files
  FROM raw LEFT JOIN ana ON ana.dataset = raw.dataset AND ana.path = raw.path AND ana.target_table = raw.target_table
  WHERE delivery <> '' GROUP BY raw.dataset, delivery),
expected AS (
  SELECT dataset, list(DISTINCT target_table) AS tables FROM fr
  WHERE target_table IN (SELECT target_table FROM target_schema) GROUP BY dataset),
found AS (
  SELECT per.*, list_sort(list_filter(coalesce(tables, []), lambda t: NOT list_contains(arrived, t))) AS missing_tables
  FROM per LEFT JOIN expected USING (dataset))
SELECT dataset, delivery, missing_tables, files, lossy_files, unloaded_files,
       len(missing_tables) = 0 AND lossy_files = 0 AND unloaded_files = 0 AS signed_off
FROM found
