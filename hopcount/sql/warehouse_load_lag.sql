WITH f AS (
  SELECT DISTINCT target_table, object_id, updated_at, bucket || '/' || path AS uri FROM routed WHERE zone = 'ANALYTIC'),
l AS (SELECT target_table, source_uri, min(load_ts) AS first_load FROM warehouse_rows GROUP BY ALL),
j AS (
  SELECT f.*, (epoch_us(l.first_load) - epoch_us(f.updated_at)) / 3600000000.0 AS hours
  FROM f LEFT JOIN l ON l.source_uri = f.uri AND l.target_table = f.target_table)
SELECT target_table, strftime(updated_at, '%Y-%m') AS month, count(*) AS files, count(hours) AS loaded_files,
       avg(hours) AS avg_hours, min(hours) AS min_hours, max(hours) AS max_hours
FROM j GROUP BY ALL
