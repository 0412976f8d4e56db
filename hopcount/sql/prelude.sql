-- Shared definitions for the DuckDB reference queries: routing, CSV records
-- rebuilt from object lines, record counts, sidecar totals and table counts.
fr AS (SELECT DISTINCT dataset, prefix, route_key, target_table, cadence, key_rule FROM feed_routes),
ds AS (SELECT DISTINCT dataset, prefix, cadence, key_rule FROM fr),
routes AS (SELECT DISTINCT dataset, route_key, target_table FROM fr),
ts AS (SELECT DISTINCT target_table, CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type FROM target_schema),
widths AS (SELECT target_table, count(*) AS w FROM ts GROUP BY target_table),
objs AS (
  SELECT object_id, bucket, zone, path, updated_at,
         string_split(path, '/')[-1] AS file_name,
         CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS folder
  FROM zone_objects),
datafiles AS (
  SELECT * FROM objs
  WHERE ends_with(file_name, '.csv') AND NOT ends_with(file_name, 'schema.csv')
    AND NOT ends_with(file_name, 'metadata.csv')),
sel AS (
  SELECT d.dataset, d.prefix, d.cadence, d.key_rule, f.*
  FROM datafiles f JOIN ds d ON d.prefix IS NULL OR starts_with(f.file_name, d.prefix)),
stripped AS (
  SELECT *, replace(CASE WHEN prefix IS NULL THEN file_name ELSE replace(file_name, prefix, '') END,
                    '.csv', '') AS rem
  FROM sel),
routed AS (
  SELECT s.dataset, s.zone, s.path, s.file_name, s.folder, s.bucket, s.object_id, s.updated_at,
         s.rem AS route_key, r.target_table
  FROM stripped s JOIN routes r ON r.dataset = s.dataset AND r.route_key = s.rem
  WHERE s.key_rule = 'strip'
  UNION ALL
  SELECT s.dataset, s.zone, s.path, s.file_name, s.folder, s.bucket, s.object_id, s.updated_at,
         string_split(s.rem, '_')[-1] AS route_key, r.target_table
  FROM stripped s JOIN routes r ON r.dataset = s.dataset AND r.route_key = string_split(s.rem, '_')[-1]
  WHERE s.key_rule = 'last_token'
  UNION ALL
  SELECT n.dataset, f.zone, f.path, f.file_name, f.folder, f.bucket, f.object_id, f.updated_at,
         n.route_key, r.target_table
  FROM datafiles f
  JOIN (SELECT DISTINCT dataset, file_name, route_key FROM file_routes) n ON n.file_name = f.file_name
  JOIN (SELECT DISTINCT dataset FROM ds WHERE key_rule = 'name') nd ON nd.dataset = n.dataset
  JOIN routes r ON r.dataset = n.dataset AND r.route_key = n.route_key),
ann AS (
  SELECT object_id, line_no, line, q, sp,
         coalesce(sum(q) OVER (PARTITION BY object_id ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS par
  FROM (SELECT object_id, line_no, line,
               length(line) - length(replace(line, '"', '')) AS q,
               regexp_full_match(line, '[ ' || chr(9) || ']*') AS sp
        FROM object_lines)),
ann2 AS (
  SELECT *, sum(CASE WHEN par = 0 AND NOT sp THEN 1 ELSE 0 END)
              OVER (PARTITION BY object_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rno
  FROM ann),
recs AS (
  SELECT object_id, rno AS record_no, string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM ann2 WHERE NOT (par = 0 AND sp) GROUP BY object_id, rno),
pstats AS (
  SELECT object_id, count(*) AS physical, count(*) FILTER (WHERE par = 0 AND NOT sp) AS parsed
  FROM ann GROUP BY object_id),
counted AS (
  SELECT f.*, coalesce(p.parsed, 0) AS parsed, coalesce(p.physical, 0) AS physical,
         CASE WHEN f.zone = 'ANALYTIC' AND strpos(f.path, '/dq/') = 0 AND coalesce(p.parsed, 0) > 0
              THEN 1 ELSE 0 END AS hdr
  FROM datafiles f LEFT JOIN pstats p USING (object_id)),
rcount AS (SELECT object_id, zone, path, parsed - hdr AS records, physical FROM counted),
cellrecs AS (
  SELECT object_id, record_no,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)', 1),
           lambda f: CASE WHEN NOT starts_with(f, '"') THEN f
                     WHEN regexp_matches(f, '(?s)^"(?:[^"]|"")*"')
                     THEN replace(regexp_extract(f, '(?s)^"((?:[^"]|"")*)"', 1), '""', '"')
                          || regexp_extract(f, '(?s)^"(?:[^"]|"")*"(.*)$', 1)
                     ELSE replace(substr(f, 2), '""', '"') END) AS cells,
         text
  FROM recs),
raw_data AS (SELECT * FROM datafiles WHERE zone = 'RAW' AND strpos(path, '/dq/') = 0),
side AS (SELECT * FROM objs WHERE zone = 'RAW' AND ends_with(path, '.metadata.csv')),
side_tot AS (
  SELECT c.object_id, count(*) AS n, count(DISTINCT coalesce(c.cells[2], '')) AS nd,
         arg_min(coalesce(c.cells[2], ''), c.record_no) AS first_v
  FROM cellrecs c JOIN side s USING (object_id)
  WHERE c.record_no > 1 AND c.cells[1] = 'Total Records'
  GROUP BY c.object_id),
ctl AS (
  SELECT d.path, s.path IS NOT NULL AS has_sidecar,
         CASE WHEN s.path IS NULL THEN 0
              WHEN coalesce(regexp_full_match(trim(t.first_v), '[+-]?[0-9]+'), false)
              THEN CAST(trim(t.first_v) AS BIGINT) END AS total_records,
         CASE WHEN s.path IS NULL THEN 'none'
              WHEN NOT coalesce(regexp_full_match(trim(t.first_v), '[+-]?[0-9]+'), false) THEN 'missing'
              WHEN t.nd > 1 THEN 'conflict' ELSE 'ok' END AS status
  FROM raw_data d
  LEFT JOIN side s ON s.path = regexp_replace(d.path, '\.csv$', '.metadata.csv')
  LEFT JOIN side_tot t ON t.object_id = s.object_id),
tcount AS (
  SELECT t.target_table, coalesce(c.n, 0) AS row_count
  FROM (SELECT target_table FROM fr UNION SELECT target_table FROM warehouse_rows) t
  LEFT JOIN (SELECT target_table, count(*) AS n FROM warehouse_rows GROUP BY target_table) c
  USING (target_table)),
named AS (
  SELECT r.dataset, r.zone, r.path, r.target_table, c.record_no - h.hdr AS record_no,
         s.ordinal, s.column_name, s.data_type, c.cells[s.ordinal] AS value
  FROM routed r
  JOIN counted h ON h.object_id = r.object_id
  JOIN cellrecs c ON c.object_id = r.object_id
  JOIN ts s ON s.target_table = r.target_table
  WHERE c.record_no - h.hdr >= 1),
sums AS (
  SELECT dataset, zone, path, ordinal, column_name,
         CASE WHEN bool_and(NOT miss AND regexp_full_match(value, '[+-]?[0-9]+'))
              THEN CAST(CAST(coalesce(sum(num), 0) AS DECIMAL(38, 0)) AS VARCHAR)
              ELSE CASE WHEN ends_with(regexp_replace(CAST(coalesce(sum(num), 0) AS VARCHAR), '0+$', ''), '.')
                        THEN regexp_replace(CAST(coalesce(sum(num), 0) AS VARCHAR), '0+$', '') || '0'
                        ELSE regexp_replace(CAST(coalesce(sum(num), 0) AS VARCHAR), '0+$', '') END
         END AS sum_value,
         bool_and(miss OR isnum) AS numeric
  FROM (SELECT *, CASE WHEN NOT miss AND isnum THEN CAST(value AS DECIMAL(38, 10)) END AS num
        FROM (SELECT *, value IS NULL OR value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
                     '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND',
                     '1.#QNAN', '-1.#QNAN') AS miss,
                     coalesce(regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS isnum
              FROM named))
  GROUP BY dataset, zone, path, ordinal, column_name),
copies AS (
  SELECT r.dataset, r.path, r.file_name, r.folder, r.target_table, r.zone, r.bucket, r.updated_at,
         r.object_id, c.records, c.physical
  FROM routed r JOIN rcount c ON c.object_id = r.object_id),
al AS (
  SELECT dataset, path, file_name, folder, target_table,
         bool_or(zone = 'RAW') AS in_raw, bool_or(zone = 'CERT') AS in_cert, bool_or(zone = 'ANALYTIC') AS in_ana,
         max(records) FILTER (WHERE zone = 'RAW') AS raw_n,
         max(records) FILTER (WHERE zone = 'CERT') AS cert_n,
         max(records) FILTER (WHERE zone = 'ANALYTIC') AS ana_n,
         max(physical) FILTER (WHERE zone = 'ANALYTIC') - 1 AS ana_lines,
         max(updated_at) FILTER (WHERE zone = 'RAW') AS raw_at,
         max(updated_at) FILTER (WHERE zone = 'CERT') AS cert_at,
         max(updated_at) FILTER (WHERE zone = 'ANALYTIC') AS ana_at
  FROM copies GROUP BY dataset, path, file_name, folder, target_table),
sarr AS (
  SELECT dataset, path,
         list(struct_pack(column_name := column_name, sum_value := sum_value) ORDER BY ordinal) AS col_sums
  FROM sums WHERE zone = 'ANALYTIC' AND numeric GROUP BY dataset, path),
report_base AS (
  SELECT a.*, c.total_records, c.status, w.w, coalesce(t.row_count, 0) AS n, s.col_sums,
         CASE WHEN a.in_raw THEN coalesce(a.raw_n, 0) ELSE 0 END AS raw_c,
         CASE WHEN a.in_cert THEN coalesce(a.cert_n, 0) ELSE 0 END AS cert_c,
         CASE WHEN a.in_ana THEN coalesce(a.ana_n, 0) ELSE 0 END AS ana_c,
         CASE WHEN a.in_raw THEN coalesce(c.total_records, 0) ELSE 0 END AS src
  FROM al a
  LEFT JOIN ctl c ON c.path = a.path
  LEFT JOIN widths w ON w.target_table = a.target_table
  LEFT JOIN tcount t ON t.target_table = a.target_table
  LEFT JOIN sarr s ON s.dataset = a.dataset AND s.path = a.path),
report_rows AS (
  SELECT dataset AS DATASET,
         substr(folder, 1, 4) || '-' || substr(folder, 5, 2) || '-' || substr(folder, 7) AS FILE_DATE,
         '21/03/2025 T 04:05:06' AS PROCESSED_DATE_TIME, file_name AS FILENAME,
         src AS SOURCE_COUNT, raw_c AS RAW_RECORDS,
         CASE WHEN in_raw THEN src - raw_c ELSE 0 END AS RAW_FAILED_RECORDS,
         cert_c AS CERT_RECORDS, CASE WHEN in_cert THEN raw_c - cert_c ELSE 0 END AS CERT_FAILED_RECORDS,
         ana_c AS ANALYTIC_RECORDS, CASE WHEN in_ana THEN cert_c - ana_c ELSE 0 END AS ANALYTIC_FAILED_RECORDS,
         CASE WHEN in_raw THEN coalesce(w, 0) ELSE 0 END AS RAW_COLUMN,
         CASE WHEN in_cert THEN coalesce(w, 0) ELSE 0 END AS CERT_COLUMN,
         CASE WHEN in_ana THEN coalesce(w, 0) ELSE 0 END AS ANALYTIC_COLUMN,
         CASE WHEN in_ana THEN coalesce(col_sums, []) ELSE [] END AS ANALYTIC_col_sums,
         path AS PATH, in_raw, in_ana, ana_c, ana_lines, n, status, w
  FROM report_base),
flag AS (
  SELECT *,
         CASE WHEN NOT in_ana THEN '' WHEN ana_c = n THEN 'Match' ELSE 'Not Match' END AS BQ_STATUS,
         CASE WHEN in_ana THEN abs(ana_c - n) ELSE 0 END AS BQ_FAILED,
         CASE WHEN NOT in_ana THEN '' ELSE (CASE WHEN ana_c = n THEN 'Match' ELSE 'Not Match' END)
              || ': ana_records(' || ana_c || ') vs. BQ_count(' || n || ')' END AS REASON
  FROM report_rows WHERE in_raw AND status <> 'missing' AND w IS NOT NULL),
anyzone AS (
  SELECT *,
         CASE WHEN NOT in_ana THEN '' WHEN ana_lines = n THEN 'Match' ELSE 'Not Match' END AS BQ_STATUS,
         CASE WHEN in_ana THEN abs(ana_lines - n) ELSE 0 END AS BQ_FAILED,
         CASE WHEN NOT in_ana THEN '' ELSE (CASE WHEN ana_lines = n THEN 'Match' ELSE 'Not Match' END)
              || ': ana_records(' || ana_lines || ') vs. BQ_count(' || n || ')' END AS REASON
  FROM report_rows),
rtexts AS (
  SELECT r.dataset, r.zone, r.path, c.text
  FROM routed r JOIN recs c ON c.object_id = r.object_id JOIN counted h ON h.object_id = r.object_id
  WHERE NOT (h.hdr = 1 AND c.record_no = 1)),
tcounts AS (SELECT dataset, zone, path, text, count(*) AS n FROM rtexts GROUP BY ALL)

