WITH cc AS (
  SELECT c.*, t.total_records, s.col_sums,
         CASE c.zone WHEN 'RAW' THEN 0 WHEN 'CERT' THEN 1 ELSE 2 END AS zo
  FROM copies c
  LEFT JOIN ctl t ON t.path = c.path
  LEFT JOIN sarr s ON s.dataset = c.dataset AND s.path = c.path AND c.zone = 'ANALYTIC'),
g AS (
  SELECT dataset, file_name, target_table,
         arg_min(struct_pack(folder := folder, zone := zone, total := total_records), (zo, path)) AS first,
         arg_max(struct_pack(n := records, total := total_records), path) FILTER (WHERE zone = 'RAW') AS raw,
         arg_max(struct_pack(n := records), path) FILTER (WHERE zone = 'CERT') AS cert,
         arg_max(struct_pack(n := records, lines := physical - 1, sums := col_sums), path)
           FILTER (WHERE zone = 'ANALYTIC') AS ana
  FROM cc GROUP BY dataset, file_name, target_table),
v AS (
  SELECT g.*, coalesce(w.w, 0) AS w, coalesce(t.row_count, 0) AS n,
         coalesce(raw.n, 0) AS raw_c, coalesce(cert.n, 0) AS cert_c, coalesce(ana.n, 0) AS ana_c
  FROM g LEFT JOIN widths w USING (target_table) LEFT JOIN tcount t USING (target_table))
SELECT dataset AS DATASET,
       substr(first.folder, 1, 4) || '-' || substr(first.folder, 5, 2) || '-' || substr(first.folder, 7) AS FILE_DATE,
       '21/03/2025 T 04:05:06' AS PROCESSED_DATE_TIME, file_name AS FILENAME,
       CASE WHEN first.zone = 'RAW' THEN coalesce(first.total, 0) ELSE 0 END AS SOURCE_COUNT,
       raw_c AS RAW_RECORDS,
       CASE WHEN raw IS NOT NULL THEN coalesce(raw.total, 0) - raw_c ELSE 0 END AS RAW_FAILED_RECORDS,
       cert_c AS CERT_RECORDS, CASE WHEN cert IS NOT NULL THEN raw_c - cert_c ELSE 0 END AS CERT_FAILED_RECORDS,
       ana_c AS ANALYTIC_RECORDS, CASE WHEN ana IS NOT NULL THEN cert_c - ana_c ELSE 0 END AS ANALYTIC_FAILED_RECORDS,
       CASE WHEN raw IS NOT NULL THEN w ELSE 0 END AS RAW_COLUMN,
       CASE WHEN cert IS NOT NULL THEN w ELSE 0 END AS CERT_COLUMN,
       CASE WHEN ana IS NOT NULL THEN w ELSE 0 END AS ANALYTIC_COLUMN,
       CASE WHEN ana IS NULL THEN '' WHEN ana.lines = n THEN 'Match' ELSE 'Not Match' END AS BQ_STATUS,
       CASE WHEN ana IS NOT NULL THEN abs(ana.lines - n) ELSE 0 END AS BQ_FAILED,
       CASE WHEN ana IS NOT NULL THEN coalesce(ana.sums, []) ELSE [] END AS ANALYTIC_col_sums,
       CASE WHEN ana IS NULL THEN '' ELSE (CASE WHEN ana.lines = n THEN 'Match' ELSE 'Not Match' END)
            || ': ana_records(' || ana.lines || ') vs. BQ_count(' || n || ')' END AS REASON
FROM v
