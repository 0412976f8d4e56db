WITH cand AS (
  SELECT substr(path, 1, strpos(path, '/Files/') + 6) AS root, folder
  FROM objs
  WHERE zone = 'RAW' AND ends_with(path, '.csv') AND strpos(path, 'metadata') = 0
    AND strpos(path, 'schema') = 0 AND strpos(path, '/Files/') > 0),
latest AS (SELECT root, max(folder) AS latest_folder FROM cand GROUP BY root)
SELECT DATASET, FILE_DATE, PROCESSED_DATE_TIME, FILENAME, SOURCE_COUNT, RAW_RECORDS, RAW_FAILED_RECORDS,
       CERT_RECORDS, CERT_FAILED_RECORDS, ANALYTIC_RECORDS, ANALYTIC_FAILED_RECORDS, RAW_COLUMN, CERT_COLUMN,
       ANALYTIC_COLUMN, BQ_STATUS, BQ_FAILED, ANALYTIC_col_sums, REASON
FROM flag f JOIN latest l
  ON strpos(f.PATH, '/Files/') > 0 AND l.root = substr(f.PATH, 1, strpos(f.PATH, '/Files/') + 6)
WHERE string_split(f.PATH, '/')[-2] = l.latest_folder
