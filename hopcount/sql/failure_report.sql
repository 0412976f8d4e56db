WITH rej AS (
  SELECT * FROM objs
  WHERE zone IN ('RAW', 'CERT') AND strpos(path, '/dq/') > 0 AND ends_with(path, '.csv')),
per AS (
  SELECT o.zone, o.path, o.file_name, count(*) AS records,
         sum(len(list_filter(c.cells, lambda x: strpos(x, 'Failed null check') > 0))) AS m0,
         sum(len(list_filter(c.cells, lambda x: strpos(x, 'Failed CapCode value') > 0))) AS m1,
         sum(len(list_filter(c.cells, lambda x: strpos(x, 'Failed CapId value') > 0))) AS m2,
         sum(len(list_filter(c.cells, lambda x: strpos(x, 'Failed year column value') > 0))) AS m3,
         sum(len(list_filter(c.cells, lambda x: strpos(x, 'Failed plate column value') > 0))) AS m4,
         sum(len(list_filter(c.cells, lambda x: strpos(x, 'Failed Volume check') > 0))) AS m5,
         sum(len(list_filter(c.cells, lambda x: strpos(x, 'Failed unique check') > 0))) AS m6
  FROM rej o JOIN cellrecs c USING (object_id) GROUP BY ALL)
SELECT CASE WHEN zone = 'CERT' THEN 'CERTIFY' ELSE zone END AS ZONE, 'BLACKBOOK' AS DATASET,
       CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}')
            THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END AS FILE_DATE,
       DATE '2025-03-21' AS PROCESSED_DATE, '04:05-06' AS PROCESSED_TIME, file_name AS FILENAME,
       records AS RECORDS, m0 AS Failed_null_check, m1 AS Failed_CapCode_value, m2 AS Failed_CapId_value,
       m3 AS Failed_year_column_value, m4 AS Failed_plate_column_value, m5 AS Failed_Volume_check,
       m6 AS Failed_unique_check
FROM per
