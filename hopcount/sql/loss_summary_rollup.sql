SELECT DATASET AS dataset, substr(FILE_DATE, 1, 7) AS month, count(*) AS files,
       sum(SOURCE_COUNT) AS source, sum(RAW_RECORDS) AS raw, sum(CERT_RECORDS) AS cert,
       sum(ANALYTIC_RECORDS) AS analytic, sum(RAW_FAILED_RECORDS) AS raw_failed,
       sum(CERT_FAILED_RECORDS) AS cert_failed, sum(ANALYTIC_FAILED_RECORDS) AS analytic_failed,
       count(*) FILTER (WHERE BQ_STATUS = 'Not Match') AS not_match
FROM flag GROUP BY ROLLUP (DATASET, substr(FILE_DATE, 1, 7))
