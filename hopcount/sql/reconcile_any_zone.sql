SELECT DATASET, FILE_DATE, PROCESSED_DATE_TIME, FILENAME, SOURCE_COUNT, RAW_RECORDS, RAW_FAILED_RECORDS, CERT_RECORDS, CERT_FAILED_RECORDS, ANALYTIC_RECORDS, ANALYTIC_FAILED_RECORDS, RAW_COLUMN, CERT_COLUMN, ANALYTIC_COLUMN, BQ_STATUS, BQ_FAILED, ANALYTIC_col_sums, REASON FROM anyzone
