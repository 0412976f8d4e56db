WITH l AS (
  SELECT DATASET AS dataset, PATH AS path,
         greatest(RAW_FAILED_RECORDS, 0) + greatest(CERT_FAILED_RECORDS, 0) + greatest(ANALYTIC_FAILED_RECORDS, 0) AS loss
  FROM flag),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY loss DESC, path ASC) AS rank FROM l)
SELECT dataset, CAST(rank AS INTEGER) AS rank, path, loss FROM r WHERE rank <= 20
