WITH c AS (SELECT dataset, path, column_name, sum_value FROM sums WHERE zone = 'CERT' AND numeric),
a AS (SELECT dataset, path, column_name, sum_value FROM sums WHERE zone = 'ANALYTIC' AND numeric),
j AS (
  SELECT coalesce(c.dataset, a.dataset) AS dataset, coalesce(c.path, a.path) AS path,
         coalesce(c.column_name, a.column_name) AS column_name, c.sum_value AS cert_sum, a.sum_value AS analytic_sum
  FROM c FULL JOIN a ON a.dataset = c.dataset AND a.path = c.path AND a.column_name = c.column_name)
SELECT j.*, coalesce(CAST(cert_sum AS DECIMAL(38, 10)) = CAST(analytic_sum AS DECIMAL(38, 10)), false) AS equal
FROM j JOIN al ON al.dataset = j.dataset AND al.path = j.path
WHERE al.in_cert AND al.in_ana
