WITH rc AS (
  SELECT coalesce(x.dataset, y.dataset) AS dataset, coalesce(x.path, y.path) AS path
  FROM (SELECT * FROM tcounts WHERE zone = 'RAW') x
  FULL JOIN (SELECT * FROM tcounts WHERE zone = 'CERT') y
    ON x.dataset = y.dataset AND x.path = y.path AND x.text = y.text
  WHERE x.n IS DISTINCT FROM y.n),
ca AS (
  SELECT coalesce(x.dataset, y.dataset) AS dataset, coalesce(x.path, y.path) AS path
  FROM (SELECT * FROM tcounts WHERE zone = 'CERT') x
  FULL JOIN (SELECT * FROM tcounts WHERE zone = 'ANALYTIC') y
    ON x.dataset = y.dataset AND x.path = y.path AND x.text = y.text
  WHERE x.n IS DISTINCT FROM y.n)
SELECT a.dataset, a.path,
       CASE WHEN a.in_raw AND a.in_cert
            THEN NOT EXISTS (SELECT 1 FROM rc WHERE rc.dataset = a.dataset AND rc.path = a.path) END AS raw_eq_cert,
       CASE WHEN a.in_cert AND a.in_ana
            THEN NOT EXISTS (SELECT 1 FROM ca WHERE ca.dataset = a.dataset AND ca.path = a.path) END AS cert_eq_analytic
FROM al a
