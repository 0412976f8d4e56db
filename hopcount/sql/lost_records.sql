WITH hops(before, after, hop) AS (VALUES ('RAW', 'CERT', 'RAW->CERT'), ('CERT', 'ANALYTIC', 'CERT->ANALYTIC')),
pairs AS (
  SELECT a.dataset, a.path, h.* FROM al a, hops h
  WHERE (h.before = 'RAW' AND a.in_raw AND a.in_cert) OR (h.before = 'CERT' AND a.in_cert AND a.in_ana))
SELECT p.dataset, p.path, p.hop, e.text AS record, e.n - coalesce(l.n, 0) AS lost
FROM pairs p
JOIN tcounts e ON e.dataset = p.dataset AND e.path = p.path AND e.zone = p.before
LEFT JOIN tcounts l ON l.dataset = p.dataset AND l.path = p.path AND l.zone = p.after AND l.text = e.text
WHERE e.n - coalesce(l.n, 0) > 0
