WITH pairs AS (
  SELECT d.path, s.object_id AS sid, t.n, t.nd, t.first_v
  FROM raw_data d
  LEFT JOIN side s ON s.path = regexp_replace(d.path, '\.csv$', '.metadata.csv')
  LEFT JOIN side_tot t ON t.object_id = s.object_id)
SELECT path, 'no_sidecar' AS reason FROM pairs WHERE sid IS NULL
UNION ALL
SELECT path, 'missing_total' FROM pairs
WHERE sid IS NOT NULL AND NOT coalesce(regexp_full_match(trim(first_v), '[+-]?[0-9]+'), false)
UNION ALL
SELECT path, 'conflicting_totals' FROM pairs WHERE sid IS NOT NULL AND nd > 1
UNION ALL
SELECT path, 'repeated_total' FROM pairs WHERE sid IS NOT NULL AND n > 1 AND nd = 1
UNION ALL
SELECT regexp_replace(s.path, '\.metadata\.csv$', '.csv'), 'orphan_sidecar' FROM side s
WHERE regexp_replace(s.path, '\.metadata\.csv$', '.csv') NOT IN (SELECT path FROM raw_data)
