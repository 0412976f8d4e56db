WITH o AS (
  SELECT substr(path, 1, strpos(path, '/Files/') + 6) AS root, folder FROM objs
  WHERE zone = 'RAW' AND strpos(path, '/Files/') > 0),
d AS (
  SELECT root, string_split(root, '/')[-3] AS cadence,
         coalesce(CASE WHEN regexp_full_match(folder, '[0-9]{8}') THEN try_strptime(folder, '%Y%m%d')::DATE END,
                  CASE WHEN string_split(root, '/')[-3] = 'MONTHLY' AND regexp_full_match(folder, '[0-9]{6}')
                       THEN try_strptime(folder || '01', '%Y%m%d')::DATE END) AS d
  FROM o),
seen AS (SELECT DISTINCT root, cadence, d FROM d WHERE d IS NOT NULL),
span AS (SELECT root, cadence, min(d) AS lo, max(d) AS hi FROM seen GROUP BY ALL),
cal AS (
  SELECT root, cadence, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM span)
SELECT c.root, c.cadence, c.d AS missing_date FROM cal c
WHERE (c.cadence <> 'MONTHLY' OR day(c.d) = 1)
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.root = c.root AND s.cadence = c.cadence AND s.d = c.d)
