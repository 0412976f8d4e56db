WITH r AS (
  SELECT CASE WHEN strpos(path, '/Files/') > 0 THEN substr(path, 1, strpos(path, '/Files/') + 6) END AS root,
         path, target_table, records
  FROM copies WHERE zone = 'RAW' AND strpos(path, '/Files/') > 0),
m AS (SELECT root, target_table, median(records) AS med, count(*) AS k FROM r GROUP BY root, target_table)
SELECT r.root, r.path, r.target_table, r.records, CAST(m.med AS DOUBLE) AS median_records,
       CASE WHEN r.records < 0.5 * m.med THEN 'low' ELSE 'high' END AS flag
FROM r JOIN m ON m.root IS NOT DISTINCT FROM r.root AND m.target_table = r.target_table
WHERE m.k > 1 AND (r.records < 0.5 * m.med OR r.records > 2 * m.med)
