WITH rej AS (
  SELECT * FROM objs
  WHERE zone IN ('RAW', 'CERT') AND strpos(path, '/dq/') > 0 AND ends_with(path, '.csv')),
r AS (
  SELECT o.zone, o.path,
         len(list_filter(c.cells, lambda x: strpos(x, 'Failed null check') > 0 OR strpos(x, 'Failed CapCode value') > 0
             OR strpos(x, 'Failed CapId value') > 0 OR strpos(x, 'Failed year column value') > 0
             OR strpos(x, 'Failed plate column value') > 0 OR strpos(x, 'Failed Volume check') > 0
             OR strpos(x, 'Failed unique check') > 0)) > 0 AS flagged
  FROM rej o JOIN cellrecs c USING (object_id))
SELECT zone, path, count(*) AS records, count(*) FILTER (WHERE flagged) AS flagged_records,
       (count(*) FILTER (WHERE flagged)) / count(*) AS rate
FROM r GROUP BY zone, path
