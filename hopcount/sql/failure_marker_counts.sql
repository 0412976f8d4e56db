WITH m(marker) AS (VALUES ('Failed null check'), ('Failed CapCode value'), ('Failed CapId value'),
                          ('Failed year column value'), ('Failed plate column value'),
                          ('Failed Volume check'), ('Failed unique check')),
rej AS (
  SELECT * FROM objs
  WHERE zone IN ('RAW', 'CERT') AND strpos(path, '/dq/') > 0 AND ends_with(path, '.csv'))
SELECT o.zone, o.path, m.marker,
       sum(len(list_filter(c.cells, lambda x: strpos(x, m.marker) > 0))) AS cells
FROM rej o JOIN cellrecs c USING (object_id) CROSS JOIN m
GROUP BY o.zone, o.path, m.marker
