WITH m(marker) AS (VALUES ('Failed null check'), ('Failed CapCode value'), ('Failed CapId value'),
                          ('Failed year column value'), ('Failed plate column value'),
                          ('Failed Volume check'), ('Failed unique check')),
rej AS (
  SELECT *, CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}')
                 THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END AS file_date
  FROM objs WHERE zone IN ('RAW', 'CERT') AND strpos(path, '/dq/') > 0 AND ends_with(path, '.csv')),
per AS (
  SELECT o.zone, o.path, o.file_date, m.marker,
         sum(len(list_filter(c.cells, lambda x: strpos(x, m.marker) > 0))) AS cells
  FROM rej o JOIN cellrecs c USING (object_id) CROSS JOIN m GROUP BY ALL)
SELECT CASE WHEN zone = 'CERT' THEN 'CERTIFY' ELSE zone END AS zone, strftime(file_date, '%Y-%m') AS month,
       marker, count(*) AS files, sum(cells) AS cells
FROM per GROUP BY ALL
