WITH markers(m) AS (VALUES ('Failed null check'), ('Failed CapCode value'), ('Failed CapId value'), ('Failed year column value'),
                           ('Failed plate column value'), ('Failed Volume check'), ('Failed unique check')),
carried AS (
  SELECT DISTINCT o.zone, o.object_id, c.record_no, m
  FROM objs o JOIN cellrecs c USING (object_id), unnest(c.cells) u(cell), markers
  WHERE o.zone IN ('RAW', 'CERT') AND contains(o.path, '/dq/') AND ends_with(o.path, '.csv') AND contains(cell, m)),
record_sets AS (SELECT zone, object_id, record_no, list(m ORDER BY m) AS held FROM carried GROUP BY ALL),
wanted AS (
  SELECT list(m ORDER BY m) AS members
  FROM range(1, 128) r(bits) JOIN (SELECT m, row_number() OVER (ORDER BY m) - 1 AS i FROM markers) ON (bits >> i) & 1 = 1
  GROUP BY bits)
SELECT zone, array_to_string(members, '; ') AS markers, count(*) AS records
FROM record_sets JOIN wanted ON list_has_all(held, members)
GROUP BY ALL
