SELECT o.zone, o.path, c.record_no, CAST(u.i AS INTEGER) AS cell_no, c.cells[u.i] AS cell
FROM objs o JOIN cellrecs c USING (object_id),
     LATERAL (SELECT unnest(range(1, len(c.cells) + 1)) AS i) u
WHERE o.zone IN ('RAW', 'CERT') AND strpos(o.path, '/dq/') > 0 AND ends_with(o.path, '.csv')
