SELECT o.zone, o.path, coalesce(p.physical, 0) - 1 AS lines_minus_one
FROM objs o LEFT JOIN pstats p USING (object_id)
WHERE ends_with(o.path, '.csv')
