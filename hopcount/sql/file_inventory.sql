SELECT o.zone, o.path, o.file_name, o.folder, o.updated_at, p.object_id IS NULL AS is_empty
FROM objs o LEFT JOIN pstats p USING (object_id)
WHERE ends_with(o.path, '.csv')
