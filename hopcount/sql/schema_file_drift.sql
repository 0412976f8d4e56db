WITH sch AS (
  SELECT object_id, path, regexp_replace(file_name, '\.schema\.csv$', '.csv') AS data_name
  FROM objs WHERE zone = 'RAW' AND ends_with(path, '.schema.csv')),
cand AS (
  SELECT s.*, d.dataset, d.prefix, d.key_rule,
         replace(CASE WHEN d.prefix IS NULL THEN s.data_name ELSE replace(s.data_name, d.prefix, '') END,
                 '.csv', '') AS rem
  FROM sch s JOIN ds d ON d.prefix IS NULL OR starts_with(s.data_name, d.prefix)
  WHERE ends_with(s.data_name, '.csv') AND NOT ends_with(s.data_name, 'schema.csv')
    AND NOT ends_with(s.data_name, 'metadata.csv')),
sroute AS (
  SELECT c.object_id, c.path, r.target_table FROM cand c
  JOIN routes r ON r.dataset = c.dataset AND r.route_key = c.rem WHERE c.key_rule = 'strip'
  UNION
  SELECT c.object_id, c.path, r.target_table FROM cand c
  JOIN routes r ON r.dataset = c.dataset AND r.route_key = string_split(c.rem, '_')[-1]
  WHERE c.key_rule = 'last_token'
  UNION
  SELECT s.object_id, s.path, r.target_table FROM sch s
  JOIN (SELECT DISTINCT dataset, file_name, route_key FROM file_routes) n ON n.file_name = s.data_name
  JOIN (SELECT DISTINCT dataset FROM ds WHERE key_rule = 'name') nd ON nd.dataset = n.dataset
  JOIN routes r ON r.dataset = n.dataset AND r.route_key = n.route_key
  WHERE NOT ends_with(s.data_name, 'schema.csv') AND NOT ends_with(s.data_name, 'metadata.csv')),
laid AS (SELECT * FROM sroute WHERE target_table IN (SELECT target_table FROM ts)),
frows AS (
  SELECT l.path, l.target_table, CAST(c.record_no - 1 AS INTEGER) AS ordinal,
         c.cells[1] AS file_column, c.cells[2] AS file_type
  FROM laid l JOIN cellrecs c ON c.object_id = l.object_id WHERE c.record_no > 1),
trows AS (
  SELECT l.path, l.target_table, t.ordinal, t.column_name AS table_column, t.data_type AS table_type
  FROM laid l JOIN ts t ON t.target_table = l.target_table),
j AS (
  SELECT coalesce(f.path, t.path) AS path, coalesce(f.ordinal, t.ordinal) AS ordinal,
         f.file_column, f.file_type, t.table_column, t.table_type
  FROM frows f FULL JOIN trows t
    ON t.path = f.path AND t.target_table = f.target_table AND t.ordinal = f.ordinal)
SELECT path, ordinal, file_column, file_type, table_column, table_type FROM j
WHERE NOT (file_column IS NOT NULL AND table_column IS NOT NULL
           AND file_column = table_column AND file_type IS NOT DISTINCT FROM table_type)
