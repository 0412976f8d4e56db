WITH cand AS (
  SELECT substr(path, 1, strpos(path, '/Files/') + 6) AS root, folder
  FROM objs
  WHERE zone = 'RAW' AND ends_with(path, '.csv') AND strpos(path, 'metadata') = 0
    AND strpos(path, 'schema') = 0 AND strpos(path, '/Files/') > 0)
SELECT root, max(folder) AS latest_folder,
       count(*) FILTER (WHERE folder = (SELECT max(c2.folder) FROM cand c2 WHERE c2.root = cand.root)) AS n_files
FROM cand GROUP BY root
