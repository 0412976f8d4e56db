SELECT object_id, zone, path, file_name, folder,
       CASE WHEN folder IS NOT NULL THEN substr(folder, 1, 4) || '-' || substr(folder, 5, 2) || '-' || substr(folder, 7) END AS folder_date,
       CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}')
            THEN try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE END AS name_date
FROM objs
