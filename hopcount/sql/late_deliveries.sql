WITH d AS (
  SELECT zone, path, updated_at,
         CASE WHEN regexp_full_match(folder, '[0-9]{8}') THEN try_strptime(folder, '%Y%m%d')::DATE END AS folder_date
  FROM objs WHERE ends_with(path, '.csv'))
SELECT zone, path, folder_date, updated_at,
       (epoch_us(updated_at) - epoch_us(CAST(folder_date AS TIMESTAMPTZ))) / 3600000000.0 AS hours_late
FROM d
WHERE folder_date IS NOT NULL
  AND (epoch_us(updated_at) - epoch_us(CAST(folder_date AS TIMESTAMPTZ))) / 3600000000.0 > 48
