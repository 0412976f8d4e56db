SELECT c.dataset, c.path, t.total_records AS declared, c.records AS received,
       t.total_records - c.records AS difference
FROM copies c JOIN ctl t ON t.path = c.path
WHERE c.zone = 'RAW' AND t.status IN ('ok', 'conflict') AND t.total_records <> c.records
