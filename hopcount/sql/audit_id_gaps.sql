WITH ids AS (SELECT DISTINCT id FROM audit_logs),
p AS (SELECT id, lag(id) OVER (ORDER BY id) AS prev FROM ids)
SELECT prev + 1 AS gap_start, id - 1 AS gap_end, id - prev - 1 AS missing FROM p WHERE id - prev > 1
