WITH st AS (
  SELECT object_id, count(*) AS physical, count(*) FILTER (WHERE par = 0 AND sp) AS blank,
         count(DISTINCT rno) FILTER (WHERE par = 1) AS multi
  FROM ann2 GROUP BY object_id)
SELECT c.zone, c.path, c.physical AS physical_lines, c.hdr AS header_lines, c.parsed - c.hdr AS records,
       coalesce(s.blank, 0) AS blank_lines, coalesce(s.multi, 0) AS multiline_records
FROM counted c LEFT JOIN st s USING (object_id)
WHERE c.physical <> c.parsed
