SELECT r.zone, r.path, c.record_no - h.hdr AS record_no, len(c.cells) AS fields, w.w AS declared
FROM routed r JOIN widths w USING (target_table)
JOIN counted h ON h.object_id = r.object_id
JOIN cellrecs c ON c.object_id = r.object_id
WHERE c.record_no - h.hdr >= 1 AND len(c.cells) <> w.w
