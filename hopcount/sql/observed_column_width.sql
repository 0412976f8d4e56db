WITH f AS (
  SELECT r.zone, r.path, r.object_id, w.w FROM routed r JOIN widths w USING (target_table)),
x AS (
  SELECT f.zone, f.path, f.w, min(len(c.cells)) AS mn, max(len(c.cells)) AS mx
  FROM f JOIN counted h ON h.object_id = f.object_id
  LEFT JOIN cellrecs c ON c.object_id = f.object_id AND NOT (h.hdr = 1 AND c.record_no = 1)
  GROUP BY f.zone, f.path, f.w)
SELECT zone, path, w AS declared_columns, mn AS min_fields, mx AS max_fields,
       coalesce(mx <> w OR mn <> w, false) AS drifted
FROM x
