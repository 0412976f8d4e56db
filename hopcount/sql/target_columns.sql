SELECT s.target_table, s.ordinal, s.column_name, s.data_type, w.w AS column_count
FROM ts s JOIN widths w USING (target_table)
