SELECT target_table, row_count FROM tcount
