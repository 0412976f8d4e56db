SELECT zone, path, record_no, ordinal, column_name, value FROM named
