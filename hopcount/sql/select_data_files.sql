SELECT dataset, zone, path, file_name FROM sel
