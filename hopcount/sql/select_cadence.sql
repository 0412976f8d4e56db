SELECT dataset, zone, path, file_name, cadence FROM sel
WHERE list_contains(string_split(path, '/'), cadence)
