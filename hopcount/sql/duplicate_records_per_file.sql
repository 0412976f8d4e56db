SELECT dataset, zone, path, text AS record, n AS occurrences FROM tcounts WHERE n >= 2
