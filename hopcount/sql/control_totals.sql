SELECT path, has_sidecar, total_records, status FROM ctl
