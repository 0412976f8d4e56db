"""Small feed tables built for one test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

SCHEMAS = {
    "feed_routes": "dataset string, prefix string, route_key string, target_table string, cadence string, key_rule string",
    "file_routes": "dataset string, file_name string, route_key string",
    "target_schema": "target_table string, ordinal int, column_name string, data_type string",
    "zone_objects": "object_id bigint, bucket string, zone string, path string, updated_at timestamp, content_type string",
    "object_lines": "object_id bigint, line_no bigint, line string",
    "warehouse_rows": "target_table string, source_uri string, load_ts timestamp, record_no bigint, veh_id bigint, amount double",
    "audit_logs": "id bigint, timestamp timestamp, api_name string, payload string",
}
START = dt.datetime(2025, 3, 1, 6)
ROOT = "vehdata/acct/DS/DAILY/Files"


def hours(n: float) -> dt.datetime:
    """``n`` hours after the first delivery."""
    return START + dt.timedelta(hours=n)


def write_feed(spark, files: list[tuple], **tables) -> str:
    """A folder with feed tables. ``files``: (zone, path, updated_at, lines); other tables as rows."""
    folder = tempfile.mkdtemp(prefix="hopcount-feed-")
    tables = {
        "feed_routes": [("DS", "F_", "A", "T_A", "DAILY", "strip"), ("DS", "F_", "B", "T_B", "DAILY", "strip")], "file_routes": [],
        "target_schema": [("T_A", 1, "veh_id", "INTEGER"), ("T_A", 2, "plate", "STRING"), ("T_A", 3, "amt", "FLOAT"), ("T_A", 4, "day", "DATE"),
                          ("T_B", 1, "code", "STRING"), ("T_B", 2, "veh_id", "INTEGER")],
        "zone_objects": [(i, f"{z.lower()}-b", z, p, at, "text/csv") for i, (z, p, at, _) in enumerate(files)],
        "object_lines": [(i, 10 * (n + 1), line) for i, (*_, lines) in enumerate(files) for n, line in enumerate(lines)],
        "warehouse_rows": [], "audit_logs": [], **tables}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
