"""Row checks on a small built feed whose records repeat in part or as a whole."""

import datetime as dt
import os
import tempfile

import pytest

from hopcount.plans import quality

FILES = {
    # Two records share their first line only; one record that spans lines occurs twice.
    "RAW": ["1,21,a", '2,22,"b', 'c"', '2,22,"b', 'd"', '3,23,"e', 'f"', '3,23,"e', 'f"', "4,24,g", "5,2,h", ""],
    # The header equals a record; lines of other copies do not count as repeats.
    "ANALYTIC": ["veh_id,plate,name", "1,21,a", "veh_id,plate,name", "4,24,g", "4,24,g"],
}


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="hopcount-rows-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))

    write("feed_routes", [("DS", "F_", "A", "T_A", "DAILY", "strip")],
          "dataset string, prefix string, route_key string, target_table string, cadence string, key_rule string")
    write("file_routes", [("NM", "x.csv", "X")], "dataset string, file_name string, route_key string")
    write("target_schema", [("T_A", 1, "veh_id", "INTEGER"), ("T_A", 2, "plate", "STRING"), ("T_A", 3, "name", "STRING")],
          "target_table string, ordinal int, column_name string, data_type string")
    write("zone_objects", [(i, "b", zone, "vehdata/acct/DS/DAILY/Files/20250301/F_A.csv", dt.datetime(2025, 3, 1), "text/csv")
                           for i, zone in enumerate(FILES)],
          "object_id bigint, bucket string, zone string, path string, updated_at timestamp, content_type string")
    write("object_lines", [(i, n, line) for i, lines in enumerate(FILES.values()) for n, line in enumerate(lines)],
          "object_id bigint, line_no bigint, line string")
    return out


def test_only_suspect_records_are_compared_by_text(spark, folder):
    checked = quality.validate_delivery_rows(spark, folder)
    got = {(r.zone, r.record_no): (r.record, r.failures) for r in checked.collect()}
    unique, plate = "Failed unique check", "Failed plate column value"
    assert got == {
        ("RAW", 4): ('3,23,"e\nf"', [unique]), ("RAW", 5): ('3,23,"e\nf"', [unique]), ("RAW", 7): ("5,2,h", [plate]),
        ("ANALYTIC", 2): ("veh_id,plate,name", ["Failed CapId value", plate]),
        ("ANALYTIC", 3): ("4,24,g", [unique]), ("ANALYTIC", 4): ("4,24,g", [unique])}
    assert not [f for f in checked.inputFiles() if "object_lines" in f]
