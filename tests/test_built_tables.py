"""Jobs end to end on small tables built here, with odd rows: a quoted field
spanning lines, blank lines, a zero-byte copy, a header-only file, repeated
sidecar totals, a drifting schema file and a repeated record."""

import datetime as dt
import os
import tempfile

import pytest

from hopcount.plans import inventory, quality, reconcile, reload

T = dt.datetime(2025, 3, 1, 6, 0, 0)
ROOT = "vehdata/acct/DS/DAILY/Files"
OBJECTS = [
    # object_id, bucket, zone, path, updated_at
    (1, "raw-b", "RAW", f"{ROOT}/20250301/F_A.csv", T),
    (2, "raw-b", "RAW", f"{ROOT}/20250301/F_A.metadata.csv", T),
    (3, "cert-b", "CERT", f"{ROOT}/20250301/F_A.csv", T + dt.timedelta(hours=1)),
    (4, "ana-b", "ANALYTIC", f"{ROOT}/20250301/F_A.csv", T + dt.timedelta(hours=2)),
    (5, "raw-b", "RAW", f"{ROOT}/20250302/F_A.csv", T + dt.timedelta(days=1)),
    (6, "raw-b", "RAW", f"{ROOT}/20250301/F_A.schema.csv", T),
    (7, "raw-b", "RAW", f"{ROOT}/20250303/F_Z.csv", T + dt.timedelta(days=2)),
    (8, "ana-b", "ANALYTIC", f"{ROOT}/20250303/F_A.csv", T + dt.timedelta(days=2)),
]
CONTENT = {
    1: ["1,21,1.5", '2,"x', 'y",2', "   ", "NA,21,NA", "1,21,1.5"],
    2: ["Key,Value", "Total Records,5", "Total Records,5"],
    3: [],
    4: ["veh_id,plate,amt", "1,21,1.5", "", '3,"2,2",NA'],
    5: ["7,22,1"],
    6: ["column_name,data_type", "veh_id,INTEGER", "Plate,STRING", "amt,FLOAT", "extra,STRING"],
    7: ["9,23,2"],
    8: ["veh_id,plate,amt"],
}


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="hopcount-built-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))

    write("feed_routes", [("DS", "F_", "A", "T_A", "DAILY", "strip"), ("DS", "F_", "A", "T_A", "DAILY", "strip")],
          "dataset string, prefix string, route_key string, target_table string, cadence string, key_rule string")
    write("file_routes", [("NM", "x.csv", "X")], "dataset string, file_name string, route_key string")
    write("target_schema", [("T_A", 1, "veh_id", "INTEGER"), ("T_A", 2, "plate", "STRING"), ("T_A", 3, "amt", "FLOAT")],
          "target_table string, ordinal int, column_name string, data_type string")
    write("zone_objects", [(*o, "text/csv") for o in OBJECTS],
          "object_id bigint, bucket string, zone string, path string, updated_at timestamp, content_type string")
    write("object_lines", [(oid, (i + 1) * 10, line) for oid, lines in CONTENT.items() for i, line in enumerate(lines)],
          "object_id bigint, line_no bigint, line string")
    uri = f"ana-b/{ROOT}/20250301/F_A.csv"
    write("warehouse_rows", [("T_A", uri, T, 1, 1, 1.5), ("T_A", uri, T, 2, 3, None), ("T_A", None, T, 1, 9, 2.0)],
          "target_table string, source_uri string, load_ts timestamp, record_no bigint, veh_id bigint, amount double")
    return out


def test_flagship_rows(spark, folder):
    rows = {(r.FILE_DATE, r.FILENAME): r for r in reconcile.reconcile_from_raw(spark, folder).collect()}
    assert set(rows) == {("2025-03-01", "F_A.csv"), ("2025-03-02", "F_A.csv")}
    a = rows[("2025-03-01", "F_A.csv")]
    assert (a.SOURCE_COUNT, a.RAW_RECORDS, a.RAW_FAILED_RECORDS) == (5, 4, 1)
    assert (a.CERT_RECORDS, a.CERT_FAILED_RECORDS) == (0, 4)           # zero-byte CERT copy
    assert (a.ANALYTIC_RECORDS, a.ANALYTIC_FAILED_RECORDS) == (2, -2)
    assert (a.RAW_COLUMN, a.CERT_COLUMN, a.ANALYTIC_COLUMN) == (3, 3, 3)
    assert [tuple(s) for s in a.ANALYTIC_col_sums] == [("veh_id", "4"), ("amt", "1.5")]
    assert (a.BQ_STATUS, a.BQ_FAILED, a.REASON) == ("Not Match", 1, "Not Match: ana_records(2) vs. BQ_count(3)")
    b = rows[("2025-03-02", "F_A.csv")]
    assert (b.SOURCE_COUNT, b.RAW_RECORDS, b.RAW_FAILED_RECORDS, b.CERT_FAILED_RECORDS) == (0, 1, -1, 0)
    assert (b.BQ_STATUS, b.BQ_FAILED, b.REASON, list(b.ANALYTIC_col_sums)) == ("", 0, "", [])


def test_any_zone_includes_analytic_only_copy(spark, folder):
    rows = {r.FILE_DATE: r for r in reconcile.reconcile_any_zone(spark, folder).collect()}
    c = rows["2025-03-03"]                     # header-only ANALYTIC copy, no RAW copy
    assert (c.SOURCE_COUNT, c.RAW_FAILED_RECORDS, c.ANALYTIC_RECORDS, c.ANALYTIC_FAILED_RECORDS) == (0, 0, 0, 0)
    assert (c.BQ_STATUS, c.BQ_FAILED) == ("Not Match", 3)   # 1 line - 1 = 0 against 3 rows


def test_sidecar_and_counts(spark, folder):
    probs = {(r.path.split("/")[-2], r.reason) for r in inventory.sidecar_problems(spark, folder).collect()}
    assert probs == {("20250301", "repeated_total"), ("20250302", "no_sidecar"), ("20250303", "no_sidecar")}
    multi = {r.path.split("/")[-2] + r.zone: tuple(r)[2:] for r in inventory.multiline_record_files(spark, folder).collect()}
    assert multi["20250301RAW"] == (6, 0, 4, 1, 1)
    assert multi["20250301ANALYTIC"] == (4, 1, 2, 1, 0)


def test_lost_records_and_drift(spark, folder):
    lost = {(r.hop, r.record): r.lost for r in quality.lost_records(spark, folder).collect()}
    assert lost == {("RAW->CERT", "1,21,1.5"): 2, ("RAW->CERT", '2,"x\ny",2'): 1, ("RAW->CERT", "NA,21,NA"): 1}
    drift = sorted(tuple(r) for r in quality.schema_file_drift(spark, folder).collect())
    assert [d[1:] for d in drift] == [(2, "Plate", "STRING", "plate", "STRING"), (4, "extra", "STRING", None, None)]


def test_row_checks(spark, folder):
    got = {(r.zone, r.record_no): sorted(r.failures) for r in quality.validate_delivery_rows(spark, folder).collect()}
    assert got[("RAW", 1)] == ["Failed unique check"] and got[("RAW", 4)] == ["Failed unique check"]
    assert got[("RAW", 2)] == ["Failed plate column value"]
    assert got[("RAW", 3)] == ["Failed null check"]
    assert got[("ANALYTIC", 2)] == ["Failed plate column value"]


def test_reload_replaces_the_rows_of_mismatched_files(spark, folder):
    for _ in range(2):      # a rerun adds nothing twice
        got = {r.source_uri.split("/")[-2]: (r.status, r.records, r.loaded, r.rejected)
               for r in reload.warehouse_reload(spark, folder, "reload_test").collect()}
        assert got == {"20250303": ("not_loaded", 0, 0, 0)}
    assert spark.table("reload_test.T_A").count() == 0


def test_reload_sets_bad_records_aside(spark, folder):
    tables = reload.FeedTables(spark, folder)
    files = spark.createDataFrame([("T_A", 1, "RAW", "d/a.csv", "b/d/a.csv")],
                                  "target_table string, object_id bigint, zone string, path string, source_uri string")
    lines = ["1,21,1.5", "NA,,", "x,21,1.5", "1,21", "5000000000,21,1e2", "99999999999999999999,21, 1"]
    tables.object_lines = spark.createDataFrame([(1, i, x) for i, x in enumerate(lines)], "object_id bigint, line_no bigint, line string")
    checked = reload.checked_records(files, tables)
    assert [r.reason for r in checked.orderBy("record_no").collect()] == \
        [None, None, "does not fit: veh_id", "2 fields", None, "does not fit: veh_id, amt"]
    layout = [(1, "veh_id", "INTEGER"), (2, "plate", "STRING"), (3, "amt", "FLOAT")]
    spark.sql("CREATE DATABASE IF NOT EXISTS reload_parts")
    accepted = reload._typed(checked.where("reason IS NULL"), layout)
    other = accepted.where("record_no = 1").withColumn("source_path", reload.F.lit("d/it's.csv"))
    for rows, emptied in ((accepted.unionByName(other), []), (accepted, []), (accepted.where("false"), ["d/it's.csv"])):
        reload.sinks.replace_files(rows, "reload_parts.t", spark.createDataFrame([(p,) for p in emptied], "path string"))
    left = spark.table("reload_parts.t").orderBy("record_no").collect()
    assert [(r.veh_id, r.plate, r.amt, r.source_path) for r in left] == \
        [(1, "21", 1.5, "d/a.csv"), (None, "", None, "d/a.csv"), (5000000000, "21", 100.0, "d/a.csv")]
