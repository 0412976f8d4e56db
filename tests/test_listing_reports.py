"""Listing, routing and report jobs on small tables, with expectations written out by hand."""

import datetime as dt

import pytest
from feed_folder import ROOT, hours, write_feed

from hopcount.functions import report as R
from hopcount.plans import deliveries, failure_report, inventory, reconcile
from hopcount.sources import sinks

REJECTS = "vehdata/acct/dq/DS/rejects/20250301_rejects.csv"
A1, A2 = f"{ROOT}/20250301/F_A.csv", f"{ROOT}/20250302/F_A.csv"
FILES = [
    ("RAW", A1, hours(0), ["1,a,1.5,", "2,b,2,"]), ("CERT", A1, hours(1), ["1,a,1.5,"]), ("ANALYTIC", A1, hours(2), ["veh_id,plate,amt,day", "1,a,1.5,"]),
    ("RAW", A2, hours(24), ["3,c,3,", "4,d,4,", "5,e,5,"]), ("RAW", f"{ROOT}/20250302/F_Z.csv", hours(24), ["1"]),
    ("RAW", "vehdata/acct/DS/MONTHLY/Files/202503/F_A.csv", hours(0), []), ("RAW", f"{ROOT}/retry/F_A.metadata.csv", hours(0), ["Key,Value"]),
    ("RAW", f"{ROOT}/20250301/F_A.CSV", hours(0), ["1"]),
    ("RAW", REJECTS, hours(3), ["id,reason", '1,"Failed null check, Failed null check"', "2,Failed null check and Failed unique check", "3,failed null check"]),
    ("CERT", REJECTS, hours(4), ["x,Failed CapId value"]), ("CERT", REJECTS.replace("0301", "0302"), hours(4), []), ("ANALYTIC", REJECTS, hours(4), ["Failed null check"]),
]


@pytest.fixture(scope="module")
def folder(spark):
    return write_feed(spark, FILES)


def test_inventory_lists_csv_objects_with_their_emptiness(spark, folder):
    got = {(r.zone, r.path): (r.file_name, r.folder, r.updated_at, r.is_empty) for r in inventory.file_inventory(spark, folder).collect()}
    assert got == {(zone, path): (path.split("/")[-1], path.split("/")[-2], at, not lines) for zone, path, at, lines in FILES if path.endswith(".csv")}


def test_columns_of_the_target_tables(spark, folder):
    got = sorted((r.target_table, r.ordinal, r.column_name, r.data_type, r.column_count) for r in inventory.target_columns(spark, folder).collect())
    assert got == [("T_A", 1, "veh_id", "INTEGER", 4), ("T_A", 2, "plate", "STRING", 4), ("T_A", 3, "amt", "FLOAT", 4), ("T_A", 4, "day", "DATE", 4),
                   ("T_B", 1, "code", "STRING", 2), ("T_B", 2, "veh_id", "INTEGER", 2)]


def test_files_outside_the_cadence_folder_are_left_out(spark, folder):
    daily = {r.path for r in inventory.select_cadence(spark, folder).collect()}
    assert daily == {A1, A2, f"{ROOT}/20250302/F_Z.csv"}
    assert {r.path for r in inventory.select_data_files(spark, folder).collect()} == daily | {"vehdata/acct/DS/MONTHLY/Files/202503/F_A.csv"}


def test_files_that_no_route_takes_or_a_zone_lacks(spark, folder):
    monthly = "vehdata/acct/DS/MONTHLY/Files/202503/F_A.csv"
    assert {tuple(r) for r in inventory.unmatched_files(spark, folder).collect()} == {
        ("DS", "RAW", f"{ROOT}/20250302/F_Z.csv", "no_route"),
        *(("DS", zone, path, f"missing_in_{zone.lower()}") for zone in ("CERT", "ANALYTIC") for path in (A2, monthly))}


def test_latest_delivery_is_the_greatest_folder_name(spark, folder):
    assert {tuple(r) for r in deliveries.latest_delivery(spark, folder).collect()} == {
        (f"{ROOT}/", "20250302", 2), ("vehdata/acct/DS/MONTHLY/Files/", "202503", 1)}


def test_marked_cells_and_files_without_records(spark, folder):
    counts = {(r.zone, r.marker): r.cells for r in inventory.failure_marker_counts(spark, folder).collect()}
    assert {k: n for k, n in counts.items() if n} == {("RAW", "Failed null check"): 2, ("RAW", "Failed unique check"): 1, ("CERT", "Failed CapId value"): 1}
    assert len(counts) == 14  # seven messages for each of the two files with records
    report = {r.ZONE: (r.RECORDS, r.Failed_null_check, r.FILE_DATE, r.PROCESSED_DATE, r.PROCESSED_TIME)
              for r in failure_report.failure_report(spark, folder, "2025-04-02 15:06:07").collect()}
    stamp = (dt.date(2025, 3, 1), dt.date(2025, 4, 2), "15:06-07")
    assert report == {"RAW": (4, 2, *stamp), "CERTIFY": (1, 0, *stamp)}


def test_deliveries_of_one_name_collapse(spark, folder):
    rows = reconcile.reconcile_by_filename(spark, folder, "2025-04-02 15:06:07").collect()
    assert [(r.FILENAME, r.FILE_DATE, r.RAW_RECORDS, r.CERT_RECORDS, r.ANALYTIC_RECORDS, r.CERT_FAILED_RECORDS, r.BQ_STATUS, r.PROCESSED_DATE_TIME) for r in rows] == [
        ("F_A.csv", "2025-03-01", 0, 1, 1, -1, "Not Match", "02/04/2025 T 15:06:07")]


def test_run_stamps(spark):
    row = spark.range(1).select(R.processed_date_time(None), R.processed_date(None), R.processed_time(None)).first()
    assert tuple(row) == ("21/03/2025 T 04:05:06", dt.date(2025, 3, 21), "04:05-06")


def test_append_inferred_takes_the_schema_from_the_rows(spark):
    for value in (1, 2):
        sinks.append_inferred(spark.createDataFrame([(value, "x")], "a long, b string"), "inferred_report")
    assert sorted(tuple(r) for r in spark.table("inferred_report").collect()) == [(1, "x"), (2, "x")]
