"""Append-only sinks and the JDBC audit source on embedded Derby."""

import datetime as dt
import os

import pytest
from hopcount.sources import sinks


def test_append_existing_requires_table(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(sinks.MissingTableError):
        sinks.append_existing(df, "missing_report_table")


def test_append_or_create_appends_again(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    sinks.append_or_create(df, "rerun_report")
    sinks.append_or_create(df, "rerun_report")
    assert spark.table("rerun_report").count() == 2
    sinks.append_existing(df, "rerun_report")
    assert spark.table("rerun_report").count() == 3


def test_report_sinks(spark, scratch_dir):
    from hopcount.plans import failure_report, reconcile
    from compare import data_dir
    folder = data_dir("sf0.001")
    report = reconcile.reconcile_from_raw(spark, folder)
    with pytest.raises(sinks.MissingTableError):
        reconcile.append_report(report, "recon_report")
    sinks.create_table(spark, "recon_report", reconcile.REPORT_SCHEMA)
    reconcile.append_report(report, "recon_report")
    reconcile.append_report(report, "recon_report")
    assert spark.table("recon_report").count() == 2 * report.count()
    failure_report.append_failure_report(failure_report.failure_report(spark, folder), "failure_out")
    assert spark.table("failure_out").schema == failure_report.FAILURE_SCHEMA
