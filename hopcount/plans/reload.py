"""Loads into the warehouse the ANALYTIC files that it lacks or holds wrongly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.functions import numbers as N
from hopcount.functions import paths as P
from hopcount.operators import measures as M
from hopcount.plans.reconcile import ZoneCopies, in_zones
from hopcount.plans.warehouse import match_loads
from hopcount.session import cut_lineage
from hopcount.sources import csv_lines as C
from hopcount.sources import sinks
from hopcount.sources.tables import FeedTables, config_broadcast, config_select
from hopcount.streaming.sinks import job_dir

# Layout types with the types of their columns; any other is kept as text.
COLUMN_TYPES = {"INTEGER": "long", "FLOAT": "double", "DATE": "date"}
QUARANTINE = "rejected_records"


def fits(cell: Column, data_type: Column) -> Column:
    """The cell is missing or has the form of its column's type; nothing is trimmed."""
    form = (F.when(data_type == "INTEGER", N.is_integer_text(cell) & cell.try_cast("long").isNotNull())
            .when(data_type == "FLOAT", N.is_plain_number(cell))
            .when(data_type == "DATE", P.iso_date(cell).isNotNull())
            .otherwise(True))
    return N.is_missing(cell) | F.coalesce(form, F.lit(False))


def checked_records(files: DataFrame, tables: FeedTables) -> DataFrame:
    """Records of ``files`` as cells, with the reason for which a record is rejected, or null."""
    layout = (M.target_columns(tables.target_schema).groupBy("target_table")
              .agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "data_type"))).alias("_layout")))
    records = (M.file_records(files, tables.object_lines).join(config_broadcast(layout), "target_table")
               .withColumn("cells", C.cells("text")))
    unfit = F.filter("_layout", lambda c: ~fits(F.try_element_at("cells", c["ordinal"]), c["data_type"]))
    reason = (F.when(F.size("cells") != F.size("_layout"), F.concat_ws(" ", F.size("cells"), F.lit("fields")))
              .when(F.size(unfit) > 0, F.concat(F.lit("does not fit: "), F.array_join(unfit["column_name"], ", "))))
    return records.select("target_table", "source_uri", F.col("path").alias("source_path"), "record_no",
                          "cells", F.col("text").alias("record"), reason.alias("reason"))


def _typed(records: DataFrame, layout: list) -> DataFrame:
    """Accepted records under their table's column names and types."""
    def column(ordinal: int, name: str, data_type: str) -> Column:
        cell = F.col("cells")[ordinal - 1]
        if data_type in COLUMN_TYPES:
            cell = F.when(~N.is_missing(cell), cell.try_cast(COLUMN_TYPES[data_type]))
        return cell.alias(name)
    return records.select(*[column(*c) for c in layout], "source_uri", "record_no", "source_path")


def warehouse_reload(spark: SparkSession, folder: str, database: str = "reloaded") -> DataFrame:
    """Reload every ANALYTIC file whose loaded rows do not match its records.

    Accepted records replace the file's rows in ``<database>.<target_table>``,
    also rows loaded from its CERT copy, which has the same path. Rejected
    ones go to ``<database>.rejected_records`` with the reason. A rerun adds
    nothing twice. The database is made below the session's checkpoint folder
    if it does not exist.

    Returns one row per file: its status before the load, and its records,
    of which some were loaded and the others rejected.
    """
    t = FeedTables(spark, folder)
    layouts = config_broadcast(config_select(t.target_schema, ["target_table"]))
    copies = (ZoneCopies(t, in_zones("ANALYTIC")).measured.join(layouts, "target_table", "left_semi")
              .select("target_table", "object_id", "zone", "path", "records", F.concat_ws("/", "bucket", "path").alias("uri"))
              .distinct())
    files = cut_lineage(match_loads(copies, t.warehouse_rows).where(F.col("status") != "match")
                        .select("target_table", "object_id", "zone", "path", "records", F.col("uri").alias("source_uri"), "status"))
    # Counted, loaded and quarantined from one reading of the files.
    records = cut_lineage(checked_records(files.drop("records", "status"), t))
    counts = records.groupBy("target_table", "source_uri").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_loaded"), F.count("reason").alias("_rejected"))
    report = cut_lineage(files.join(counts, ["target_table", "source_uri"], "left").select(
        "target_table", "source_uri", "path", "status", "records",
        *[F.coalesce(f"_{c}", F.lit(0)).alias(c) for c in ("loaded", "rejected")]))

    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{job_dir(spark, database)}'")

    columns = M.target_columns(t.target_schema).join(files.select("target_table").distinct(), "target_table", "left_semi")
    by_table: dict[str, list] = {}
    for c in columns.orderBy("target_table", "ordinal").collect():      # layouts are configuration
        by_table.setdefault(c.target_table, []).append((c.ordinal, c.column_name, c.data_type))
    for table, layout in by_table.items():
        here = F.col("target_table") == table
        sinks.replace_files(_typed(records.where(here & F.col("reason").isNull()), layout), f"{database}.`{table}`",
                            report.where(here & (F.col("loaded") == 0)).select("path"))
    clean = report.groupBy("path").agg(F.sum("rejected").alias("_n")).where("_n = 0")
    sinks.replace_files(records.where(F.col("reason").isNotNull())
                        .select("target_table", "source_uri", "record_no", "reason", "record", "source_path"),
                        f"{database}.{QUARANTINE}", clean.select("path"))
    return report.drop("path")
