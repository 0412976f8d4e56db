"""Delivery folders: latest delivery per root, missing delivery dates and late copies.

A delivery root is a RAW path prefix up to and including ``/Files/``; its
delivery folders are named by date (``yyyyMMdd``, or ``yyyyMM`` for monthly
feeds).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.functions import paths as P
from hopcount.operators.level_shifts import level_shifts
from hopcount.plans.reconcile import ZoneCopies, in_zones
from hopcount.sources.listing import objects
from hopcount.sources.tables import FeedTables


def delivery_candidates(zone_objects: DataFrame) -> DataFrame:
    """RAW ``.csv`` objects under a delivery root whose path names neither
    ``metadata`` nor ``schema``."""
    o = objects(zone_objects)
    return (o.where((F.col("zone") == "RAW") & P.is_csv("path") &
                    ~F.col("path").contains("metadata") & ~F.col("path").contains("schema"))
            .withColumn("root", P.delivery_root("path"))
            .where(F.col("root").isNotNull()))


def latest_delivery_frame(zone_objects: DataFrame) -> DataFrame:
    """Greatest folder name per root (plain string order) and its object count."""
    per_folder = (delivery_candidates(zone_objects)
                  .groupBy("root", "folder").agg(F.count(F.lit(1)).alias("n_files")))
    return (per_folder.groupBy("root")
            .agg(F.max("folder").alias("latest_folder"),
                 F.max_by("n_files", "folder").cast("long").alias("n_files")))


def latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return latest_delivery_frame(FeedTables(spark, folder).zone_objects)


def folder_as_date(cadence_col: F.Column) -> F.Column:
    """Date a delivery folder stands for: ``yyyyMMdd``, or for monthly feeds also
    ``yyyyMM`` (the first of the month)."""
    f = F.col("folder")
    monthly = F.when((cadence_col == "MONTHLY") & f.rlike(r"^[0-9]{6}\z"),
                     P.yyyymmdd(F.concat(f, F.lit("01"))))
    return F.coalesce(P.yyyymmdd(f), monthly)


def missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Expected delivery dates with no RAW object, per root.

    The expected calendar between a root's first and last dated delivery is
    generated per root with ``sequence`` and anti-joined to the dates seen."""
    o = objects(FeedTables(spark, folder).zone_objects).where(F.col("zone") == "RAW")
    o = o.withColumn("root", P.delivery_root("path")).where(F.col("root").isNotNull())
    o = o.withColumn("cadence", P.root_cadence("root")).withColumn("d", folder_as_date(F.col("cadence")))
    seen = o.where(F.col("d").isNotNull()).select("root", "cadence", "d").distinct()
    span = seen.groupBy("root", "cadence").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    first_of_month = F.when(F.dayofmonth("lo") == 1, F.col("lo")) \
        .otherwise(F.add_months(F.trunc("lo", "month"), 1))
    monthly = F.col("cadence") == "MONTHLY"
    start = F.when(monthly, first_of_month).otherwise(F.col("lo"))
    calendar = F.when(monthly, F.sequence(start, F.col("hi"), F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.sequence(start, F.col("hi"), F.expr("INTERVAL 1 DAY")))
    expected = (span.where(start <= F.col("hi"))
                .select("root", "cadence", F.explode(calendar).alias("d")))
    return (expected.join(seen, ["root", "cadence", "d"], "left_anti")
            .select("root", "cadence", F.col("d").alias("missing_date")))


def late_deliveries(spark: SparkSession, folder: str, max_hours: float = 48.0) -> DataFrame:
    """Copies that arrived more than ``max_hours`` after their folder's date."""
    o = objects(FeedTables(spark, folder).zone_objects).where(P.is_csv("path"))
    d = P.yyyymmdd(F.col("folder"))
    hours = (F.unix_micros("updated_at") - F.unix_micros(F.to_timestamp(d))) / F.lit(3_600_000_000)
    return (o.withColumn("folder_date", d).where(F.col("folder_date").isNotNull())
            .withColumn("hours_late", hours.cast("double"))
            .where(F.col("hours_late") > max_hours)
            .select("zone", "path", "folder_date", "updated_at", "hours_late"))


def volume_level_shifts(spark: SparkSession, folder: str, least_points: int = 5) -> DataFrame:
    """Dates from which a table's deliveries under a root are of another size for good.

    Sizes are compared by their logarithm. A series holds one point per
    delivery date, so it fits into a task however many files and records there are.
    """
    copies = ZoneCopies(FeedTables(spark, folder), in_zones("RAW"))
    files = copies.measured.select("path", "folder", "target_table", "records").distinct().withColumn("root", P.delivery_root("path"))
    dated = files.withColumn("day", folder_as_date(P.root_cadence("root"))).where(F.col("root").isNotNull() & F.col("day").isNotNull())
    points = dated.groupBy("root", "target_table", "day").agg(F.sum("records").alias("records"))

    def shifts(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("day")
        records = rows["records"].to_numpy().astype("float64")
        starts = level_shifts(np.log1p(records), least_points) if len(records) >= 2 * least_points else []
        edges = [0, *starts, len(records)]
        means = [records[a:b].mean() for a, b in zip(edges, edges[1:])]
        return rows.take(pa.array(starts, pa.int64())).select(["root", "target_table", "day"]).rename_columns(
            ["root", "target_table", "shift_date"]).append_column("records_before", pa.array(means[:-1], pa.float64())).append_column(
                "records_after", pa.array(means[1:], pa.float64()))

    return points.groupBy("root", "target_table").applyInArrow(
        shifts, "root string, target_table string, shift_date date, records_before double, records_after double")
