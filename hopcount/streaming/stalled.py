"""Alerts for delivered files that do not reach ANALYTIC in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.operators import routing
from hopcount.sources.tables import FeedTables
from hopcount.streaming.sinks import job_dir, publish, stream_table

ALERT_COLUMNS = ["dataset", "path", "raw_at", "analytic_at"]


def stalled_files(arrivals: DataFrame, tables: FeedTables, max_hours: float) -> DataFrame:
    """Routed RAW files without an ANALYTIC copy after ``max_hours``, as of the
    latest arrival. ``arrivals``: path, raw_at, analytic_at, last_at."""
    listing = arrivals.where(F.col("raw_at").isNotNull()).select(
        F.lit(None).cast("long").alias("object_id"), F.lit(None).cast("string").alias("bucket"),
        F.lit("RAW").alias("zone"), "path", F.col("raw_at").alias("updated_at"))
    routed = routing.routed_copies(listing, tables.feed_routes, tables.file_routes).select("dataset", "path").distinct()
    now = arrivals.agg(F.max("last_at")).scalar()
    due = F.col("raw_at") + F.make_dt_interval(secs=F.lit(max_hours * 3600))
    late = (due < now) & (F.col("analytic_at").isNull() | (F.col("analytic_at") > due))
    return routed.join(arrivals.where(F.col("raw_at").isNotNull()), "path").where(late).select(*ALERT_COLUMNS)


def stream_stalled_files(spark: SparkSession, folder: str, max_hours: float = 24.0, table: str = "stalled_files",
                         state_dir: str | None = None) -> DataFrame:
    """Keeps the current alerts in the catalog table ``table``, one row per dataset and path.

    The stream's state holds each path's first arrival in RAW and in ANALYTIC,
    so the order in which rows arrive does not matter, and a copy seen later
    corrects or withdraws an alert. Every batch writes all current alerts to a
    folder of its own, to which the table is then pointed: readers see either
    the old or the new alerts, and a repeated batch writes the same again.
    """
    base = job_dir(spark, "stream_stalled_files", state_dir)
    tables = FeedTables(spark, folder)
    first = {f"{zone.lower()}_at": F.min(F.when(F.col("zone") == zone, F.col("updated_at"))) for zone in ("RAW", "ANALYTIC")}
    arrivals = (stream_table(spark, folder, "zone_objects").groupBy("path")
                .agg(*[at.alias(name) for name, at in first.items()], F.max("updated_at").alias("last_at")))

    def alert(batch: DataFrame, batch_id: int) -> None:
        publish(stalled_files(batch, tables, max_hours), table, f"{base}/alerts-{batch_id}")

    query = (arrivals.writeStream.outputMode("complete").foreachBatch(alert)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(table).select(*ALERT_COLUMNS)
