"""Deliveries that have reached ANALYTIC in full, or whose time has run out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.functions import paths as P
from hopcount.operators import routing
from hopcount.sources.tables import FeedTables, config_broadcast, config_select
from hopcount.streaming.sinks import job_dir, publish, read_latest, stream_table

COLUMNS = ["dataset", "delivery", "status", "started_at", "completed_at", "missing_tables"]
KEYS = ["dataset", "delivery", "target_table"]
ARRIVALS = "dataset string, delivery string, target_table string, raw_at timestamp, analytic_at timestamp, last_at timestamp"


def first_arrivals(listing: DataFrame, tables: FeedTables) -> DataFrame:
    """When each delivery's files for a table first came to RAW and to ANALYTIC.
    A row without a delivery holds the time of the latest arrival of all."""
    routed = routing.routed_copies(listing, tables.feed_routes, tables.file_routes).select(
        "dataset", P.delivery("path").alias("delivery"), "target_table", "zone", "updated_at").where(F.col("delivery").isNotNull())
    clock = listing.select(*[F.lit(None).cast("string").alias(c) for c in (*KEYS, "zone")], "updated_at")
    at = lambda zone: F.min(F.when(F.col("zone") == zone, F.col("updated_at")))
    return routed.unionByName(clock).groupBy(*KEYS).agg(at("RAW").alias("raw_at"), at("ANALYTIC").alias("analytic_at"), F.max("updated_at").alias("last_at"))


def settled_deliveries(arrivals: DataFrame, tables: FeedTables, max_hours: float) -> DataFrame:
    """``complete`` and ``expired`` deliveries as of the latest arrival."""
    now = arrivals.agg(F.max("last_at").alias("_now"))
    started = (arrivals.where(F.col("delivery").isNotNull()).groupBy("dataset", "delivery").agg(F.min("raw_at").alias("started_at"))
               .where(F.col("started_at").isNotNull()))
    layouts = config_broadcast(config_select(tables.target_schema, ["target_table"]))
    expected = config_select(tables.feed_routes, ["dataset", "target_table"]).join(layouts, "target_table", "left_semi")
    due = F.col("started_at") + F.make_dt_interval(secs=F.lit(max_hours * 3600))
    on_time = F.coalesce(F.col("analytic_at") <= due, F.lit(False))
    settled = (started.join(config_broadcast(expected), "dataset").join(arrivals.select(*KEYS, "analytic_at"), KEYS, "left")
               .groupBy("dataset", "delivery", "started_at")
               .agg(F.max("analytic_at").alias("_last"), F.array_sort(F.collect_set(F.when(~on_time, F.col("target_table")))).alias("missing_tables")))
    complete = F.size("missing_tables") == 0
    return (settled.join(F.broadcast(now)).where(complete | (F.col("_now") > due))
            .select("dataset", "delivery", F.when(complete, "complete").otherwise("expired").alias("status"), "started_at",
                    F.when(complete, F.col("_last")).alias("completed_at"), "missing_tables"))


def delivery_completion(spark: SparkSession, folder: str, max_hours: float = 24.0, table: str = "delivery_completion",
                        state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the catalog table ``table`` of settled deliveries, one row each.

    The stream's state holds first arrivals per delivery and table, so order
    does not matter. Each batch stores only the arrivals that it changed; the
    result, a row per delivery, is made from the latest ones and the table is
    then pointed to it. A repeated batch writes the same again. A delivery
    runs out of time when any later file arrives anywhere, also if nothing
    more comes for it; a copy seen later corrects its row.
    """
    base = job_dir(spark, "delivery_completion", state_dir)
    tables = FeedTables(spark, folder)
    arrivals = first_arrivals(stream_table(spark, folder, "zone_objects", max_files_per_trigger), tables)

    def settle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/arrivals/epoch={batch_id}")
        latest = read_latest(spark, f"{base}/arrivals", KEYS, arrivals.columns, ARRIVALS)
        publish(settled_deliveries(latest, tables, max_hours), table, f"{base}/settled-{batch_id}")

    query = (arrivals.writeStream.outputMode("update").foreachBatch(settle)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(table).select(*COLUMNS)
