"""Warehouse-side checks: per-file load matching, repeated batches, orphan loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcount.plans.reconcile import ZoneCopies, in_zones
from hopcount.plans.vehicles import vehicle_ids
from hopcount.session import cut_lineage
from hopcount.sources.tables import FeedTables


def _analytic_uris(copies: ZoneCopies) -> DataFrame:
    """Routed ANALYTIC copies with their ``<bucket>/<path>`` uri and record count."""
    return (copies.measured.where(F.col("zone") == "ANALYTIC")
            .select("dataset", "path", "target_table", "records",
                    F.concat_ws("/", "bucket", "path").alias("uri")))


def match_loads(files: DataFrame, warehouse_rows: DataFrame) -> DataFrame:
    """``files`` (uri, target_table, records) with the rows loaded from each and a status."""
    loads = (warehouse_rows.where(F.col("source_uri").isNotNull())
             .groupBy(F.col("source_uri").alias("uri"), "target_table")
             .agg(F.count(F.lit(1)).alias("loaded_rows"),
                  F.count_distinct("record_no").alias("distinct_records"),
                  F.count_distinct("load_ts").alias("loads")))
    j = files.join(loads, ["uri", "target_table"], "left")
    loaded = F.coalesce("loaded_rows", F.lit(0))
    distinct = F.coalesce("distinct_records", F.lit(0))
    status = (F.when(loaded == 0, F.lit("not_loaded"))
              .when((loaded == distinct) & (distinct == F.col("records")), F.lit("match"))
              .when((distinct == F.col("records")) & (distinct < loaded), F.lit("duplicated"))
              .otherwise(F.lit("mismatch")))
    return j.select(*files.columns, loaded.cast("long").alias("loaded_rows"),
                    distinct.cast("long").alias("distinct_records"),
                    F.coalesce("loads", F.lit(0)).cast("long").alias("loads"), status.alias("status"))


def warehouse_match_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each ANALYTIC copy against the warehouse rows loaded from it."""
    t = FeedTables(spark, folder)
    files = _analytic_uris(ZoneCopies(t, in_zones("ANALYTIC")))
    return (match_loads(files, t.warehouse_rows).withColumnRenamed("records", "analytic_records")
            .select("dataset", "path", "target_table", "analytic_records", "loaded_rows", "distinct_records",
                    "loads", "status"))


def warehouse_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from a file's arrival in ANALYTIC to its first load, per table and month of arrival.

    Reads no file content. A file loaded before it arrived has a negative lag;
    one never loaded counts in ``files`` only."""
    t = FeedTables(spark, folder)
    files = (ZoneCopies(t, in_zones("ANALYTIC")).routed
             .select("target_table", "object_id", "updated_at", F.concat_ws("/", "bucket", "path").alias("source_uri"))
             .distinct())
    first = (t.warehouse_rows.where(F.col("source_uri").isNotNull())
             .groupBy("target_table", "source_uri").agg(F.min("load_ts").alias("_first")))
    hours = (F.unix_micros("_first") - F.unix_micros("updated_at")) / F.lit(3_600_000_000)
    return (files.join(first, ["target_table", "source_uri"], "left").withColumn("_hours", hours.cast("double"))
            .groupBy("target_table", F.date_format("updated_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("files"), F.count("_hours").alias("loaded_files"),
                 F.avg("_hours").alias("avg_hours"), F.min("_hours").alias("min_hours"), F.max("_hours").alias("max_hours")))


def warehouse_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load batches holding identical rows more than once."""
    w = FeedTables(spark, folder).warehouse_rows
    cols = ["target_table", "source_uri", "load_ts", "record_no", "veh_id", "amount"]
    per_row = w.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("target_table", "source_uri", "load_ts")
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("_n").alias("_most"))
            .where(F.col("_most") > 1)
            .select("target_table", "source_uri", "load_ts", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_rows")))


def warehouse_orphan_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse row groups whose source is not a routed ANALYTIC file of their table."""
    t = FeedTables(spark, folder)
    files = _analytic_uris(ZoneCopies(t, in_zones("ANALYTIC"))).select("uri", F.col("target_table").alias("_file_table")).distinct()
    groups = (t.warehouse_rows.where(F.col("source_uri").isNotNull())
              .groupBy("target_table", "source_uri").agg(F.count(F.lit(1)).alias("rows")))
    per_uri = files.groupBy("uri").agg(F.collect_set("_file_table").alias("_tables"))
    j = groups.join(per_uri, groups["source_uri"] == per_uri["uri"], "left")
    reason = (F.when(F.col("_tables").isNull(), F.lit("no_file"))
              .when(~F.array_contains("_tables", F.col("target_table")), F.lit("other_table")))
    return (j.select("target_table", "source_uri", reason.alias("reason"), "rows")
            .where(F.col("reason").isNotNull()))


def unattributed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The likely source file of each warehouse batch that was loaded without one.

    A batch came from a file that was in ANALYTIC by then. The file that holds
    most of its vehicles is named, the latest of equals; so a batch whose
    vehicles are in no file gets the latest earlier arrival.
    """
    tables = FeedTables(spark, folder)
    loads = cut_lineage(tables.warehouse_rows.where(F.col("source_uri").isNull())
                        .groupBy("target_table", "load_ts", "veh_id").agg(F.count(F.lit(1)).alias("_rows")))
    batches = loads.groupBy("target_table", "load_ts").agg(F.sum("_rows").alias("rows"))
    last_load = loads.groupBy("target_table").agg(F.max("load_ts").alias("_last"))

    def in_time(copies: DataFrame) -> DataFrame:
        return (copies.where(F.col("zone") == "ANALYTIC").join(F.broadcast(last_load), "target_table")
                .where(F.col("updated_at") <= F.col("_last")).drop("_last"))

    copies = ZoneCopies(tables, in_time)
    file = F.struct("updated_at", "path", F.concat_ws("/", "bucket", "path").alias("uri"))

    # The latest arrival before each load: both in one order of time, files first at equal times.
    arrivals = copies.routed.groupBy("target_table", F.col("updated_at").alias("_at")).agg(F.max(file).alias("_file"))
    events = arrivals.select("*", F.lit(None).cast("timestamp").alias("load_ts")).unionByName(
        batches.select("target_table", F.col("load_ts").alias("_at"), F.lit(None).cast(arrivals.schema["_file"].dataType).alias("_file"), "load_ts"))
    so_far = Window.partitionBy("target_table").orderBy("_at", F.col("load_ts").asc_nulls_first())
    latest = (events.withColumn("_file", F.last("_file", ignorenulls=True).over(so_far)).where(F.col("load_ts").isNotNull())
              .select("target_table", "load_ts", F.lit(0).cast("long").alias("_found"), "_file"))

    wanted = loads.where(F.col("veh_id").isNotNull())
    held = (vehicle_ids(copies, ("ANALYTIC",)).join(wanted.select("target_table", "veh_id").distinct(), ["target_table", "veh_id"], "left_semi")
            .select("target_table", "veh_id", file.alias("_file")).distinct())
    found = (held.join(wanted, ["target_table", "veh_id"]).where(F.col("_file.updated_at") <= F.col("load_ts"))
             .groupBy("target_table", "load_ts", "_file").agg(F.sum("_rows").alias("_found")))
    best = (latest.unionByName(found).where(F.col("_file").isNotNull())
            .groupBy("target_table", "load_ts").agg(F.max(F.struct("_found", "_file")).alias("_best")))
    return (batches.join(best, ["target_table", "load_ts"], "left")
            .select("target_table", "load_ts", F.col("_best._file.uri").alias("source_uri"), "rows",
                    (F.coalesce("_best._found", F.lit(0)) / F.col("rows")).alias("share")))
