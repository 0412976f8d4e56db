"""Checks that settle whether a delivery is complete and as its sender declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.functions import paths as P
from hopcount.operators import measures as M
from hopcount.plans.reconcile import ZoneCopies
from hopcount.plans.warehouse import match_loads
from hopcount.sources import csv_lines as C
from hopcount.sources.tables import FeedTables, config_broadcast, config_select


def delivery_signoff(spark: SparkSession, folder: str, dataset: str | None = None,
                     delivery_folder: str | None = None) -> DataFrame:
    """One row per dataset and delivery folder: tables without a file, files
    that lost records on their way to ANALYTIC, and files that the warehouse
    does not hold exactly. A delivery without any of these is signed off.

    ``dataset`` and ``delivery_folder`` (the folder's name) restrict the run;
    the content of other files is not read then.
    """
    t = FeedTables(spark, folder)

    def restrict(copies: DataFrame) -> DataFrame:
        kept = copies.where(F.col("zone").isin("RAW", "ANALYTIC") & P.delivery("path").isNotNull())
        if dataset is not None:
            kept = kept.where(F.col("dataset") == dataset)
        if delivery_folder is not None:
            kept = kept.where(F.substring_index(P.delivery("path"), "/", -1) == delivery_folder)
        return kept

    copies = ZoneCopies(t, restrict).measured.withColumn("uri", F.concat_ws("/", "bucket", "path"))
    raw, analytic = F.col("zone") == "RAW", F.col("zone") == "ANALYTIC"
    files = (match_loads(copies.select("dataset", "path", "target_table", "zone", "records", "uri"), t.warehouse_rows)
             .groupBy("dataset", "path", "target_table")
             .agg(F.max(F.when(raw, F.col("records"))).alias("_raw"), F.max(F.when(analytic, F.col("records"))).alias("_analytic"),
                  F.max(F.when(analytic, F.col("status") != "match")).alias("_unmatched"))
             .where(F.col("_raw").isNotNull()))
    lossy = F.col("_analytic").isNull() | (F.col("_analytic") < F.col("_raw"))
    unloaded = F.col("_analytic").isNull() | ((F.col("_analytic") > 0) & F.col("_unmatched"))
    per_delivery = files.groupBy("dataset", P.delivery("path").alias("delivery")).agg(
        F.collect_set("target_table").alias("_arrived"), F.count_distinct("path").alias("files"),
        F.count_distinct(F.when(lossy, F.col("path"))).alias("lossy_files"),
        F.count_distinct(F.when(unloaded, F.col("path"))).alias("unloaded_files"))
    expected = (config_select(t.feed_routes, ["dataset", "target_table"])
                .join(config_broadcast(config_select(t.target_schema, ["target_table"])), "target_table", "left_semi")
                .groupBy("dataset").agg(F.collect_set("target_table").alias("_expected")))
    missing = F.array_sort(F.array_except(F.coalesce("_expected", F.array().cast("array<string>")), F.col("_arrived")))
    return (per_delivery.join(expected, "dataset", "left").withColumn("missing_tables", missing)
            .select("dataset", "delivery", "missing_tables", "files", "lossy_files", "unloaded_files",
                    ((F.size("missing_tables") == 0) & (F.col("lossy_files") == 0) & (F.col("unloaded_files") == 0))
                    .alias("signed_off")))


DECLARED_KEYS = ("Total Records", "File Name", "Checksum")


def _same_integer(declared: Column, actual: Column) -> Column:
    """``declared`` is an integer, spaces around it aside, with the value of the plain digits ``actual``."""
    text = F.trim(declared)
    digits = F.regexp_replace(text, r"^[+-]?0*(?=[0-9])", "")
    return text.rlike(M.INTEGER_TEXT) & (digits == actual) & (~text.startswith("-") | (actual == "0"))


def sidecar_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """What senders declare about each RAW data file against what it holds.

    ``delivered`` entries come from the file's own metadata sidecar, ``resent``
    ones from the table of sidecars sent again; the first entry of a key counts.
    Totals compare as integers and checksums without regard to case. How
    delivered checksums are made is not known, so these are not judged.
    """
    t = FeedTables(spark, folder)
    files = M.raw_data_files(t.zone_objects)
    sidecars = (M.objects(t.zone_objects).where((F.col("zone") == "RAW") & F.col("path").endswith(".metadata.csv"))
                .select(F.col("object_id").alias("_sidecar"), F.regexp_replace("path", r"\.metadata\.csv$", ".csv").alias("path")))
    own = files.select("object_id", "path").join(sidecars, "path")
    entries = (C.records(M.annotated_lines_of(own.select(F.col("_sidecar").alias("object_id")), t.object_lines))
               .where(F.col("record_no") > 1).withColumn("_c", C.cells("text"))
               .select(F.col("object_id").alias("_sidecar"), F.col("record_no").alias("line_no"),
                       F.try_element_at("_c", F.lit(1)).alias("entry_key"), F.try_element_at("_c", F.lit(2)).alias("entry_value")))
    delivered = own.join(entries, "_sidecar").select("object_id", F.lit("delivered").alias("sidecar"), "line_no", "entry_key", "entry_value")
    resent = t.resent_sidecars.select("object_id", F.lit("resent").alias("sidecar"), "line_no", "entry_key", "entry_value")
    declared = (delivered.unionByName(resent).where(F.col("entry_key").isin(*DECLARED_KEYS))
                .groupBy("object_id", "sidecar", "entry_key").agg(F.min_by("entry_value", "line_no").alias("declared")))

    lines = M.lines_of(files, t.object_lines)
    sums = lines.groupBy("object_id").agg(F.sum(F.crc32(F.encode("line", "UTF-8"))).alias("_crc"))
    held = M.record_counts(files, t.object_lines).join(sums, "object_id", "left")
    key = F.col("entry_key")
    checksum = F.lower(F.lpad(F.hex(F.coalesce("_crc", F.lit(0))), 16, "0"))
    actual = (F.when(key == "Total Records", F.col("records").cast("string"))
              .when(key == "File Name", F.col("file_name"))
              .when(F.col("sidecar") == "resent", checksum))
    same = (F.when(key == "Total Records", _same_integer(F.col("declared"), F.col("actual")))
            .when(key == "File Name", F.col("declared") == F.col("actual"))
            .otherwise(F.lower("declared") == F.col("actual")))
    return (held.join(declared, "object_id").withColumn("actual", actual)
            .select("path", "sidecar", "entry_key", "declared", "actual",
                    F.when(F.col("actual").isNotNull(), ~F.coalesce(same, F.lit(False))).alias("drift")))
