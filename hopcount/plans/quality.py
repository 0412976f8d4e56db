"""Record-level checks over routed data file copies.

Every check starts from the same shared pieces (see ``ZoneCopies``): routed
copies, their line annotation and record counts, and their records with the
ANALYTIC header removed. Records are compared by their exact source text;
multiset comparisons count each text per copy and join the counts, so no
file's records are ever gathered into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.functions import numbers as N
from hopcount.functions import paths as P
from hopcount.operators import measures as M
from hopcount.operators import routing
from hopcount.plans.reconcile import ZoneCopies, in_zones
from hopcount.session import cut_lineage
from hopcount.sources import csv_lines as C
from hopcount.sources.tables import NARROW_MAX_ROWS, FeedTables, config_broadcast, config_select

ALL_ZONES = ("RAW", "CERT", "ANALYTIC")
HOPS = (("RAW", "CERT"), ("CERT", "ANALYTIC"))


def _copies(spark: SparkSession, folder: str, *zones: str) -> ZoneCopies:
    """Routed copies, of the given zones only if there are any."""
    return ZoneCopies(FeedTables(spark, folder), in_zones(*zones) if zones else None)


def _laid_out(copies: ZoneCopies) -> DataFrame:
    """Routed copies whose table has a layout, with its width."""
    widths = M.table_widths(copies.tables.target_schema)
    return copies.routed.join(config_broadcast(widths), "target_table")


# ------------------------------------------------------------ cells and sums

def named_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every routed copy named by position after the table's columns."""
    c = _copies(spark, folder)
    named = M.named_cells(c.records(ALL_ZONES), c.tables.target_schema)
    return named.select("zone", "path", "record_no", "ordinal", "column_name", "value")


def numeric_column_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Control sums of the numeric columns of every ANALYTIC copy."""
    copies = ZoneCopies(FeedTables(spark, folder), in_zones("ANALYTIC"), summed=("ANALYTIC",))
    return copies.sums.select("path", "ordinal", "column_name", "sum_value")


def zone_column_sum_compare(spark: SparkSession, folder: str) -> DataFrame:
    """CERT and ANALYTIC control sums side by side for paths with both copies."""
    zones = ("CERT", "ANALYTIC")
    c = ZoneCopies(FeedTables(spark, folder), in_zones(*zones), summed=zones)
    sums = c.sums
    both = (c.aligned.where(F.col("in_CERT") & F.col("in_ANALYTIC")).select("dataset", "path"))
    cert = (sums.where(F.col("zone") == "CERT")
            .select("dataset", "path", "column_name", F.col("sum_value").alias("cert_sum")))
    ana = (sums.where(F.col("zone") == "ANALYTIC")
           .select("dataset", "path", "column_name", F.col("sum_value").alias("analytic_sum")))
    joined = cert.join(ana, ["dataset", "path", "column_name"], "full").join(both, ["dataset", "path"], "left_semi")
    # A sum is written in one way, but for the ``.0`` of whole decimals.
    cert_value, analytic_value = (F.regexp_replace(c, r"\.0\z", "") for c in ("cert_sum", "analytic_sum"))
    equal = F.coalesce(cert_value == analytic_value, F.lit(False))
    return joined.select("dataset", "path", "column_name", "cert_sum", "analytic_sum", equal.alias("equal"))


def non_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of declared numeric columns that are neither missing nor plain numbers."""
    c = _copies(spark, folder)
    named = M.named_cells(c.records(ALL_ZONES), c.tables.target_schema)
    v = F.col("value")
    return (named.where(F.col("data_type").isin("INTEGER", "FLOAT") & ~N.is_missing(v) &
                        ~N.is_plain_number(v))
            .select("zone", "path", "column_name", "record_no", "value"))


# ------------------------------------------------------------ widths

def observed_column_width(spark: SparkSession, folder: str) -> DataFrame:
    """Declared width against the least and greatest field counts per copy."""
    c = _copies(spark, folder)
    widths = M.observed_widths(c.texts(ALL_ZONES), ["zone", "path"])
    base = _laid_out(c).select("zone", "path", F.col("column_count").alias("declared_columns"))
    out = base.join(widths, ["zone", "path"], "left")
    drifted = F.coalesce((F.col("max_fields") != F.col("declared_columns")) |
                         (F.col("min_fields") != F.col("declared_columns")), F.lit(False))
    return out.select("zone", "path", "declared_columns", "min_fields", "max_fields", drifted.alias("drifted"))


def ragged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose field count differs from the table's width."""
    c = _copies(spark, folder)
    recs = c.records(ALL_ZONES).join(config_broadcast(M.table_widths(c.tables.target_schema)), "target_table")
    return (recs.withColumn("fields", C.field_count("text"))
            .where(F.col("fields") != F.col("column_count"))
            .select("zone", "path", "record_no", "fields", F.col("column_count").alias("declared")))


# ------------------------------------------------------------ presence

def zone_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Which zones hold each routed path and each copy's record count."""
    a = _copies(spark, folder).aligned
    return a.select("dataset", "path", "target_table",
                    F.col("in_RAW").alias("in_raw"), F.col("in_CERT").alias("in_cert"),
                    F.col("in_ANALYTIC").alias("in_analytic"),
                    F.col("RAW_records").alias("raw_records"), F.col("CERT_records").alias("cert_records"),
                    F.col("ANALYTIC_records").alias("analytic_records"))


def empty_and_missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed path and zone: missing copy, zero-byte copy, or copy without records."""
    c = _copies(spark, folder)
    per_zone = (c.measured.groupBy("dataset", "path", "zone")
                .agg(F.max("physical_lines").alias("_lines"), F.max("records").alias("_records")))
    zones = F.explode(F.array(*[F.lit(z) for z in ALL_ZONES])).alias("zone")
    grid = c.aligned.select("dataset", "path", zones)
    status = (F.when(F.col("_lines").isNull(), F.lit("missing"))
              .when(F.col("_lines") == 0, F.lit("empty"))
              .when(F.col("_records") == 0, F.lit("no_records")))
    return (grid.join(per_zone, ["dataset", "path", "zone"], "left")
            .select("dataset", "path", "zone", status.alias("status"))
            .where(F.col("status").isNotNull()))


def zone_transit_times(spark: SparkSession, folder: str) -> DataFrame:
    """RAW to ANALYTIC transit time per routed path and out-of-order arrivals."""
    a = _copies(spark, folder).aligned.where("in_RAW")
    hours = (F.unix_micros("ANALYTIC_at") - F.unix_micros("RAW_at")) / F.lit(3_600_000_000)
    out_of_order = F.coalesce(F.col("CERT_at") < F.col("RAW_at"), F.lit(False)) | \
        F.coalesce(F.col("ANALYTIC_at") < F.col("CERT_at"), F.lit(False))
    return a.select("dataset", "path", F.col("RAW_at").alias("raw_at"), F.col("CERT_at").alias("cert_at"),
                    F.col("ANALYTIC_at").alias("analytic_at"),
                    hours.cast("double").alias("raw_to_analytic_hours"), out_of_order.alias("out_of_order"))


# ------------------------------------------------------------ record texts

def _text_counts(copies: ZoneCopies, zones: tuple[str, ...]) -> DataFrame:
    """Occurrences of each record text per copy (all routed copies, layout or not)."""
    recs = copies.texts(zones, laid_out=False)
    return recs.groupBy("dataset", "zone", "path", F.col("text").alias("record")) \
        .agg(F.count(F.lit(1)).alias("n"))


def _text_counts_by_zone(copies: ZoneCopies) -> DataFrame:
    """Occurrences of each record text in every zone's copy of a path, side by
    side; null where the zone has no copy. One grouping serves both hops."""
    flags = copies.routed.groupBy("dataset", "path").agg(
        *[F.bool_or(F.col("zone") == z).alias(f"in_{z}") for z in ALL_ZONES])
    counts = copies.texts(ALL_ZONES, laid_out=False).groupBy("dataset", "path", F.col("text").alias("record")).agg(
        *[F.count(F.when(F.col("zone") == z, 1)).alias(z) for z in ALL_ZONES])
    return counts.join(flags, ["dataset", "path"]).select(
        "dataset", "path", "record", *[F.when(F.col(f"in_{z}"), F.col(z)).alias(z) for z in ALL_ZONES])


def surplus_texts(copies: ZoneCopies, hops: tuple[tuple[str, str], ...] = HOPS) -> DataFrame:
    """Records that a hop's two copies hold unequally often: how many were ``lost``, or gained if negative."""
    changes = F.array(*[F.struct(F.lit(f"{before}->{after}").alias("hop"), (F.col(before) - F.col(after)).alias("lost"))
                        for before, after in hops])
    return (_text_counts_by_zone(copies).select("dataset", "path", "record", F.inline(changes))
            .where(F.col("lost") != 0).select("dataset", "path", "hop", "record", "lost"))


def lost_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that occur more often in the earlier copy of a hop than in the later one."""
    return surplus_texts(_copies(spark, folder)).where(F.col("lost") > 0)


def duplicate_records_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Record texts repeated within one copy."""
    counts = _text_counts(_copies(spark, folder), ALL_ZONES)
    return (counts.where(F.col("n") >= 2)
            .select("dataset", "zone", "path", "record", F.col("n").alias("occurrences")))


def zone_content_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Whether consecutive zone copies hold the same multiset of records; null without both copies."""
    c = _copies(spark, folder)
    names = {"raw_eq_cert": HOPS[0], "cert_eq_analytic": HOPS[1]}
    differs = _text_counts_by_zone(c).groupBy("dataset", "path").agg(
        *[F.bool_or(F.col(before) != F.col(after)).alias(f"_{name}") for name, (before, after) in names.items()])
    both = c.routed.groupBy("dataset", "path").agg(
        *[(F.bool_or(F.col("zone") == before) & F.bool_or(F.col("zone") == after)).alias(name)
          for name, (before, after) in names.items()])
    return both.join(differs, ["dataset", "path"], "left").select(
        "dataset", "path", *[F.when(F.col(name), ~F.coalesce(f"_{name}", F.lit(False))).alias(name) for name in names])


# ------------------------------------------------------------ sidecars and deliveries

def source_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Routed RAW files whose declared total differs from their record count."""
    c = _copies(spark, folder, "RAW")
    raw = c.measured.where(F.col("zone") == "RAW").select("dataset", "path", "records")
    ctl = c.control.where(F.col("status").isin("ok", "conflict"))
    return (raw.join(ctl, "path")
            .where(F.col("total_records") != F.col("records"))
            .select("dataset", "path", F.col("total_records").alias("declared"),
                    F.col("records").alias("received"),
                    (F.col("total_records") - F.col("records")).alias("difference")))


def _content_fingerprints(copies: ZoneCopies, files: DataFrame) -> DataFrame:
    """Order-sensitive content fingerprint per object: line count and two
    64-bit hash sums over (position, line). Zero-byte objects get zeros."""
    lines = copies.annotated.join(files.select("object_id").distinct(), "object_id", "left_semi")
    fp = lines.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64("line_pos", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64("line", "line_pos").cast("decimal(38,0)")).alias("_h2"))
    return (files.select("object_id").distinct().join(fp, "object_id", "left")
            .select("object_id", F.struct(F.coalesce("_n", F.lit(0)).alias("n"),
                                          F.coalesce("_h1", F.lit(0)).alias("h1"),
                                          F.coalesce("_h2", F.lit(0)).alias("h2")).alias("content")))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """File names delivered at two or more RAW paths, with folders and distinct contents."""
    c = _copies(spark, folder, "RAW")
    raw = c.routed.where((F.col("zone") == "RAW") & ~P.is_reject_path("path"))
    fp = _content_fingerprints(c, raw)
    return (raw.join(fp, "object_id")
            .groupBy("dataset", "file_name")
            .agg(F.count_distinct("path").alias("n_paths"), F.min("folder").alias("first_folder"),
                 F.max("folder").alias("last_folder"), F.count_distinct("content").alias("distinct_contents"))
            .where(F.col("n_paths") >= 2))


def volume_anomaly_flags(spark: SparkSession, folder: str, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """RAW files far below or above the median volume of their table under their root."""
    c = _copies(spark, folder, "RAW")
    raw = (c.measured.where(F.col("zone") == "RAW")
           .select(P.delivery_root("path").alias("root"), "path", "target_table", "records"))
    med = (raw.groupBy("root", "target_table")
           .agg(F.median("records").cast("double").alias("median_records"), F.count(F.lit(1)).alias("_files")))
    flag = (F.when(F.col("records") < low * F.col("median_records"), F.lit("low"))
            .when(F.col("records") > high * F.col("median_records"), F.lit("high")))
    return (raw.join(med, ["root", "target_table"])
            .where(F.col("_files") > 1).withColumn("flag", flag).where(F.col("flag").isNotNull())
            .select("root", "path", "target_table", "records", "median_records", "flag"))


def schema_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered schema files against the layout of the table their data file routes to."""
    t = FeedTables(spark, folder)
    schema_objs = t.zone_objects.where((F.col("zone") == "RAW") & F.col("path").endswith(".schema.csv"))
    as_data = schema_objs.withColumn("schema_path", F.col("path")) \
        .withColumn("path", F.regexp_replace("path", r"\.schema\.csv$", ".csv"))
    routed = routing.routed_copies(as_data, t.feed_routes, t.file_routes)
    routed = (routed.join(as_data.select("object_id", "schema_path"), "object_id")
              .join(config_broadcast(config_select(t.target_schema, ["target_table"])), "target_table", "left_semi"))
    ann = M.annotated_lines_of(routed, t.object_lines)
    recs = (C.records(ann).join(routed.select("object_id", "schema_path", "target_table"), "object_id")
            .where(F.col("record_no") > 1)
            .withColumn("_c", C.cells("text"))
            .select(F.col("schema_path").alias("path"), "target_table",
                    (F.col("record_no") - 1).cast("int").alias("ordinal"),
                    F.try_element_at("_c", F.lit(1)).alias("file_column"),
                    F.try_element_at("_c", F.lit(2)).alias("file_type")))
    layout = config_broadcast(M.target_columns(t.target_schema)
                              .select("target_table", "ordinal", F.col("column_name").alias("table_column"),
                                      F.col("data_type").alias("table_type")))
    expected = routed.select(F.col("schema_path").alias("path"), "target_table").join(layout, "target_table")
    joined = recs.join(expected, ["path", "target_table", "ordinal"], "full")
    same = F.coalesce((F.col("file_column") == F.col("table_column")) &
                      (F.col("file_type") == F.col("table_type")), F.lit(False)) & \
        F.col("file_column").isNotNull() & F.col("table_column").isNotNull()
    return (joined.where(~same)
            .select("path", "ordinal", "file_column", "file_type", "table_column", "table_type"))


# ------------------------------------------------------------ approximate profiles

def approx_distinct_ids_per_file(spark: SparkSession, folder: str, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct non-missing first-column values per routed copy with
    records, by sketches of ``2 ** log_buckets`` buckets (relative standard error below 1%)."""
    c = _copies(spark, folder)
    first = (M.named_cells(c.texts(ALL_ZONES), c.tables.target_schema)
             .where(F.col("ordinal") == 1))
    return (first.groupBy("zone", "path")
            .agg(F.count(F.lit(1)).alias("exact_records"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(
                     F.when(~N.is_missing("value"), F.col("value")), log_buckets)), F.lit(0)).cast("double").alias("approx_distinct")))


def approx_record_count_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of records per copy, per dataset and zone."""
    m = _copies(spark, folder).measured
    q = F.percentile_approx("records", [0.5, 0.9, 0.99], accuracy)
    return (m.groupBy("dataset", "zone")
            .agg(F.count(F.lit(1)).alias("n_files"), q.alias("_q"))
            .select("dataset", "zone", "n_files", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


# ------------------------------------------------------------ row checks

def _first_line_digest(text: str) -> F.Column:
    """Digest of a copy and a record's first line."""
    return F.xxhash64("_copy", F.substring_index(text, "\n", 1))


def _repeated_lines(files: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Digests of the lines that occur more than once in a copy. A repeated
    record has a repeated first line, so all other records are unique."""
    lines = object_lines.where(~C.spaces_only()).join(
        config_broadcast(files.select("object_id", "_copy"), NARROW_MAX_ROWS), "object_id")
    counts = lines.groupBy(_first_line_digest("line").alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    return cut_lineage(counts.where(F.col("_n") > 1).select("_digest"))


def validate_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level data-quality checks on every routed copy; failing records are
    quarantined with the messages of the checks they fail.

    Checks (each applies where the table has the column):

    * ``Failed null check`` – ``veh_id`` or ``veh_code`` missing, or the record
      is shorter than the layout;
    * ``Failed CapId value`` – ``veh_id`` present but not a positive integer;
    * ``Failed CapCode value`` – ``veh_code`` present but not ten upper-case
      letters or digits;
    * ``Failed year column value`` – ``model_year`` present but not a year
      between 1900 and 2100;
    * ``Failed plate column value`` – ``plate`` present but not two digits;
    * ``Failed Volume check`` – ``volume`` present but not a whole number >= 0;
    * ``Failed unique check`` – the record text occurs more than once in its copy.
    """
    c = _copies(spark, folder)
    files = cut_lineage(_laid_out(c).where(F.col("zone").isin(*ALL_ZONES)).select(
        "object_id", "dataset", "zone", "path", "target_table", "column_count", F.xxhash64("dataset", "zone", "path").alias("_copy"),
        F.when(M.has_header(), 1).otherwise(0).alias("_header"), F.monotonically_increasing_id().alias("_file")))
    names = (c.tables.target_schema.groupBy("target_table")
             .agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.col("ordinal").cast("int"))))
                  .alias("_pos")))
    recs = (C.records(c.annotated)
            .join(config_broadcast(files.select("object_id", "_file", "_copy", "_header", "target_table", "column_count"),
                                   NARROW_MAX_ROWS), "object_id")
            .withColumn("record_no", (F.col("record_no") - F.col("_header")).cast("long")).where(F.col("record_no") >= 1)
            .join(config_broadcast(names), "target_table").withColumn("_cells", C.cells("text")))

    def cell(name: str) -> F.Column:
        return F.try_element_at("_cells", F.try_element_at("_pos", F.lit(name)))

    def has(name: str) -> F.Column:
        return F.array_contains(F.map_keys("_pos"), name)

    def present(name: str) -> F.Column:
        return has(name) & ~N.is_missing(cell(name))

    checks = [
        ("Failed null check", (has("veh_id") & N.is_missing(cell("veh_id"))) |
         (has("veh_code") & N.is_missing(cell("veh_code"))) | (F.size("_cells") < F.col("column_count"))),
        ("Failed CapCode value", present("veh_code") & ~cell("veh_code").rlike(r"^[A-Z0-9]{10}\z")),
        ("Failed CapId value", present("veh_id") & ~cell("veh_id").rlike(r"^[1-9][0-9]*\z")),
        ("Failed year column value", present("model_year") &
         ~F.coalesce(cell("model_year").rlike(r"^[0-9]{4}\z") &
                     cell("model_year").try_cast("int").between(1900, 2100), F.lit(False))),
        ("Failed plate column value", present("plate") & ~cell("plate").rlike(r"^[0-9]{2}\z")),
        ("Failed Volume check", present("volume") & ~cell("volume").rlike(r"^[0-9]+\z")),
    ]
    failures = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(msg))
                                         for msg, cond in checks]))
    checked = recs.select("_file", "record_no", "text", failures.alias("failures"), _first_line_digest("text").alias("_digest"))
    repeated = config_broadcast(_repeated_lines(files, c.tables.object_lines), NARROW_MAX_ROWS).withColumn("_repeated", F.lit(True))
    # Few records fail or may be repeated; only these are compared by their whole text.
    suspects = cut_lineage(checked.join(repeated, "_digest", "left")
                           .where((F.size("failures") > 0) | F.col("_repeated"))
                           .join(files.select("_file", "dataset", "zone", "path", "target_table"), "_file")
                           .drop("_file", "_digest"))
    copy_text = ["dataset", "zone", "path", "text"]
    repeats = (suspects.where("_repeated").groupBy(*copy_text).agg(F.count(F.lit(1)).alias("_copies"))
               .where(F.col("_copies") > 1))
    unique_check = F.when(F.col("_copies").isNotNull(), F.lit("Failed unique check"))
    return (suspects.join(repeats, copy_text, "left")
            .withColumn("failures", F.array_compact(F.array_append("failures", unique_check))).where(F.size("failures") > 0)
            .select("dataset", "zone", "path", "target_table", "record_no",
                    F.col("text").alias("record"), "failures"))
