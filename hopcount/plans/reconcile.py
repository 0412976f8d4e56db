"""Zone reconciliation: follow each routed data file from RAW through CERT and
ANALYTIC into its warehouse table and report counts, losses and a verdict.

One reading of all routed copies' lines gives record counts and control sums of
nearly all files. Lines of the others (quoted fields that may span lines, very
long numbers) and of sidecars are copied out in a second reading. The plan folds
the copies of one path into one row with a single grouping, and only then joins
the small per-file and per-table results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from hopcount.functions import paths as P
from hopcount.functions import report as R
from hopcount.operators import measures as M
from hopcount.operators import routing, survey
from hopcount.sources import csv_lines as C
from hopcount.session import cut_lineage
from hopcount.sources import sinks
from hopcount.sources.tables import NARROW_MAX_ROWS, FeedTables, config_broadcast, config_select

REPORT_COLUMNS = [
    "DATASET", "FILE_DATE", "PROCESSED_DATE_TIME", "FILENAME", "SOURCE_COUNT",
    "RAW_RECORDS", "RAW_FAILED_RECORDS", "CERT_RECORDS", "CERT_FAILED_RECORDS",
    "ANALYTIC_RECORDS", "ANALYTIC_FAILED_RECORDS", "RAW_COLUMN", "CERT_COLUMN", "ANALYTIC_COLUMN",
    "BQ_STATUS", "BQ_FAILED", "ANALYTIC_col_sums", "REASON",
]

SUMS_TYPE = "array<struct<column_name:string,sum_value:string>>"

# Declared schema of the reconciliation report table.
REPORT_SCHEMA = StructType([
    *[StructField(c, StringType()) for c in ("DATASET", "FILE_DATE", "PROCESSED_DATE_TIME", "FILENAME")],
    *[StructField(c, LongType()) for c in REPORT_COLUMNS[4:14]],
    StructField("BQ_STATUS", StringType()), StructField("BQ_FAILED", LongType()),
    StructField("ANALYTIC_col_sums", ArrayType(StructType([
        StructField("column_name", StringType()), StructField("sum_value", StringType())]))),
    StructField("REASON", StringType()),
])


def append_report(report: DataFrame, table: str) -> None:
    """Append flagship rows to an existing report table under the declared schema."""
    sinks.append_existing(report, table, REPORT_SCHEMA)


def append_report_inferred(report: DataFrame, table: str) -> None:
    """Append any-zone rows, the table's schema taken from the rows (created if needed)."""
    sinks.append_inferred(report, table)


def in_zones(*zones: str) -> Callable[[DataFrame], DataFrame]:
    """Narrows routed copies to those of the given zones."""
    return lambda copies: copies.where(F.col("zone").isin(*zones))


@dataclass
class ZoneCopies:
    """Routed copies of every zone with their measures, computed once."""

    tables: FeedTables
    # Optional narrowing of the routed copies (for example to the paths an
    # incremental run has to refresh); applied before anything is measured.
    restrict: Callable[[DataFrame], DataFrame] | None = None
    # Zones whose control sums are wanted; they are counted while lines are first read.
    summed: tuple[str, ...] = ()

    @cached_property
    def routed(self) -> DataFrame:
        t = self.tables
        copies = routing.routed_copies(t.zone_objects, t.feed_routes, t.file_routes)
        if self.restrict is not None:
            copies = self.restrict(copies)
        # One row per routed object: small next to the lines, and used by every
        # later step. Materialising it once keeps plans and recomputation short.
        return cut_lineage(copies)

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of the routed copies."""
        ids = config_broadcast(self.routed.select("object_id").distinct(), NARROW_MAX_ROWS)
        return self.tables.object_lines.join(ids, "object_id", "left_semi")

    @cached_property
    def scan(self) -> C.LineScan:
        """Scan of the routed copies' lines, stored once: counts come from it
        alone, and record texts start from it."""
        if self.summed:
            profile = survey.profile(self.surveyed)
            quoted = M.lines_of(profile.where("has_open_quotes"), self.reread)
            return C.LineScan(profile, cut_lineage(C.chunk_states(quoted)))
        return C.scan_lines(self.lines, keep=cut_lineage)

    @cached_property
    def surveyed(self) -> DataFrame:
        """Counts per file and cell position, from the first reading."""
        t = self.tables
        return cut_lineage(survey.survey_lines(self.routed, t.object_lines, t.target_schema, self.summed))

    @cached_property
    def reread(self) -> DataFrame:
        """Lines of the files that the first reading does not settle, and of sidecars."""
        again = survey.unsettled(self.surveyed).unionByName(M.sidecars(self.listing).select("object_id"))
        return cut_lineage(M.lines_of(again, self.tables.object_lines))

    @cached_property
    def annotated(self) -> DataFrame:
        """Full per-line CSV state (record positions) of the routed copies."""
        return C.annotate_lines(self.lines)

    @cached_property
    def measured(self) -> DataFrame:
        """One row per routed copy: records, physical lines and table width
        (null width when the table has no layout)."""
        t = self.tables
        counts = M.record_counts(self.routed, t.object_lines, self.scan)
        widths = M.table_widths(t.target_schema)
        return counts.join(widths, "target_table", "left")

    def _laid_out_files(self, zones: tuple[str, ...]) -> DataFrame:
        layouts = config_broadcast(config_select(self.tables.target_schema, ["target_table"]))
        return (self.routed.where(F.col("zone").isin(*zones))
                .join(layouts, "target_table", "left_semi"))

    def records(self, zones: tuple[str, ...]) -> DataFrame:
        """Numbered records (header dropped) of copies in ``zones`` whose table has a layout."""
        return M.file_records(self._laid_out_files(zones), self.tables.object_lines, self.annotated)

    def texts(self, zones: tuple[str, ...], laid_out: bool = True) -> DataFrame:
        """Record texts (header dropped, no positions) of copies in ``zones``."""
        files = self._laid_out_files(zones) if laid_out else self.routed.where(F.col("zone").isin(*zones))
        return M.file_record_texts(files, self.tables.object_lines, self.scan)

    @cached_property
    def sums(self) -> DataFrame:
        """Control sums per copy in the ``summed`` zones: dataset, zone, path, ordinal, column_name, sum_value."""
        keys, schema = ["dataset", "zone", "path"], self.tables.target_schema
        files = self._laid_out_files(self.summed)
        again = files.join(survey.unsettled(self.surveyed), "object_id", "left_semi")
        named = M.named_cells(M.file_record_texts(again, self.reread, self.scan), schema)
        return survey.settled_sums(self.surveyed, files, schema, keys).unionByName(M.numeric_sums(named, keys))

    @cached_property
    def analytic_sums(self) -> DataFrame:
        return M.sums_array(self.sums.where("zone = 'ANALYTIC'").drop("zone"), ["dataset", "path"])

    @cached_property
    def listing(self) -> DataFrame:
        """The listing; narrowed to the routed files and their sidecars when
        the copies are narrowed."""
        listing = self.tables.zone_objects
        if self.restrict is not None:
            paths = self.routed.select("path")
            sidecars = paths.select(F.regexp_replace("path", r"\.csv$", ".metadata.csv").alias("path"))
            listing = listing.join(paths.unionByName(sidecars).distinct(), "path", "left_semi")
        return listing

    @cached_property
    def control(self) -> DataFrame:
        """Sender totals."""
        return M.control_totals(self.listing, self.reread if self.summed else self.tables.object_lines)

    @cached_property
    def table_counts(self) -> DataFrame:
        return M.table_count(self.tables.warehouse_rows, self.tables.feed_routes)

    @cached_property
    def aligned(self) -> DataFrame:
        """One row per routed (dataset, path) with each zone's copy measures."""
        m = self.measured
        aggs = []
        for zone in ("RAW", "CERT", "ANALYTIC"):
            here = F.col("zone") == zone
            aggs += [
                F.max(F.when(here, F.lit(True))).alias(f"in_{zone}"),
                F.max(F.when(here, F.col("records"))).alias(f"{zone}_records"),
                F.max(F.when(here, F.col("physical_lines") - 1)).alias(f"{zone}_lines_minus_one"),
                F.max(F.when(here, F.col("updated_at"))).alias(f"{zone}_at"),
            ]
        grouped = (m.groupBy("dataset", "path", "file_name", "folder", "target_table")
                   .agg(F.max("column_count").alias("column_count"), *aggs))
        flags = [f"in_{zone}" for zone in ("RAW", "CERT", "ANALYTIC")]
        return grouped.select(*[F.coalesce(c, F.lit(False)).alias(c) if c in flags else c
                                for c in grouped.columns])


def _report(aligned: DataFrame, copies: ZoneCopies, run_ts: str | None,
            verdict_on_lines: bool, raw_required: bool) -> DataFrame:
    """Report rows from aligned copies."""
    ctl = copies.control.select(F.col("path"), F.col("total_records"), F.col("status"))
    df = (aligned.join(ctl, "path", "left")
          .join(copies.analytic_sums, ["dataset", "path"], "left")
          .join(copies.table_counts.withColumnRenamed("row_count", "_n"), "target_table", "left"))

    def zone_records(zone: str) -> Column:
        return F.when(F.col(f"in_{zone}"), F.coalesce(f"{zone}_records", F.lit(0))).otherwise(F.lit(0))

    raw, cert, ana = zone_records("RAW"), zone_records("CERT"), zone_records("ANALYTIC")
    source = F.when(F.col("in_RAW"), F.coalesce("total_records", F.lit(0))).otherwise(F.lit(0))
    width = F.coalesce("column_count", F.lit(0))
    n = F.coalesce("_n", F.lit(0))
    compared = F.col("ANALYTIC_lines_minus_one") if verdict_on_lines else ana
    verdict = R.verdict_columns(F.col("in_ANALYTIC"), compared, n)
    raw_failed = source - raw if raw_required else F.when(F.col("in_RAW"), source - raw).otherwise(F.lit(0))
    return df.select(
        F.col("dataset").alias("DATASET"),
        F.coalesce(P.folder_date("folder"), F.lit("")).alias("FILE_DATE"),
        R.processed_date_time(run_ts).alias("PROCESSED_DATE_TIME"),
        F.col("file_name").alias("FILENAME"),
        source.cast("long").alias("SOURCE_COUNT"),
        raw.cast("long").alias("RAW_RECORDS"),
        raw_failed.cast("long").alias("RAW_FAILED_RECORDS"),
        cert.cast("long").alias("CERT_RECORDS"),
        F.when(F.col("in_CERT"), raw - cert).otherwise(F.lit(0)).cast("long").alias("CERT_FAILED_RECORDS"),
        ana.cast("long").alias("ANALYTIC_RECORDS"),
        F.when(F.col("in_ANALYTIC"), cert - ana).otherwise(F.lit(0)).cast("long").alias("ANALYTIC_FAILED_RECORDS"),
        F.when(F.col("in_RAW"), width).otherwise(0).cast("long").alias("RAW_COLUMN"),
        F.when(F.col("in_CERT"), width).otherwise(0).cast("long").alias("CERT_COLUMN"),
        F.when(F.col("in_ANALYTIC"), width).otherwise(0).cast("long").alias("ANALYTIC_COLUMN"),
        verdict["BQ_STATUS"].alias("BQ_STATUS"),
        verdict["BQ_FAILED"].alias("BQ_FAILED"),
        F.when(F.col("in_ANALYTIC") & F.col("col_sums").isNotNull(), F.col("col_sums"))
        .otherwise(F.array().cast(SUMS_TYPE)).alias("ANALYTIC_col_sums"),
        verdict["REASON"].alias("REASON"),
        F.col("path").alias("PATH"),
        F.col("status").alias("_control_status"),
        F.col("column_count").isNotNull().alias("_has_layout"),
    )


def _from_raw_all(copies: ZoneCopies, run_ts: str | None) -> DataFrame:
    aligned = copies.aligned.where("in_RAW")
    return _report(aligned, copies, run_ts, verdict_on_lines=False, raw_required=True)


def reconcile_from_raw_frame(tables: FeedTables, run_ts: str | None = None, with_path: bool = False,
                             restrict: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One report row per routed RAW data file whose sidecar total is usable and
    whose table has a layout."""
    rows = _from_raw_all(ZoneCopies(tables, restrict, ("ANALYTIC",)), run_ts).where(
        (F.col("_control_status") != "missing") & F.col("_has_layout"))
    return rows.select(*REPORT_COLUMNS, *(["PATH"] if with_path else []))


def reconcile_rejects_frame(tables: FeedTables) -> DataFrame:
    """Routed RAW files left out of the flagship report, with the reason."""
    rows = _from_raw_all(ZoneCopies(tables, summed=("ANALYTIC",)), None)
    reason = (F.when(~F.col("_has_layout"), F.lit("no_table_layout"))
              .when(F.col("_control_status") == "missing", F.lit("unusable_control_total")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("DATASET").alias("dataset"), F.col("PATH").alias("path"),
                    F.col("FILENAME").alias("file_name"), "reason"))


def reconcile_any_zone_frame(tables: FeedTables, run_ts: str | None = None,
                             key_rules: tuple[str, ...] | None = None,
                             with_path: bool = False,
                             restrict: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One report row per routed data file path present in any zone; the
    verdict compares the ANALYTIC copy's line count with the table count."""
    def narrowed(routed: DataFrame) -> DataFrame:
        if key_rules is not None:
            rules = routing.datasets(tables.feed_routes).where(F.col("key_rule").isin(*key_rules))
            routed = routed.join(rules.select("dataset"), "dataset", "left_semi")
        return restrict(routed) if restrict is not None else routed

    copies = ZoneCopies(tables, narrowed if key_rules is not None else restrict, ("ANALYTIC",))
    rows = _report(copies.aligned, copies, run_ts, verdict_on_lines=True, raw_required=False)
    return rows.select(*REPORT_COLUMNS, *(["PATH"] if with_path else []))


# ------------------------------------------------------------ entry points

def reconcile_from_raw(spark: SparkSession, folder: str, run_ts: str | None = None) -> DataFrame:
    """Flagship report over the tables in ``folder``."""
    return reconcile_from_raw_frame(FeedTables(spark, folder), run_ts)


def reconcile_any_zone(spark: SparkSession, folder: str, run_ts: str | None = None) -> DataFrame:
    return reconcile_any_zone_frame(FeedTables(spark, folder), run_ts)


def reconcile_named_files(spark: SparkSession, folder: str, run_ts: str | None = None) -> DataFrame:
    """Any-zone report for datasets routed by exact file name."""
    return reconcile_any_zone_frame(FeedTables(spark, folder), run_ts, key_rules=("name",))


def reconcile_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_rejects_frame(FeedTables(spark, folder))


def reconcile_latest_delivery(spark: SparkSession, folder: str, run_ts: str | None = None) -> DataFrame:
    """Flagship rows for files in each delivery root's latest folder only."""
    from hopcount.plans.deliveries import latest_delivery_frame

    tables = FeedTables(spark, folder)
    latest = latest_delivery_frame(tables.zone_objects).select("root", "latest_folder")
    in_latest = (P.delivery_root("path") == F.col("root")) & (F.col("folder") == F.col("latest_folder"))
    return reconcile_from_raw_frame(tables, run_ts, restrict=lambda copies: copies.join(latest, in_latest, "left_semi"))


def reconcile_by_filename(spark: SparkSession, folder: str, run_ts: str | None = None) -> DataFrame:
    """Any-zone report merged by file name: one row per (dataset, file name).

    Copies are ordered by zone (RAW, CERT, ANALYTIC), then path. The file date
    and source count come from the first copy; each zone's measures from its
    last copy; the verdict and sums from the last ANALYTIC copy.
    """
    copies = ZoneCopies(FeedTables(spark, folder), summed=("ANALYTIC",))
    ctl = copies.control.select("path", "total_records")
    zone_order = F.when(F.col("zone") == "RAW", 0).when(F.col("zone") == "CERT", 1).otherwise(2)
    per_copy = (copies.measured
                .join(ctl, "path", "left")
                .join(copies.analytic_sums.withColumn("zone", F.lit("ANALYTIC")), ["dataset", "path", "zone"], "left")
                .withColumn("_order", F.struct(zone_order.alias("z"), F.col("path").alias("p"))))
    copy = F.struct("folder", "zone", "total_records", "records", "physical_lines", "column_count", "col_sums")
    aggs = [F.min_by(copy, "_order").alias("_first")]
    for zone in ("RAW", "CERT", "ANALYTIC"):
        aggs.append(F.max_by(copy, F.when(F.col("zone") == zone, F.col("path"))).alias(f"_{zone}"))
    merged = (per_copy.groupBy("dataset", "file_name", "target_table").agg(*aggs)
              .join(copies.table_counts.withColumnRenamed("row_count", "_n"), "target_table", "left"))

    def zone_value(zone: str, field: str, default=0) -> Column:
        return F.coalesce(F.col(f"_{zone}.{field}"), F.lit(default))

    has = {z: F.col(f"_{z}").isNotNull() for z in ("RAW", "CERT", "ANALYTIC")}
    raw, cert, ana = (zone_value(z, "records") for z in ("RAW", "CERT", "ANALYTIC"))
    first_is_raw = F.col("_first.zone") == "RAW"
    source = F.when(first_is_raw, F.coalesce("_first.total_records", F.lit(0))).otherwise(F.lit(0))
    n = F.coalesce("_n", F.lit(0))
    verdict = R.verdict_columns(has["ANALYTIC"], F.col("_ANALYTIC.physical_lines") - 1, n)
    return merged.select(
        F.col("dataset").alias("DATASET"),
        F.coalesce(P.folder_date("_first.folder"), F.lit("")).alias("FILE_DATE"),
        R.processed_date_time(run_ts).alias("PROCESSED_DATE_TIME"),
        F.col("file_name").alias("FILENAME"),
        source.cast("long").alias("SOURCE_COUNT"),
        raw.cast("long").alias("RAW_RECORDS"),
        F.when(has["RAW"], zone_value("RAW", "total_records") - raw).otherwise(0).cast("long")
        .alias("RAW_FAILED_RECORDS"),
        cert.cast("long").alias("CERT_RECORDS"),
        F.when(has["CERT"], raw - cert).otherwise(0).cast("long").alias("CERT_FAILED_RECORDS"),
        ana.cast("long").alias("ANALYTIC_RECORDS"),
        F.when(has["ANALYTIC"], cert - ana).otherwise(0).cast("long").alias("ANALYTIC_FAILED_RECORDS"),
        *[F.when(has[z], zone_value(z, "column_count")).otherwise(0).cast("long").alias(f"{z}_COLUMN")
          for z in ("RAW", "CERT", "ANALYTIC")],
        verdict["BQ_STATUS"].alias("BQ_STATUS"),
        verdict["BQ_FAILED"].alias("BQ_FAILED"),
        F.coalesce(F.col("_ANALYTIC.col_sums"), F.array().cast(SUMS_TYPE)).alias("ANALYTIC_col_sums"),
        verdict["REASON"].alias("REASON"))


def loss_summary_rollup(spark: SparkSession, folder: str, run_ts: str | None = None) -> DataFrame:
    """Flagship report rolled up by (dataset, delivery month), dataset, and overall."""
    rows = reconcile_from_raw(spark, folder, run_ts).withColumn("month", F.substring("FILE_DATE", 1, 7))
    sums = {"source": "SOURCE_COUNT", "raw": "RAW_RECORDS", "cert": "CERT_RECORDS",
            "analytic": "ANALYTIC_RECORDS", "raw_failed": "RAW_FAILED_RECORDS",
            "cert_failed": "CERT_FAILED_RECORDS", "analytic_failed": "ANALYTIC_FAILED_RECORDS"}
    return (rows.rollup(F.col("DATASET").alias("dataset"), "month")
            .agg(F.count(F.lit(1)).alias("files"),
                 *[F.sum(c).cast("long").alias(name) for name, c in sums.items()],
                 F.count(F.when(F.col("BQ_STATUS") == "Not Match", 1)).alias("not_match")))


def top_lossy_files(spark: SparkSession, folder: str, top: int = 20, run_ts: str | None = None) -> DataFrame:
    """Per dataset, the ``top`` routed RAW files losing the most records across hops."""
    from pyspark.sql import Window

    rows = reconcile_from_raw_frame(FeedTables(spark, folder), run_ts, with_path=True)
    loss = sum(F.greatest(F.col(c), F.lit(0)) for c in
               ("RAW_FAILED_RECORDS", "CERT_FAILED_RECORDS", "ANALYTIC_FAILED_RECORDS"))
    ranked = rows.select(F.col("DATASET").alias("dataset"), F.col("PATH").alias("path"),
                         loss.cast("long").alias("loss"))
    w = Window.partitionBy("dataset").orderBy(F.col("loss").desc(), F.col("path").asc())
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("dataset", "rank", "path", "loss"))
