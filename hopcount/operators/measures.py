"""Per-file measures: record and line counts, named cells, control sums,
observed widths, sender control totals, table layouts and warehouse counts.

All measures are computed for many files at once: one scan of the object
lines, partial aggregation on the executors, then one row per file. No loop
runs over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hopcount.functions import numbers as N
from hopcount.functions import paths as P
from hopcount.session import cut_lineage
from hopcount.sources import csv_lines as C
from hopcount.sources.listing import objects
from hopcount.sources.tables import config_broadcast, config_counts, config_select, is_config, literal_frame

TARGET_COLUMNS_SCHEMA = StructType([
    StructField("target_table", StringType()), StructField("ordinal", IntegerType()),
    StructField("column_name", StringType()), StructField("data_type", StringType()),
    StructField("column_count", LongType())])


def has_header(zone: str = "zone", path: str = "path") -> F.Column:
    """ANALYTIC data files start with one header record; reject files never do."""
    return (F.col(zone) == "ANALYTIC") & ~P.is_reject_path(path)


def counted_files(zone_objects: DataFrame) -> DataFrame:
    """Objects whose records are counted: ``.csv`` names that are not sidecars."""
    return objects(zone_objects).where(P.is_data_file_name("file_name"))


def lines_of(files: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Lines of the given objects only."""
    return object_lines.join(files.select("object_id").distinct(), "object_id", "left_semi")


def annotated_lines_of(files: DataFrame, object_lines: DataFrame,
                       chunk_lines: int = C.DEFAULT_CHUNK_LINES) -> DataFrame:
    """CSV line state for the lines of the given objects."""
    return C.annotate_lines(lines_of(files, object_lines), chunk_lines)


def record_counts(files: DataFrame, object_lines: DataFrame,
                  scan: C.LineScan | None = None) -> DataFrame:
    """``files`` plus ``parsed_records`` (every record, header included),
    ``physical_lines`` and ``records`` (header discounted, never below 0).
    Zero-byte files count 0 records and 0 lines. ``scan`` is the scan of
    these files' lines where it is at hand."""
    stats = C.object_stats(scan or C.scan_lines(lines_of(files, object_lines)))
    measures = ("physical_lines", "blank_lines", "parsed_records", "continuation_lines", "multiline_records")
    out = files.join(stats, "object_id", "left")
    parsed = F.coalesce("parsed_records", F.lit(0)).cast("long")
    header = F.when(has_header() & (parsed > 0), 1).otherwise(0).cast("long")
    return out.select(*[c for c in out.columns if c not in measures],
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in measures],
                      header.alias("header_lines"), (parsed - header).alias("records"))


def record_count(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Parsed CSV records per data or reject file copy in every zone."""
    counts = record_counts(counted_files(zone_objects), object_lines)
    return counts.select("zone", "path", "records")


def line_count(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Physical lines minus one per ``.csv`` object; -1 for a zero-byte object."""
    csv = objects(zone_objects).where(P.is_csv("path"))
    n = (object_lines.join(csv.select("object_id"), "object_id", "left_semi")
         .groupBy("object_id").agg(F.count(F.lit(1)).alias("_n")))
    return (csv.join(n, "object_id", "left")
            .select("zone", "path", (F.coalesce("_n", F.lit(0)) - 1).cast("long").alias("lines_minus_one")))


def multiline_record_files(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Files whose physical line count differs from records plus header."""
    c = record_counts(counted_files(zone_objects), object_lines)
    return (c.where(F.col("physical_lines") != F.col("records") + F.col("header_lines"))
            .select("zone", "path", "physical_lines", "header_lines", "records",
                    "blank_lines", "multiline_records"))


def file_records(files: DataFrame, object_lines: DataFrame,
                 annotated: DataFrame | None = None) -> DataFrame:
    """Records of the given files with the header dropped where the file has
    one: ``files`` columns plus ``record_no`` (1-based, after the header) and
    ``text`` (the record's source lines joined by newlines)."""
    ann = annotated if annotated is not None else annotated_lines_of(files, object_lines)
    recs = C.records(ann)
    out = recs.join(files, "object_id")
    shift = F.when(has_header(), 1).otherwise(0)
    return (out.withColumn("record_no", (F.col("record_no") - shift).cast("long"))
            .where(F.col("record_no") >= 1))


def file_record_texts(files: DataFrame, object_lines: DataFrame, scan: C.LineScan) -> DataFrame:
    """Record texts of the given files with the header dropped where the file
    has one: ``files`` columns plus ``text``. No record positions are computed,
    so files without open quotes need no line scan. ``scan`` covers at
    least these files."""
    profile = scan.profile.join(files.select("object_id"), "object_id", "left_semi")
    texts = C.record_texts(object_lines, scan._replace(profile=profile))
    return (texts.join(files, "object_id")
            .where(~(has_header() & F.col("is_first")))
            .drop("is_first"))


def target_columns(target_schema: DataFrame) -> DataFrame:
    """Ordered columns of each warehouse table with the table's width."""
    if is_config(target_schema):
        rows = target_schema._config_rows
        widths: dict = {}
        for r in rows:
            widths[r["target_table"]] = widths.get(r["target_table"], 0) + 1
        out = [(r["target_table"], int(r["ordinal"]), r["column_name"], r["data_type"], widths[r["target_table"]])
               for r in rows]
        return literal_frame(target_schema.sparkSession, out, TARGET_COLUMNS_SCHEMA)
    columns = target_schema.select("target_table", F.col("ordinal").cast("int").alias("ordinal"),
                                   "column_name", "data_type")
    return columns.join(table_widths(target_schema), "target_table")


def table_widths(target_schema: DataFrame) -> DataFrame:
    return config_counts(target_schema, "target_table", "column_count")


def named_cells(file_recs: DataFrame, target_schema: DataFrame) -> DataFrame:
    """One row per record and table column: the cell at the column's position,
    null where the record is shorter. Extra cells are dropped.

    ``file_recs`` needs ``target_table``, ``record_no`` and ``text``.
    """
    layout = config_broadcast(target_columns(target_schema))
    with_cells = file_recs.withColumn("_cells", C.cells("text")).drop("text")
    return (with_cells.join(layout, "target_table")
            .withColumn("value", F.try_element_at("_cells", F.col("ordinal")))
            .drop("_cells"))


def numeric_sums(named: DataFrame, keys: list[str]) -> DataFrame:
    """Control sums per file and column over named cells.

    A column is numeric when every cell that is not missing is a plain decimal
    number. Its sum is exact; it is written as an integer when no cell is
    missing and none has a point or exponent. Returns ``keys`` plus ordinal,
    column_name, sum_value for numeric columns only. A number of more than
    ``N.SIDE_DIGITS`` digits on one side of its point is an error that names
    its file and column.
    """
    v = F.col("value")
    missing = N.is_missing(v)
    groups = range(2 * N.SIDE_GROUPS)
    cells = named.select(*keys, "ordinal", "column_name", "value",
                         F.when(~missing & N.is_long_number(v), N.digit_groups(v)).alias("_groups"))
    agg = cells.groupBy(*keys, "ordinal", "column_name").agg(
        F.bool_and(missing | N.is_plain_number(v)).alias("_numeric"),
        F.bool_or(missing).alias("_any_missing"),
        F.bool_and(missing | N.is_integer_text(v)).alias("_all_int"),
        F.bool_or(~missing & N.is_long_number(v) & F.col("_groups").isNull()).alias("_too_long"),
        F.sum(F.when(~missing, N.short_value(v))).alias("_short"),
        F.array(*[F.sum(F.col("_groups")[i]) for i in groups]).alias("_long"))
    # One step per select: each result is used several times in the next. The
    # short numbers' total joins the groups where there are any.
    totals = agg.where("_numeric").withColumn("_short", F.col("_short").cast("string"))
    grouped = totals.withColumn("_joined", F.when(F.col("_long")[0].isNotNull(), F.zip_with(
        "_long", N.digit_groups(F.coalesce("_short", F.lit("0"))), lambda a, b: (a + b).cast("decimal(38,0)"))))
    total = (F.when(F.col("_too_long"), F.raise_error(F.concat_ws(
                " ", F.lit("a number is too long to be summed:"), *keys, "column_name")))
             .when(F.col("_joined").isNotNull(), N.long_total(F.col("_joined"))).otherwise(F.col("_short")))
    return (grouped.withColumn("_total", total)
            .select(*keys, "ordinal", "column_name",
                    N.format_sum(F.col("_total"), ~F.col("_any_missing") & F.col("_all_int")).alias("sum_value")))


def sums_array(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Per file, ``[{column_name, sum_value}]`` in column order."""
    return (sums.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "sum_value")))
                 .alias("_s"))
            .select(*keys, F.transform("_s", lambda s: F.struct(
                s["column_name"].alias("column_name"), s["sum_value"].alias("sum_value")))
                    .alias("col_sums")))


def table_count(warehouse_rows: DataFrame, feed_routes: DataFrame) -> DataFrame:
    """Rows of each warehouse table (all rows, no filter); 0 for routed tables without rows."""
    counts = warehouse_rows.groupBy("target_table").agg(F.count(F.lit(1)).alias("row_count"))
    named = config_select(feed_routes, ["target_table"])
    return (named.join(counts, "target_table", "full")
            .select("target_table", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def observed_widths(file_recs: DataFrame, keys: list[str]) -> DataFrame:
    """Least and greatest field count per file over its records."""
    return (file_recs.withColumn("_w", C.field_count("text"))
            .groupBy(*keys).agg(F.min("_w").alias("min_fields"), F.max("_w").alias("max_fields")))


# ---------------------------------------------------------------- sidecars

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def sidecars(zone_objects: DataFrame) -> DataFrame:
    """RAW metadata sidecars."""
    return objects(zone_objects).where((F.col("zone") == "RAW") & F.col("path").endswith(".metadata.csv"))


def sidecar_totals(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Per RAW metadata sidecar: its ``Total Records`` lines summarised.

    Columns: ``data_path`` (sidecar path with ``.metadata.csv`` read as
    ``.csv``), ``sidecar_path``, ``n_totals``, ``n_distinct``, ``first_value``.
    A sidecar is CSV with a ``Key,Value`` header; keys match exactly. Sidecars
    are short, so their lines are copied out of the content once.
    """
    side = sidecars(zone_objects)
    ann = C.annotate_lines(cut_lineage(lines_of(side, object_lines)))
    recs = (C.records(ann).where(F.col("record_no") > 1)
            .withColumn("_c", C.cells("text"))
            .where(F.try_element_at("_c", F.lit(1)) == "Total Records")
            .select("object_id", "record_no", F.try_element_at("_c", F.lit(2)).alias("_v")))
    totals = recs.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_totals"),
        F.count_distinct(F.coalesce("_v", F.lit(""))).alias("n_distinct"),
        F.min_by("_v", "record_no").alias("first_value"))
    return (side.join(totals, "object_id", "left")
            .select(F.regexp_replace("path", r"\.metadata\.csv$", ".csv").alias("data_path"),
                    F.col("path").alias("sidecar_path"),
                    F.coalesce("n_totals", F.lit(0)).alias("n_totals"),
                    F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
                    "first_value"))


def raw_data_files(zone_objects: DataFrame) -> DataFrame:
    """RAW data files: ``.csv`` names that are not sidecars, outside ``/dq/``."""
    return counted_files(zone_objects).where((F.col("zone") == "RAW") & ~P.is_reject_path("path"))


def control_totals(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Sender's declared record count for each RAW data file."""
    data = raw_data_files(zone_objects).select("path")
    side = sidecar_totals(zone_objects, object_lines)
    v = F.trim(F.col("first_value"))
    valid = v.rlike(INTEGER_TEXT) & (F.col("n_totals") > 0)
    joined = data.join(side, data["path"] == side["data_path"], "left")
    has = F.col("sidecar_path").isNotNull()
    status = (F.when(~has, F.lit("none"))
              .when(~F.coalesce(valid, F.lit(False)), F.lit("missing"))
              .when(F.col("n_distinct") > 1, F.lit("conflict"))
              .otherwise(F.lit("ok")))
    total = (F.when(~has, F.lit(0).cast("long"))
             .when(F.coalesce(valid, F.lit(False)), v.try_cast("long")))
    return joined.select("path", has.alias("has_sidecar"), total.alias("total_records"),
                         status.alias("status"))


def sidecar_problems(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Sidecar findings keyed by data file path."""
    data = raw_data_files(zone_objects).select("path")
    side = sidecar_totals(zone_objects, object_lines)
    v = F.trim(F.col("first_value"))
    valid = F.coalesce(v.rlike(INTEGER_TEXT), F.lit(False)) & (F.col("n_totals") > 0)
    joined = data.join(side, data["path"] == side["data_path"], "full")
    key = F.coalesce(data["path"], F.col("data_path"))
    reason = (F.when(F.col("sidecar_path").isNull(), F.array(F.lit("no_sidecar")))
              .when(data["path"].isNull(), F.array(F.lit("orphan_sidecar")))
              .otherwise(F.array_compact(F.array(
                  F.when(~valid, F.lit("missing_total")),
                  F.when(F.col("n_distinct") > 1, F.lit("conflicting_totals")),
                  F.when((F.col("n_totals") > 1) & (F.col("n_distinct") == 1), F.lit("repeated_total"))))))
    return joined.select(key.alias("path"), F.explode(reason).alias("reason"))
