"""Record counts and control sums of files from a single reading of their lines.

Most files hold one record per line. Read that way, a line yields one row for
itself and one for each of its cells, and one grouping by file and position
counts both. Whether a line is a file's header is known only afterwards, so
the first cell of each position is kept and taken off the totals where it
belongs to a header.

The survey also names the files that this reading cannot settle: those where
a quoted field may span lines, and those with numbers too long for a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopcount.functions import numbers as N
from hopcount.operators.measures import has_header, target_columns
from hopcount.sources import csv_lines as C
from hopcount.sources.tables import config_broadcast

PROFILE = ("has_open_quotes", "physical_lines", "space_lines", "first_line_no")

# What a cell is, as bits.
MISSING, OTHER, FRACTIONAL, LONG = 1, 2, 4, 8
KINDS = {"missing": MISSING, "other": OTHER, "fractional": FRACTIONAL, "long": LONG}


def _kind(value: Column) -> Column:
    """``other``: neither missing nor a number; ``fractional``: not written as an integer."""
    bits = (F.when(N.is_plain_number(value), 0).otherwise(OTHER)
            + F.when(N.is_integer_text(value), 0).otherwise(FRACTIONAL)
            + F.when(N.is_long_number(value), LONG).otherwise(0))
    return F.when(N.is_missing(value), MISSING).otherwise(bits)


def survey_lines(files: DataFrame, object_lines: DataFrame, target_schema: DataFrame, zones: tuple[str, ...]) -> DataFrame:
    """One row per object of ``files`` with ``ordinal`` 0 and the columns of
    :func:`csv_lines.quote_profile`, and one per cell position with counts and
    a total, for objects in ``zones`` whose table has a layout."""
    last = target_columns(target_schema).groupBy("target_table").agg(F.max("ordinal").alias("_last"))
    widths = (files.join(last, "target_table", "left").groupBy("object_id")
              .agg(F.coalesce(F.max(F.when(F.col("zone").isin(*zones), F.col("_last"))), F.lit(0)).alias("_width")))
    values = F.when((F.col("_width") > 0) & ~C.spaces_only(), F.slice(C.cells("line"), F.lit(1), F.col("_width")))
    items = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(values, F.array().cast("array<string>")))
    rows = (object_lines.join(widths, "object_id")
            .select("object_id", "line_no", C.leaves_open().alias("_open"), C.spaces_only().alias("_blank"), F.posexplode(items).alias("ordinal", "value"))
            .withColumn("_kind", F.when(F.col("ordinal") > 0, _kind(F.col("value"))))
            .withColumn("_short", F.when(F.col("_kind") != MISSING, N.short_value("value"))))
    return rows.groupBy("object_id", "ordinal").agg(
        F.max("_open").alias("has_open_quotes"), F.count(F.lit(1)).alias("physical_lines"),
        F.count(F.when(F.col("_blank"), 1)).alias("space_lines"),
        F.min(F.when(~F.col("_blank"), F.col("line_no"))).alias("first_line_no"),
        *[F.count(F.when(F.col("_kind").bitwiseAND(bit) > 0, 1)).alias(name) for name, bit in KINDS.items()],
        F.sum("_short").alias("total"),
        F.min_by("_kind", "line_no").alias("first_kind"), F.min_by("_short", "line_no").alias("first_short"))


def profile(survey: DataFrame) -> DataFrame:
    return survey.where("ordinal = 0").select("object_id", *PROFILE)


def unsettled(survey: DataFrame) -> DataFrame:
    """Ids of objects whose lines must be read again for their sums."""
    return survey.where("has_open_quotes or long > 0").select("object_id").distinct()


def settled_sums(survey: DataFrame, files: DataFrame, target_schema: DataFrame, keys: list[str]) -> DataFrame:
    """Control sums of ``files`` that the survey settles, with the columns and
    rules of :func:`measures.numeric_sums`. Files without records have none."""
    header = F.when(has_header(), 1).otherwise(0)
    counted = (files.join(profile(survey), "object_id").join(unsettled(survey), "object_id", "left_anti")
               .select("object_id", "target_table", *keys, header.alias("_header"), F.col("first_line_no").alias("_first_line"),
                       (F.col("physical_lines") - F.col("space_lines") - header).alias("_records")).where("_records > 0"))
    layout = config_broadcast(target_columns(target_schema).select("target_table", "ordinal", "column_name"))
    cells = counted.join(layout, "target_table").join(survey.where("ordinal > 0"), ["object_id", "ordinal"], "left")
    # The first cell of a position is the header's unless the header is too short to have one.
    in_header = (F.col("_header") == 1) & F.col("first_line_no").eqNullSafe(F.col("_first_line"))

    def count(name: str) -> Column:
        off = F.when(in_header & (F.col("first_kind").bitwiseAND(KINDS[name]) > 0), 1).otherwise(0)
        return F.coalesce(name, F.lit(0)) - off

    present = F.coalesce("physical_lines", F.lit(0)) - F.when(in_header, 1).otherwise(0)
    any_missing = (count("missing") > 0) | (present < F.col("_records"))
    # One digit less than a sum can have keeps the difference exact.
    total = F.col("total").cast("decimal(37,10)") - F.when(in_header, F.coalesce("first_short", F.lit(0).cast(N.SHORT_TYPE))) \
        .otherwise(F.lit(0).cast(N.SHORT_TYPE))
    return cells.where(count("other") == 0).select(
        *keys, "ordinal", "column_name",
        N.format_sum(total.cast("string"), ~any_missing & (count("fractional") == 0)).alias("sum_value"))
