"""Reject files of the data-quality checks and their failure messages.

Reject files have no fixed layout: every record, a header row included, is
data, and every cell may hold one or more failure messages written by the
checks. Messages are counted per cell as case-sensitive substrings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopcount.functions import paths as P
from hopcount.session import cut_lineage
from hopcount.sources import csv_lines as C
from hopcount.sources.listing import objects

# The seven failure messages, in report column order. The report column of a
# message is the message with spaces read as underscores.
MARKERS = [
    "Failed null check",
    "Failed CapCode value",
    "Failed CapId value",
    "Failed year column value",
    "Failed plate column value",
    "Failed Volume check",
    "Failed unique check",
]


def marker_column(marker: str) -> str:
    return marker.replace(" ", "_")


def reject_files(zone_objects: DataFrame, zones: tuple[str, ...] = ("RAW", "CERT")) -> DataFrame:
    """Reject files: ``.csv`` objects under a ``/dq/`` folder in the given zones."""
    return (objects(zone_objects)
            .where(F.col("zone").isin(*zones) & P.is_reject_path("path") & P.is_csv("path")))


def reject_records(files: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Parsed records of reject files with their cells: files' columns plus
    ``record_no`` and ``cells`` (array of unquoted texts)."""
    lines = object_lines.join(files.select("object_id"), "object_id", "left_semi")
    recs = C.records(C.annotate_lines(lines))
    return (recs.join(files, "object_id")
            .withColumn("cells", C.cells("text")).drop("text"))


def cells_with(cells: Column, marker: str) -> Column:
    """Number of cells containing ``marker`` (each cell counts at most once)."""
    return F.size(F.filter(cells, lambda c: c.contains(marker)))


def raw_cells(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """One row per cell of every reject file record, header rows included."""
    recs = reject_records(reject_files(zone_objects), object_lines)
    return recs.select("zone", "path", "record_no",
                       F.posexplode("cells").alias("_pos", "cell")) \
        .select("zone", "path", "record_no", (F.col("_pos") + 1).cast("int").alias("cell_no"), "cell")


def record_totals(files: DataFrame, object_lines: DataFrame, measures: dict[str, Column], group: Column | None = None) -> DataFrame:
    """``files`` with ``records`` and the sums of ``measures`` (over ``cells``)
    of their records, one row per file and value of ``group``. Files without
    records have no row.

    A first reading takes every line for a record. Only files in which a quoted
    field may span lines are read again, with their lines in order.
    """
    def totals(recs: DataFrame) -> DataFrame:
        return recs.groupBy("object_id", (F.lit(0) if group is None else group).alias("group")).agg(
            F.count(F.lit(1)).alias("records"), F.max("_open").alias("_open"),
            *[F.sum(m).cast("long").alias(name) for name, m in measures.items()])

    lines = object_lines.join(files.select("object_id"), "object_id", "left_semi")
    first = cut_lineage(totals(lines.where(~C.spaces_only()).select(
        "object_id", C.leaves_open().alias("_open"), C.cells("line").alias("cells"))))
    spanning = first.where("_open").select("object_id").distinct()
    again = C.records(C.annotate_lines(cut_lineage(object_lines.join(spanning, "object_id", "left_semi"))))
    exact = totals(again.select("object_id", F.lit(True).alias("_open"), C.cells("text").alias("cells")))
    return files.join(first.join(spanning, "object_id", "left_anti").unionByName(exact).drop("_open"), "object_id")


def marker_totals(files: DataFrame, object_lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per reject file with records: record count and, per marker, cells containing it."""
    names = {marker_column(m): cells_with(F.col("cells"), m) for m in MARKERS}
    totals = record_totals(files, object_lines, names)
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("records", *names)])


def failure_marker_counts(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Per reject file with records and per marker: cells carrying the marker."""
    totals = marker_totals(reject_files(zone_objects), object_lines, ["zone", "path"])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("marker"), F.col(marker_column(m)).alias("cells")) for m in MARKERS]))
    return totals.select("zone", "path", stacked.alias("_m")).select("zone", "path", "_m.marker", "_m.cells")


def failure_rate_per_file(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Share of each reject file's records with at least one marked cell."""
    flagged = F.exists("cells", lambda c: reduce(lambda a, b: a | b, [c.contains(m) for m in MARKERS]))
    totals = record_totals(reject_files(zone_objects), object_lines, {"flagged_records": flagged.cast("int")})
    return (totals.groupBy("zone", "path").agg(F.sum("records").alias("records"), F.sum("flagged_records").alias("flagged_records"))
            .withColumn("rate", (F.col("flagged_records") / F.col("records")).cast("double")))


def failure_patterns(zone_objects: DataFrame, object_lines: DataFrame) -> DataFrame:
    """How many records carry each set of failure messages together, per zone.

    A record is reduced to the set of its messages, a number with one bit for
    each. There are at most 127 of these, so they are counted first, and each
    then counts for all of its subsets.
    """
    carried = sum((F.when(F.exists("cells", lambda c: c.contains(m)), 1 << i).otherwise(0) for i, m in enumerate(MARKERS)), F.lit(0))
    sets = (record_totals(reject_files(zone_objects), object_lines, {}, carried).groupBy("zone", F.col("group").alias("_carried"))
            .agg(F.sum("records").alias("_records")).where("_carried > 0"))
    subsets = F.filter(F.sequence(F.lit(1), "_carried"), lambda s: s.bitwiseAND(F.col("_carried")) == s)
    names = F.array_compact(F.array(*[F.when(F.col("_set").bitwiseAND(1 << MARKERS.index(m)) > 0, m) for m in sorted(MARKERS)]))
    return (sets.select("zone", F.explode(subsets).alias("_set"), "_records").groupBy("zone", "_set").agg(F.sum("_records").alias("records"))
            .select("zone", F.array_join(names, "; ").alias("markers"), "records"))
