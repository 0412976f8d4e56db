"""Failure report: per non-empty reject file in RAW and CERT, its record count
and the number of cells carrying each of the seven failure messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from hopcount.functions import paths as P
from hopcount.functions import report as R
from hopcount.operators import failures as FL
from hopcount.sources import sinks
from hopcount.sources.tables import FeedTables

# Label written into the DATASET column when the caller gives none.
DEFAULT_LABEL = "BLACKBOOK"

FAILURE_SCHEMA = StructType([
    StructField("ZONE", StringType()), StructField("DATASET", StringType()), StructField("FILE_DATE", DateType()),
    StructField("PROCESSED_DATE", DateType()), StructField("PROCESSED_TIME", StringType()),
    StructField("FILENAME", StringType()), StructField("RECORDS", LongType()),
    *[StructField(FL.marker_column(m), LongType()) for m in FL.MARKERS],
])

REPORT_COLUMNS = ["ZONE", "DATASET", "FILE_DATE", "PROCESSED_DATE", "PROCESSED_TIME", "FILENAME",
                  "RECORDS", *[FL.marker_column(m) for m in FL.MARKERS]]


def failure_report_frame(zone_objects: DataFrame, object_lines: DataFrame,
                         run_ts: str | None = None, label: str = DEFAULT_LABEL,
                         with_path: bool = False) -> DataFrame:
    """Report rows from reject files. A file without records has no group and
    so no row. ``with_path`` adds the file's PATH (file names repeat across
    folders)."""
    totals = FL.marker_totals(FL.reject_files(zone_objects), object_lines, ["zone", "path", "file_name"])
    return totals.select(
        F.when(F.col("zone") == "CERT", F.lit("CERTIFY")).otherwise(F.col("zone")).alias("ZONE"),
        F.lit(label).alias("DATASET"),
        P.name_date("file_name").alias("FILE_DATE"),
        R.processed_date(run_ts).alias("PROCESSED_DATE"),
        R.processed_time(run_ts).alias("PROCESSED_TIME"),
        F.col("file_name").alias("FILENAME"),
        F.col("records").cast("long").alias("RECORDS"),
        *[F.col(FL.marker_column(m)) for m in FL.MARKERS],
        *([F.col("path").alias("PATH")] if with_path else []))


def append_failure_report(report: DataFrame, table: str) -> None:
    """Append failure-report rows under the declared schema, creating the table if needed."""
    sinks.append_or_create(report, table, FAILURE_SCHEMA)


def failure_report(spark: SparkSession, folder: str, run_ts: str | None = None,
                   label: str = DEFAULT_LABEL) -> DataFrame:
    t = FeedTables(spark, folder)
    return failure_report_frame(t.zone_objects, t.object_lines, run_ts, label)


def failure_marker_trend(spark: SparkSession, folder: str, run_ts: str | None = None,
                         label: str = DEFAULT_LABEL) -> DataFrame:
    """Failure-message volume per zone, month and marker."""
    rep = failure_report(spark, folder, run_ts, label)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("marker"), F.col(FL.marker_column(m)).alias("cells")) for m in FL.MARKERS]))
    return (rep.select(F.col("ZONE").alias("zone"),
                       F.date_format("FILE_DATE", "yyyy-MM").alias("month"), stacked.alias("_m"))
            .groupBy("zone", "month", F.col("_m.marker").alias("marker"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("_m.cells").cast("long").alias("cells")))
