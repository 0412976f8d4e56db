"""Sinks on catalog tables.

Report sinks append and never deduplicate, so a rerun adds its rows again.
``replace_files`` replaces the rows of whole source files instead, so a rerun
adds nothing. Columns are matched by name.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MissingTableError(RuntimeError):
    """The report table must exist before an append into it."""


def append_existing(df: DataFrame, table: str, schema: StructType | None = None) -> None:
    """Append under a declared schema; fail if the table does not exist."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise MissingTableError(f"table {table} does not exist")
    out = df.to(schema) if schema is not None else df
    out.write.mode("append").saveAsTable(table)


def append_or_create(df: DataFrame, table: str, schema: StructType | None = None) -> None:
    """Append under a declared schema, creating the table on first use."""
    out = df.to(schema) if schema is not None else df
    out.write.mode("append").saveAsTable(table)


def append_inferred(df: DataFrame, table: str) -> None:
    """Append with the schema taken from the rows, creating the table if needed."""
    df.write.mode("append").saveAsTable(table)


def create_table(spark, table: str, schema: StructType) -> None:
    """Create an empty report table with the given schema if it is missing."""
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], schema).write.saveAsTable(table)


RECORDS_PER_TASK = 1_000_000


# So many partitions are dropped by one statement.
PARTITIONS_PER_STATEMENT = 1_000


def replace_files(rows: DataFrame, table: str, emptied: DataFrame) -> None:
    """Replace the rows of the files in ``rows``, and those of the ``path`` values
    in ``emptied`` by none; other files' rows stay. The table is partitioned by
    ``source_path`` and created if needed. ``rows`` needs ``record_no``, by
    which the records of a large file are spread over tasks."""
    spark = rows.sparkSession
    rows = rows.repartition("source_path", F.floor(F.col("record_no") / RECORDS_PER_TASK))
    if not spark.catalog.tableExists(table):
        rows.write.partitionBy("source_path").saveAsTable(table)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        columns = spark.table(table).columns
        rows.select(*columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(key, before)
    held = spark.table(table).select(F.col("source_path").alias("path")).distinct().join(emptied, "path", "left_semi")
    for paths in batched((r.path for r in held.toLocalIterator()), PARTITIONS_PER_STATEMENT):
        values = (path.replace("\\", "\\\\").replace("'", "\\'") for path in paths)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION (source_path = '{v}')" for v in values))
