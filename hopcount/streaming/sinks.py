"""Stream sources over the feed tables and exactly-once sinks for stream jobs.

Sink layout: each micro-batch writes its rows to ``<sink>/epoch=<batch id>``,
replacing only that folder. A batch replayed after a failure rewrites the
same folder, so every batch lands exactly once. Upserting jobs write the new
version of each changed row; readers keep the row of the highest epoch per
key. Appending jobs read all epochs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.session import checkpoint_dir


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of ``<folder>/<name>.parquet`` as files arrive.

    A table stored as a folder of Parquet files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file name."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def job_dir(spark: SparkSession, job: str, state_dir: str | None = None) -> str:
    """Folder holding a stream job's checkpoint and sink.

    ``state_dir`` resumes a job where it stopped. Otherwise a fresh folder is
    made below the session's checkpoint folder (see ``checkpoint_dir``).
    """
    if state_dir:
        return state_dir
    return os.path.join(checkpoint_dir(spark), "streams", job, uuid.uuid4().hex)


def epoch_writer(sink: str):
    """``foreachBatch`` function writing each batch to its own epoch folder."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")
    return write


def read_appended(spark: SparkSession, sink: str, columns: list[str], empty_schema: str) -> DataFrame:
    """All rows written by an appending job."""
    try:
        return spark.read.parquet(sink).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], empty_schema)
        raise


def read_latest(spark: SparkSession, sink: str, keys: list[str], columns: list[str],
                empty_schema: str) -> DataFrame:
    """Latest version (highest epoch) of each key written by an upserting job."""
    rows = read_appended(spark, sink, [*columns, "epoch"], empty_schema + ", epoch bigint")
    others = [c for c in columns if c not in keys]
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), "epoch").alias("_row")))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*columns)


def publish(rows: DataFrame, table: str, path: str) -> None:
    """Writes ``rows`` to ``path`` and makes them the content of the catalog table ``table``."""
    rows.write.mode("overwrite").parquet(path)
    point_table_at(rows.sparkSession, table, path)


def point_table_at(spark: SparkSession, table: str, path: str) -> None:
    """Makes the catalog table ``table`` read the Parquet files in ``path``, so that readers see either its old or its new rows."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
