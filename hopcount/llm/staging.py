"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hopcount.session import checkpoint_dir


_temporary: list[list[str]] = []


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh path for an intermediate table below the session's checkpoint folder."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"
    if _temporary:
        _temporary[-1].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Removes, at its end, the intermediate tables whose paths were made
    within. Results that read them must have been written by then. The list
    can take further such paths."""
    _temporary.append([])
    try:
        yield _temporary[-1]
    finally:
        for path in _temporary.pop():
            made = spark._jvm.org.apache.hadoop.fs.Path(path)
            made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
