"""Access to the feed tables: the zone listing, object content, routing config,
warehouse table layouts, warehouse rows and the API audit log.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from functools import cached_property

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType


# Routing and layout tables are hand-maintained configuration. Up to this many
# rows they are held as local relations; a larger table stays distributed.
CONFIG_MAX_ROWS = 100_000

# Ids and digests to be looked up for every line are broadcast up to this many
# rows, since a shuffle join would move all line texts.
NARROW_MAX_ROWS = 2_000_000


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """A small table written into the plan as literals: one task, no scan,
    no Python worker. The rows are kept on the frame for further derivation."""
    text = json.dumps([dict(zip(schema.names, r)) for r in rows], default=str)
    df = spark.range(1).select(F.inline(F.from_json(F.lit(text), ArrayType(schema))))
    df._config_rows = [Row(**dict(zip(schema.names, r))) for r in rows]
    df._config_schema = schema
    return df


def is_config(df: DataFrame) -> bool:
    return hasattr(df, "_config_rows")


def load_config(df: DataFrame, max_rows: int = CONFIG_MAX_ROWS) -> DataFrame:
    """A small configuration table, with identical rows collapsed, held as
    literal rows. The size is checked first; beyond ``max_rows`` rows the table
    stays distributed (and deduplicated by Spark)."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df.dropDuplicates()
    unique = list(dict.fromkeys(tuple(r) for r in rows))
    return literal_frame(df.sparkSession, unique, df.schema)


def config_select(df: DataFrame, columns: Sequence[str],
                  where: Callable[[Row], bool] | None = None) -> DataFrame:
    """Distinct ``columns`` of a config table (rows passing ``where``). Config
    held as rows is derived on the driver, so no shuffle is planned for it."""
    if not is_config(df):
        out = df
        if where is not None:
            raise ValueError("row filters need a config table held as rows")
        return out.select(*columns).distinct()
    schema = StructType([df._config_schema[c] for c in columns])
    picked = [tuple(r[c] for c in columns) for r in df._config_rows if where is None or where(r)]
    return literal_frame(df.sparkSession, list(dict.fromkeys(picked)), schema)


def config_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per ``key`` value of a config table, as ``key, name``."""
    if not is_config(df):
        return df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(name))
    counts: dict = {}
    for r in df._config_rows:
        counts[r[key]] = counts.get(r[key], 0) + 1
    schema = StructType([df._config_schema[key], StructField(name, LongType())])
    return literal_frame(df.sparkSession, list(counts.items()), schema)


class FeedTables:
    """Lazy handles on the tables below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        # Report dates, hours and ISO stamps are defined in UTC.
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def zone_objects(self) -> DataFrame:
        """Object listing of the zone buckets: object_id, bucket, zone, path, updated_at, content_type."""
        return self.table("zone_objects")

    @cached_property
    def object_lines(self) -> DataFrame:
        """Object content, one row per physical line: object_id, line_no, line."""
        return self.table("object_lines")

    @cached_property
    def feed_routes(self) -> DataFrame:
        """Prefix routing config. Identical rows are collapsed."""
        return load_config(self.table("feed_routes"))

    @cached_property
    def file_routes(self) -> DataFrame:
        """Exact file-name routing config."""
        return load_config(self.table("file_routes"))

    @cached_property
    def target_schema(self) -> DataFrame:
        """Warehouse table layouts, one row per column."""
        return load_config(self.table("target_schema"))

    @cached_property
    def warehouse_rows(self) -> DataFrame:
        return self.table("warehouse_rows")

    @cached_property
    def resent_sidecars(self) -> DataFrame:
        """Sidecars that senders sent again: object_id, line_no, entry_key, entry_value."""
        return self.table("resent_sidecars")

    @cached_property
    def audit_logs(self) -> DataFrame:
        return self.table("audit_logs")

    def objects_with_lines(self, objects: DataFrame) -> DataFrame:
        """Lines of the given objects only (a semi join on object_id)."""
        return self.object_lines.join(objects.select("object_id").distinct(),
                                      "object_id", "left_semi")


def config_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a configuration table after checking that it is small.

    Routing and layout tables are hand-maintained config; the check keeps a
    runaway config from being shipped to every executor. Beyond ``max_rows``
    the frame is returned unhinted and the planner picks a shuffle join. A
    config table held as rows (see ``load_config``) was checked when it was
    loaded.
    """
    if is_config(df) or df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
