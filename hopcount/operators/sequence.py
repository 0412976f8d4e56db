"""Holes in an integer sequence without a global sort in one task.

Distinct values are range-partitioned (balanced by sampling, so a dense or a
sparse key space both split evenly). Gaps inside a range partition come from
a window per partition; gaps across partitions come from one summary row per
partition (first and last value), a table whose size is the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_gaps(values: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Rows ``gap_start, gap_end, missing`` for each pair of consecutive
    distinct values more than 1 apart."""
    spark = values.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ids = (values.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
           .repartitionByRange(n, "_v")
           .withColumn("_part", F.spark_partition_id()))

    in_part = Window.partitionBy("_part").orderBy("_v")
    inner = (ids.withColumn("_prev", F.lag("_v").over(in_part))
             .where(F.col("_prev").isNotNull())
             .select(F.col("_prev").alias("lo"), F.col("_v").alias("hi")))

    bounds = ids.groupBy("_part").agg(F.min("_v").alias("_first"), F.max("_v").alias("_last"))
    across = Window.orderBy("_part")
    boundary = (bounds.withColumn("_prev_last", F.lag("_last").over(across))
                .where(F.col("_prev_last").isNotNull())
                .select(F.col("_prev_last").alias("lo"), F.col("_first").alias("hi")))

    pairs = inner.unionByName(boundary).where(F.col("hi") - F.col("lo") > 1)
    return pairs.select((F.col("lo") + 1).alias("gap_start"), (F.col("hi") - 1).alias("gap_end"),
                        (F.col("hi") - F.col("lo") - 1).alias("missing"))
