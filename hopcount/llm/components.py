"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopcount.llm.staging import stage


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node with an edge to a smaller one,
    ``component`` being the smallest node that it reaches; the smallest nodes
    themselves have no row.

    ``edges`` has integer columns ``src`` and ``dst`` in any direction, repeats
    allowed. Alternates between hanging each node's larger neighbours and its
    smaller ones on the smallest of them, until nothing changes: a number of
    rounds that grows with the logarithm of the longest chain. Each round is
    written to the shared folder; nothing is gathered on the driver.
    """
    links = stage(edges.where("src != dst").select(F.greatest("src", "dst").alias("src"),
                                                   F.least("src", "dst").alias("dst")).distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
        large = (both.join(lowest, "src").where("dst > src")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        large = stage(large, "links")
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (large.join(lowest, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct())
        links = stage(small, "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
