"""Sets that share many members, without comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopcount.session import cut_lineage

BINS = 128
ROWS = 3


def candidate_pairs(members: DataFrame, label: str) -> DataFrame:
    """(``a``, ``b``) of sets that probably overlap, ``a`` being less than ``b``
    and their values of column ``label`` different.

    ``members`` holds ``set``, ``label`` and ``member``. Members fall into bins
    by their hash, and the least one of each bin stands for the set; an empty
    bin takes over from the next. Sets that agree in ``ROWS`` bins side by side
    are candidates: nearly all that share half of their members or more.
    """
    hashed = F.xxhash64("member")
    least = members.groupBy("set", label, F.pmod(hashed, F.lit(BINS)).cast("int").alias("bin")).agg(F.min(hashed).alias("least"))
    filled = least.groupBy("set", label).agg(F.array_sort(F.collect_list(F.struct("bin", "least"))).alias("_bins"))
    following = lambda i: F.coalesce(F.get(F.filter("_bins", lambda x: x["bin"] >= i), F.lit(0)), F.get("_bins", F.lit(0)))["least"]
    signature = filled.select("set", label, F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), following).alias("_s"))
    bands = F.transform(F.sequence(F.lit(0), F.lit(BINS // ROWS - 1)), lambda i: F.struct(i.alias("i"), F.slice("_s", i * ROWS + 1, ROWS).alias("s")))
    keyed = cut_lineage(signature.select("set", label, F.explode(F.transform(bands, lambda b: F.xxhash64(b))).alias("band")))
    # Sets of one label alone, such as a file delivered daily, never need to meet.
    mixed = keyed.groupBy("band").agg(F.min(label).alias("_first"), F.max(label).alias("_last")).where("_first != _last").select("band")
    keyed = keyed.join(mixed, "band", "left_semi")
    a, b = (keyed.select("band", F.col("set").alias(side), F.col(label).alias(f"_{side}")) for side in ("a", "b"))
    return a.join(b, "band").where("a < b and _a != _b").select("a", "b").distinct()


def overlaps(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the members that both sets hold (``shared``) and that at least one does (``either``)."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("set"))
    held = members.select("set", "member").join(sides, "set").groupBy("a", "b", "member").agg(F.count(F.lit(1)).alias("_sets"))
    return held.groupBy("a", "b").agg(F.count(F.when(F.col("_sets") == 2, 1)).alias("shared"), F.count(F.lit(1)).alias("either"))
