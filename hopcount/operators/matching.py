"""Pairing rows of two sides one to one, cheapest pairs first."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopcount.session import cut_lineage

# Up to so many candidate pairs, each group is finished in one task.
PAIRS_AT_ONCE = 1_000_000


def cheapest_pairs(pairs: DataFrame, group: list[str], at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Takes the pairs of each group by least ``cost``, then ``old``, then ``new``.

    ``pairs`` holds each candidate once: ``group``, ``old``, ``new``, ``cost``,
    and how often each side can be used, ``old_left`` and ``new_left``. Returns
    ``group``, ``old``, ``new`` and ``times``.

    A pair that is the first choice of both its sides is taken whatever else
    happens, so a pass takes all of these at once and drops what is used up.
    Passes go on while there are more than ``at_once`` candidates; the others
    are taken in order, group by group.
    """
    taken = []
    pairs = cut_lineage(pairs)
    while pairs.count() > at_once:
        choice = {side: F.row_number().over(Window.partitionBy(*group, side).orderBy("cost", other))
                  for side, other in (("old", "new"), ("new", "old"))}
        mutual = (pairs.withColumn("_old_choice", choice["old"]).withColumn("_new_choice", choice["new"])
                  .where("_old_choice = 1 and _new_choice = 1")
                  .select(*group, "old", "new", F.least("old_left", "new_left").alias("times")))
        taken.append(cut_lineage(mutual))
        for side in ("old", "new"):
            used = taken[-1].select(*group, side, F.col("times").alias("_used"))
            pairs = (pairs.join(used, [*group, side], "left")
                     .withColumn(f"{side}_left", F.col(f"{side}_left") - F.coalesce("_used", F.lit(0))).drop("_used"))
        pairs = cut_lineage(pairs.where("old_left > 0 and new_left > 0"))

    def in_order(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("cost", "ascending"), ("old", "ascending"), ("new", "ascending")])
        old, new, *left = (rows[c].to_pylist() for c in ("old", "new", "old_left", "new_left"))
        old_left, new_left, times = dict(zip(old, left[0])), dict(zip(new, left[1])), []
        for a, b in zip(old, new):
            n = min(old_left[a], new_left[b])
            old_left[a] -= n
            new_left[b] -= n
            times.append(n)
        return rows.select([*group, "old", "new"]).append_column("times", pa.array(times, pa.int64()))

    columns = pairs.select(*group, "old", "new", F.lit(0).cast("long").alias("times"))
    taken.append(pairs.groupBy(*group).applyInArrow(in_order, columns.schema).where("times > 0"))
    return reduce(DataFrame.unionByName, taken)
