"""Changed records: what looks lost in one zone and new in the next is often one record with an edited cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcount.operators import measures as M
from hopcount.operators.matching import PAIRS_AT_ONCE, cheapest_pairs
from hopcount.plans.quality import HOPS, surplus_texts
from hopcount.plans.reconcile import ZoneCopies
from hopcount.session import cut_lineage
from hopcount.sources import csv_lines as C
from hopcount.sources.tables import FeedTables, config_broadcast

FILE = ["dataset", "path", "hop"]


def _differing(old: Column, new: Column) -> Column:
    """Positions, from 0, at which two records of one width differ."""
    return F.filter(F.transform(F.arrays_zip(old.alias("a"), new.alias("b")), lambda c, i: F.when(c["a"] != c["b"], i)), lambda i: i.isNotNull())


def similar_records(surplus: DataFrame) -> DataFrame:
    """Lost and gained records of one file, hop and width that are equal in at
    least half of their cells: ``FILE``, ``old``, ``new``, ``old_left``, ``new_left``, ``cost``.

    Of any one more than half of a record's cells, such a pair shares one. So
    each record is looked up by that many of its cells, the rarest ones, and
    no two records meet over a value that many have.
    """
    cells = surplus.select(*FILE, "record", "lost", C.cells("record").alias("_cells")).select(
        *FILE, "record", "lost", F.size("_cells").alias("width"), F.posexplode("_cells").alias("at", "cell"))
    value = [*FILE, "width", "at", "cell"]
    meetings = cells.groupBy(*value).agg((F.count(F.when(F.col("lost") > 0, 1)) * F.count(F.when(F.col("lost") < 0, 1))).alias("_meetings"))
    rarest = Window.partitionBy(*FILE, "record").orderBy("_meetings", "at", "cell")
    keys = (cells.join(meetings, value).withColumn("_rank", F.row_number().over(rarest))
            .where((F.col("_rank") <= F.floor(F.col("width") / 2) + 1) & (F.col("_meetings") > 0)))
    old = keys.where("lost > 0").select(*value, F.col("record").alias("old"), F.col("lost").alias("old_left"))
    new = keys.where("lost < 0").select(*value, F.col("record").alias("new"), (-F.col("lost")).alias("new_left"))
    pairs = old.join(new, value).select(*FILE, "width", "old", "new", "old_left", "new_left").distinct()
    return (pairs.withColumn("cost", F.size(_differing(C.cells("old"), C.cells("new"))))
            .where(2 * F.col("cost") <= F.col("width")).drop("width"))


def record_changes(spark: SparkSession, folder: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """One row per changed cell of each record that a hop changed.

    A record lost between two zones and one gained there belong together if
    they have equally many cells and at least half of them are equal. The most
    similar ones are paired first, each occurrence once; what stays unpaired
    was really lost or gained. Only files with both kinds are looked at.
    """
    copies = ZoneCopies(FeedTables(spark, folder))
    surplus = cut_lineage(surplus_texts(copies, HOPS))
    both = surplus.groupBy(*FILE).agg(F.min("lost").alias("_least"), F.max("lost").alias("_most")).where("_least < 0 and _most > 0")
    pairs = cheapest_pairs(similar_records(surplus.join(both.select(*FILE), FILE, "left_semi")), FILE, pairs_at_once)
    old, new = C.cells("old"), C.cells("new")
    cells = (pairs.withColumn("_old", old).withColumn("_new", new)
             .select("*", F.explode(_differing(F.col("_old"), F.col("_new"))).alias("_at"))
             .select(*FILE, F.col("old").alias("record"), F.col("new").alias("new_record"), (F.col("_at") + 1).cast("int").alias("ordinal"),
                     F.get("_old", F.col("_at")).alias("old_value"), F.get("_new", F.col("_at")).alias("new_value"), F.col("times").alias("records")))
    tables = copies.routed.select("dataset", "path", "target_table").distinct()
    layout = M.target_columns(copies.tables.target_schema).select("target_table", "ordinal", "column_name")
    return (cells.join(tables, ["dataset", "path"]).join(config_broadcast(layout), ["target_table", "ordinal"], "left")
            .select(*FILE, "record", "new_record", "ordinal", "column_name", "old_value", "new_value", "records"))
