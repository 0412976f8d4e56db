"""Names that differ in a few characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def near_names(names: DataFrame, models: DataFrame, most: int) -> DataFrame:
    """(``name``, ``model``, ``distance``) of all pairs at most ``most``
    insertions, deletions or replacements apart. Both tables hold each text once.

    A model is cut into ``most + 1`` pieces. So many changes leave one of them
    whole and move it by ``most`` places at most, so names are looked up by
    their characters there, and the full distance decides.
    """
    numbers = F.sequence(F.lit(0), F.lit(most))
    at = lambda length, i: F.floor(i * length / F.lit(most + 1)).cast("int")

    def piece(text: Column, length: Column, i: Column, shift: Column) -> Column:
        start = at(length, i) + shift
        size = at(length, i + 1) - at(length, i)
        return F.when((start >= 0) & (start + size <= F.length(text)),
                      F.struct(length.alias("length"), i.alias("piece"), text.substr(start + 1, size).alias("text")))

    keyed = models.select("model", F.explode(F.transform(numbers, lambda i: piece(F.col("model"), F.length("model"), i, F.lit(0)))).alias("_key"))
    moves = F.sequence(F.lit(-most), F.lit(most))
    keys = F.flatten(F.flatten(F.transform(moves, lambda longer: F.transform(numbers, lambda i: F.transform(
        moves, lambda shift: piece(F.col("name"), F.length("name") + longer, i, shift))))))
    looked_up = names.select("name", F.explode(F.array_distinct(F.array_compact(keys))).alias("_key"))
    return (looked_up.join(keyed, "_key").select("name", "model").distinct()
            .withColumn("distance", F.levenshtein("name", "model", most)).where("distance >= 0"))
