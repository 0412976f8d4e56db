"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Each row is a leaf. The leaves of one tree (say, of one language) stand in the
order of their ids, and two neighbours at a time are hashed into a node until
one is left. The roots of all trees are the leaves of one last tree.

Trees are built in blocks: a task hashes ``2 ** SPAN`` neighbouring nodes up to
their common one, and the next pass takes over from there, so a pass leaves
one node of thousands. Proofs are made by blocks too. A block lists the nodes
that its leaves need and cannot derive from each other, fetches them all at
once, derives those in between and writes one proof per leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopcount.llm.quality_rules import let
from hopcount.llm.staging import stage

SPAN = 12


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """The hash of a row: each value as ``-`` if null, else as its length in bytes, a colon and its text."""
    parts = [F.coalesce(let(v.cast("string"), lambda t: F.concat(F.octet_length(t), F.lit(":"), t)), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def tree_key(value: Column) -> Column:
    """A name for the tree that holds the rows with this value. Names are never null and sort like the values, null first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    return (size - 1).bit_length()


def height_of(size: Column) -> Column:
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


class Tree(NamedTuple):
    """``leaves``: the given rows with their position ``at`` in a tree of ``size`` leaves.
    ``nodes``: everything above them (``tree``, ``size``, ``level`` from 1, ``at``, ``digest``)."""

    leaves: DataFrame
    nodes: DataFrame


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``at`` and ``size`` to rows with ``tree``, ``id`` and ``digest``. All
    rows are sorted over all tasks, so a tree may hold any share of them."""
    by = ["tree", "id", "digest"]
    placed = stage(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_row", 33)  # the task; the lower bits count its rows
    spans = placed.groupBy("tree", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree").orderBy("_part")
    before = F.coalesce(F.sum("_rows").over(tree.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = spans.select("tree", "_part", (F.col("_first") - before).alias("_shift"), F.sum("_rows").over(Window.partitionBy("tree")).alias("size"))
    return (placed.withColumn("_part", part).join(stage(shifts, "tree-sizes"), ["tree", "_part"])
            .withColumn("at", F.col("_row") - F.col("_shift")).drop("_row", "_part", "_shift"))


def subtrees(level: int, span: int) -> Callable[[pa.Table], pa.Table]:
    """Hashes a block of neighbouring nodes of one level up to their common node."""

    def hashed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        tree, size, at = rows["tree"][0].as_py(), rows["size"][0].as_py(), rows["at"][0].as_py()
        nodes, out = rows["digest"].to_pylist(), []
        for up in range(1, min(span, height(size) - level) + 1):
            nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
            out += [(level + up, (at >> up) + i, node) for i, node in enumerate(nodes)]
        levels, places, digests = zip(*out) if out else ([], [], [])
        return pa.table({"tree": pa.array([tree] * len(out), pa.string()), "size": pa.array([size] * len(out), pa.int64()),
                         "level": pa.array(levels, pa.int32()), "at": pa.array(places, pa.int64()), "digest": pa.array(digests, pa.string())})

    return hashed


def built(rows: DataFrame, span: int = SPAN) -> Tree:
    """The trees over rows with ``tree``, ``id`` and ``digest``; other columns are kept on the leaves."""
    leaves = stage(numbered(rows), "leaves")
    schema = "tree string, size long, level int, at long, digest string"
    parts, level, below = [], 0, leaves.select("tree", "size", "at", "digest")
    widest = leaves.agg(F.max("size")).first()[0] or 0

    while widest > 1 or not parts:
        parts.append(stage(below.groupBy("tree", F.shiftright("at", span)).applyInArrow(subtrees(level, span), schema), "nodes"))
        level += span
        below = parts[-1].where((F.col("level") == level) & (height_of(F.col("size")) > level)).select("tree", "size", "at", "digest")
        widest = (widest + (1 << span) - 1) >> span
    return Tree(leaves, reduce(DataFrame.unionByName, parts))


def tops(tree: Tree) -> DataFrame:
    """(``tree``, ``root``) of every tree."""
    lone = tree.leaves.where("size = 1").select("tree", F.col("digest").alias("root"))
    return tree.nodes.where(F.col("level") == height_of(F.col("size"))).select("tree", F.col("digest").alias("root")).unionByName(lone)


def missing_nodes(places: Iterable[int], size: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that, with the leaves at ``places``, give the root of a tree of ``size`` leaves."""
    known, missing, width = np.unique(np.fromiter(places, "int64")), [], size
    for level in range(height(size)):
        beside = np.setdiff1d(known ^ 1, known, assume_unique=True)
        missing += [(level, int(i)) for i in beside if i < width]
        known, width = np.unique(known >> 1), (width + 1) >> 1
    return missing


def proved(tree: Tree, wanted: DataFrame | None = None, span: int = SPAN) -> DataFrame:
    """``wanted``, some rows of the tree's leaves or all of them, with ``siblings``:
    per level the node beside the one above the leaf, or an empty text where there is none."""
    wanted = tree.leaves if wanted is None else wanted
    keyed = wanted.withColumn("_block", F.shiftright("at", span))

    def needed(rows: pa.Table) -> pa.Table:
        found = missing_nodes(rows["at"].to_pylist(), rows["size"][0].as_py())
        levels, places = zip(*found) if found else ([], [])
        return pa.table({"tree": pa.array([rows["tree"][0].as_py()] * len(found), pa.string()),
                         "_block": pa.array([rows["_block"][0].as_py()] * len(found), pa.int64()),
                         "level": pa.array(levels, pa.int32()), "at": pa.array(places, pa.int64())})

    missing = (keyed.select("tree", "_block", "size", "at").groupBy("tree", "_block")
               .applyInArrow(needed, "tree string, _block long, level int, at long"))
    every = tree.nodes.select("tree", "level", "at", "digest").unionByName(tree.leaves.select("tree", F.lit(0).alias("level"), "at", "digest"))
    fetched = stage(missing, "missing-nodes").join(every, ["tree", "level", "at"])

    def expanded(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        known: list[dict[int, str]] = [{} for _ in range(height(rows["size"][0].as_py()))]
        for level, at, node in zip(*(fetched[c].to_pylist() for c in ("level", "at", "digest"))):
            known[level][at] = node
        places = rows["at"].to_pylist()
        own, columns = dict(zip(places, rows["digest"].to_pylist())), []
        for here in known:
            here.update(own)
            columns.append([here.get(i ^ 1, "") for i in places])
            places = [i >> 1 for i in places]
            own = {i >> 1: digest(here[i & ~1] + here.get(i | 1, "")) for i in own if not i & 1 or i - 1 not in own}
        siblings = [node for proof in zip(*columns) for node in proof]
        ends = pa.array(np.arange(rows.num_rows + 1, dtype="int32") * len(known))
        return rows.drop_columns("_block").append_column("siblings", pa.ListArray.from_arrays(ends, pa.array(siblings, pa.string())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema) + ", siblings array<string>"
    return keyed.groupBy("tree", "_block").cogroup(fetched.groupBy("tree", "_block")).applyInArrow(expanded, schema)


def folded(leaf: Column, at: Column, siblings: Column) -> Column:
    """The root that a leaf and its proof give."""

    def up(node: Column, sibling: Column) -> Column:
        pair = F.when(node["at"] % 2 == 1, F.concat(sibling, node["digest"])).otherwise(F.concat(node["digest"], sibling))
        return F.struct(F.sha2(pair, 256).alias("digest"), F.shiftright(node["at"], 1).alias("at"))

    return F.aggregate(siblings, F.struct(leaf.alias("digest"), at.alias("at")), up, lambda node: node["digest"])


def manifest(rows: DataFrame, span: int = SPAN) -> DataFrame:
    """``rows`` with their proofs: ``subroot`` of their tree, ``root`` of the
    dataset, and ``at``, ``siblings``, ``tree_at`` and ``tree_siblings`` to reach them.

    ``rows`` needs ``id`` (of any type that sorts), ``tree`` (see
    :func:`tree_key`) and ``digest`` (see :func:`leaf`); other columns are kept.
    Null ids come first; rows with one id stand in the order of their digests,
    and repeated rows are leaves of their own. An empty table gives no rows.
    """
    trees = built(rows, span)
    forest = built(tops(trees).select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest")), span)
    above = stage(proved(forest, span=span).join(tops(forest), "tree").select(
        F.col("id").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("at").alias("tree_at"), F.col("siblings").alias("tree_siblings")), "roots")
    return proved(trees, span=span).join(above, "tree")


def verified(rows: DataFrame, received: str = "digest") -> DataFrame:
    """Rows of :func:`manifest` with ``folded_root``, which the leaf in column
    ``received`` gives with the row's proof, ``verified``, whether that is the root, and the digest ``proof_sha256`` of the proof."""
    subroot = folded(F.col(received), F.col("at"), F.col("siblings"))
    found = rows.withColumn("folded_root", folded(subroot, F.col("tree_at"), F.col("tree_siblings")))
    return found.withColumn("verified", F.col("folded_root") == F.col("root")).withColumn(
        "proof_sha256", F.sha2(F.concat(F.array_join("siblings", ""), F.array_join("tree_siblings", "")), 256))
