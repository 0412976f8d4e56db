import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hopcount.llm import merkle


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [merkle.digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def plain_proof(nodes, at):
    found = []
    while len(nodes) > 1:
        found += [x for i, x in enumerate(nodes) if i // 2 == at // 2 and i != at]
        nodes, at = [merkle.digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], at // 2
    return found


# Blocks as in production, and of four nodes, so that small trees take several passes.
spans = pytest.mark.parametrize("span", [merkle.SPAN, 2])


@spans
def test_roots_and_proofs_equal_a_plain_tree(spark, span):
    sizes = {None: 1, "": 2, "de": 37, "en": 5, "z": 64, "é": 3}
    rows = [(i, lang) for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "id long, lang string").repartition(5).select(
        "id", merkle.tree_key(F.col("lang")).alias("tree"), merkle.leaf(F.col("id"), F.col("lang")).alias("digest"), F.lit("kept").alias("extra"))
    got = {r.id: r for r in merkle.verified(merkle.manifest(table, span)).collect()}

    def leaf(i, lang):
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang)]
        return sha256("".join(parts).encode()).hexdigest()

    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {lang: [leaf(i, x) for i, x in sorted(rows, key=lambda r: r[0]) if x == lang] for lang in langs}
    subroots = [plain_root(leaves[lang]) for lang in langs]
    root = plain_root(subroots)
    for i, lang in rows:
        r = got[i]
        at = leaves[lang].index(r.digest)
        proof = plain_proof(leaves[lang], at) + plain_proof(subroots, langs.index(lang))
        assert (r.subroot, r.root, r.extra) == (subroots[langs.index(lang)], root, "kept")
        assert r.verified and r.folded_root == root
        assert r.proof_sha256 == merkle.digest("".join(proof))


def test_a_changed_row_does_not_verify(spark):
    rows = spark.range(50).select("id", F.lit("=x").alias("tree"), merkle.leaf(F.col("id")).alias("digest"),
                                  merkle.leaf(F.when(F.col("id") == 7, 8).otherwise(F.col("id"))).alias("received"))
    assert [r.id for r in merkle.verified(merkle.manifest(rows), "received").where("not verified").collect()] == [7]


@spans
def test_proofs_of_some_rows_fetch_the_fewest_nodes(spark, span):
    rows = spark.range(41).select("id", F.lit("=x").alias("tree"), merkle.leaf(F.col("id")).alias("digest"))
    tree = merkle.built(rows, span)
    root = merkle.tops(tree).first().root
    some = merkle.proved(tree, tree.leaves.where("at in (0, 1, 6, 40)"), span)
    found = some.select("id", merkle.folded(F.col("digest"), F.col("at"), F.col("siblings")).alias("root")).collect()
    assert sorted(r.id for r in found) == [0, 1, 6, 40] and {r.root for r in found} == {root}
    assert merkle.missing_nodes([0, 1, 6, 40], 41) == [(0, 7), (1, 1), (1, 2), (3, 1), (3, 4), (4, 1)]
    assert merkle.missing_nodes(range(41), 41) == [] and merkle.missing_nodes([0], 1) == []


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (1, "b"), (2, None)], "id long, text string").select(
        "id", F.lit("").alias("tree"), merkle.leaf(F.col("id"), F.col("text")).alias("digest"))
    found = merkle.verified(merkle.manifest(rows)).collect()
    assert len(found) == 5 and all(r.verified for r in found) and len({r["at"] for r in found}) == 5
    assert merkle.manifest(rows.limit(0)).count() == 0
