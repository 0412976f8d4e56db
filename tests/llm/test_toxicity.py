import os
import random

import numpy as np
from llm.odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from hopcount.llm.toxicity import CATEGORIES, fit_chain, score, telling_sequences, train


def made_up(rng, n, first):
    """Texts of random words, every third with an insult or a made-up stem in it."""
    rows = []
    for i in range(first, first + n):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(30)]
        if i % 3 == 0:
            words[rng.randrange(30)] = rng.choice(["idiot", "worthless", "zwokel" + rng.choice(["", "en", "st"])])
        rows.append((i, " ".join(words)))
    return rows


def test_held_out_accuracy_and_categories(spark, documents):
    rng = random.Random(7)
    seen, unseen = made_up(rng, 600, 0), made_up(rng, 300, 600)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in seen], "doc_id long, toxic int")
    chain = train(documents(seen), labels)
    got = {r.doc_id: r for r in score(documents(unseen), chain).collect()}
    assert np.mean([got[i].is_toxic == (i % 3 == 0) for i, _ in unseen]) > 0.98
    for i, text in unseen:
        assert (got[i].insult > 0.5) == ("idiot" in text) and (got[i].contempt > 0.5) == ("worthless" in text)


def test_held_out_recall_per_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)) == 0
    truth = labels.where(held_out).select("doc_id", F.col("toxic").alias("truth"))
    chain = train(docs, labels.where(~held_out))
    found = score(docs.join(truth, "doc_id"), chain).join(truth, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    hit = F.col("is_toxic").cast("int")
    got = {r.lang: r for r in found.groupBy("lang").agg(
        F.avg(F.when(F.col("truth") == 1, hit)).alias("recall"), F.avg(F.when(F.col("truth") == 0, hit)).alias("false_share")).collect()}
    assert set(got) == {"de", "en", "es", "fr"}
    assert all(r.recall > 0.5 and r.false_share < 0.05 for r in got.values()), got


def test_later_models_use_earlier_categories():
    rng = np.random.default_rng(8)
    x = rng.integers(0, 2, (400, 5)).astype(float)
    first, second, third = fit_chain(x, np.column_stack([x[:, 0], x[:, 0], x[:, 1]]), np.arange(400) % 4, [list(range(5))] * 5)
    assert (len(first.weights), len(second.weights), len(third.weights)) == (5, 6, 7) and second.weights[5] > 0


def test_sequences_are_chosen_without_the_fold(spark):
    # The made-up stem is in toxic documents of fold 2 alone.
    rows = [(f"{'zwokel' if i % 4 == 2 and i % 8 < 4 else 'plain'} idiot" if i % 8 < 4 else "plain words", float(i % 8 < 4), i % 4) for i in range(80)]
    chosen = telling_sequences(spark.createDataFrame(rows, "text string, label double, fold int"))
    assert [any("zwok" in s for s in c) for c in chosen] == [True, True, False, True, True]
    assert all("idiot" in c for c in chosen)


def test_odd_texts_missing_labels_and_empty_tables(spark, documents):
    docs = documents([*ODD_TEXTS, (1, "repeated id"), (None, "no id")])
    chain = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = score(docs, chain).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and all(0 <= r[c] <= 1 for r in rows for c in CATEGORIES)
    assert score(docs.limit(0), chain).count() == 0
