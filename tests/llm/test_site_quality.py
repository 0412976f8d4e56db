import os

import numpy as np
from llm.odd_texts import ODD_TEXTS

from hopcount.llm.linear import Logistic, fit_logistic
from hopcount.llm.site_quality import FEATURES, fit_evidence, site_quality


def test_held_out_accuracy(spark, corpus):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    seen = labels.where("doc_id % 3 > 0")
    known = {r.doc_id: bool(r.quality) for r in labels.where("doc_id % 3 = 0").collect()}
    got = {r.doc_id: r.kept for r in site_quality(corpus, fit_evidence(corpus, seen)).collect()}
    assert len(got) == corpus.count()
    assert np.mean([got[k] == v for k, v in known.items()]) > 0.95


def test_sparse_sites_are_shrunk_toward_the_others(spark):
    weights = np.zeros(FEATURES)
    weights[1] = -60.0  # symbols count against a text
    rows = [(i, "good words here", "good.example", "a") for i in range(60)] + [(100 + i, "## %% ##", "bad.example", "a") for i in range(60)]
    rows += [(200, "## %% ##", "new.example", "a"), (201, "good words here", None, None), (None, None, "good.example", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = {r.doc_id: r for r in site_quality(docs, Logistic(weights, 3.0)).collect()}
    assert got[0].host_quality > 0.8 > 0.3 > got[100].host_quality
    assert got[100].host_quality < got[200].host_quality < got[0].host_quality
    assert got[0].kept and not got[100].kept and len(got) == 123


def test_odd_texts_missing_labels_and_empty_tables(spark, documents):
    docs = documents([*ODD_TEXTS, (1, "repeated id")])
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = fit_evidence(docs, labels)
    assert site_quality(docs, model).count() == len(ODD_TEXTS) + 1
    assert site_quality(docs.limit(0), model).count() == 0


def test_logistic_regression_finds_the_boundary():
    x = np.random.default_rng(6).normal(size=(500, 3))
    y = (x[:, 0] > x[:, 1]).astype(float)
    assert np.mean((fit_logistic(x, y).predict(x) > 0.5) == y) > 0.97
