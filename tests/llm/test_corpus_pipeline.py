"""The corpus pipeline's stages against plain Python, with repeated ids, null ids and repeated rows."""

import os
from collections import Counter, defaultdict

import pytest
from llm.odd_texts import ODD_TEXTS

import corpus_pipeline as P
from hopcount.llm.quality_rules import BASE
from hopcount.llm.simhash import simhash
from hopcount.llm.site_quality import fit_evidence, site_quality
from hopcount.llm.staging import staging_path
from llm.test_quality_rules import measured

PROSE = [" ".join(f"{a}{b}word{(7 * a * b + i) % 90}" for i in range(60)) for a in range(3, 7) for b in range(5)]
TEXTS = [*ODD_TEXTS, *PROSE, *PROSE[:3], PROSE[0].upper(), PROSE[4] + " end", PROSE[4] + " tail"]
ROWS = [(i, t, "en", "site", 1) for i, t in enumerate(TEXTS)] + [(3, PROSE[7], "en", None, None), (3, "short", None, "site", 2), (None, PROSE[8], "en", "site", 3),
                                                              (None, PROSE[9] + " only", None, None, None)] + [(90, PROSE[9], "en", "site", 4)] * 3


@pytest.fixture(scope="module")
def docs(spark):
    path = staging_path(spark, "documents")
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_quality_rules(spark, docs):
    kept = rows_of(P.apply_quality_rules(spark, docs, ""))
    base = lambda m: m[0] < 20 or 100 * m[4] > 30 * m[0]
    assert BASE == ("few_words", "repeated_words") and kept <= Counter(ROWS)
    assert not any(base(measured(r[1])) for r in kept) and all(kept[r] for r in ROWS if r[1] in PROSE)


def test_one_of_each_group_of_exact_copies_stays(spark, docs):
    kept = P.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    groups = defaultdict(list)
    for r in ROWS:
        groups[(r[1] or "").encode().lower()].append(r)
    rank = lambda r: (r[0] is not None, r[0] or 0)
    found = kept.collect()
    assert len(found) == len(groups)
    for r in found:
        group = groups.pop((r.text or "").encode().lower())
        assert tuple(r) in group and rank(r) == max(map(rank, group))


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    left, expected = list(ROWS), 0
    while left:
        expected += 1
        queue = [left.pop()]
        while queue:
            own = simhash(queue.pop()[1]) & (1 << 64) - 1
            near = [r for r in left if (own ^ simhash(r[1]) & (1 << 64) - 1).bit_count() <= 4]
            for r in near:
                left.remove(r)
            queue += near
    kept = rows_of(P.drop_near_copies(spark, docs, ""))
    assert kept.total() == expected and kept <= Counter(ROWS)


def test_the_whole_pipeline(spark, corpus, tmp_path):
    """Over a corpus with labels, to which a repeated id with a bad text was added."""
    folder = str(tmp_path)
    labels = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet")
    spark.read.parquet(labels).write.parquet(f"{folder}/labels.parquet")
    first = corpus.orderBy("doc_id").first()
    corpus.unionByName(corpus.limit(1).selectExpr(f"{first.doc_id}L doc_id", "'too short' text", "lang", "source", "n_chars")).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_evidence(docs, spark.read.parquet(labels))
    verdict = Counter(r.doc_id for r in site_quality(docs, model).where("kept").collect())
    assert Counter(r.doc_id for r in P.apply_quality_model(spark, docs, folder).collect()) == verdict
    packed = P.run(spark, folder).collect()
    texts = defaultdict(set)
    for r in docs.collect():
        texts[r.doc_id].add((r.text or "").lower())
    documents = {r.doc_id for r in packed}
    assert 0 < len(documents) < docs.count() and all(r.length & (r.length - 1) == 0 for r in packed)
    assert len({min(texts[i]) for i in documents}) == len(documents)
    pieces = defaultdict(int)
    for r in packed:
        pieces[r.doc_id] += r.length
    assert all(pieces[r.doc_id] == r.doc_tokens for r in packed)


def test_empty_tables(spark, docs):
    path = staging_path(spark, "documents")
    docs.limit(0).write.parquet(path)
    empty = spark.read.parquet(path)
    for stage in (P.apply_quality_rules, P.drop_exact_copies, P.drop_near_copies, P.pack_sequences):
        assert stage(spark, empty, "").count() == 0
