import hashlib
from collections import defaultdict

from llm.odd_texts import ODD_TEXTS

from hopcount.llm.exact_dedup import _located, exact_duplicates


def normal(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[normal(text)].append(key)
    return sorted((k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for k in g)


def run(spark, docs, path, **options):
    docs.write.mode("append").parquet(path)
    table = spark.read.parquet(path)
    return exact_duplicates(spark.readStream.schema(table.schema).parquet(path), table, **options)


def test_groups_equal_a_plain_grouping(spark, documents, corpus, tmp_path):
    texts = [*ODD_TEXTS, "Straße ÉCOLE", "straße ÉCOLE", "straße école", "Copy", "copy", "COPY"]
    for i, docs in enumerate((documents(texts), corpus)):
        got = run(spark, docs.repartition(3), str(tmp_path / str(i)))
        assert sorted(map(tuple, got.collect())) == expected(docs.select("doc_id", "text").collect())


def test_full_bytes_decide_where_digests_collide(spark, documents, tmp_path):
    texts = [f"text {i % 40}" for i in range(90)]
    got = run(spark, documents(texts), str(tmp_path / "docs"), digest_chars=1).collect()
    assert sorted(tuple(r)[:4] for r in got) == [r[:4] for r in expected(enumerate(texts))]


def test_a_later_run_continues_from_the_state(spark, documents, tmp_path):
    state, path = str(tmp_path / "state"), str(tmp_path / "docs")
    first, second = [(1, "a"), (2, "A"), (3, "b")], [(4, "a"), (5, "c")]
    assert sorted(map(tuple, run(spark, documents(first), path, state_dir=state).collect())) == expected(first)
    assert sorted(map(tuple, run(spark, documents(second), path, state_dir=state).collect())) == expected(first + second)


def test_null_ids_repeated_rows_and_empty_tables(spark, documents, tmp_path):
    docs = documents([(None, "a"), (2, "a"), (2, "a"), (None, "b")])
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in run(spark, docs, str(tmp_path / "a")).collect())
    assert got == [(0, 0, 1, True), (0, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)]
    assert run(spark, docs.limit(0), str(tmp_path / "b")).count() == 0


def test_only_wanted_locators_are_read_again(spark):
    rows = spark.range(5000).selectExpr("id", "concat('file#', id) AS locator", "'text' AS text")
    got = {r.id for r in _located(rows, rows.where("id % 50 = 0")).collect()}
    assert got >= set(range(0, 5000, 50)) and len(got) < 110
    assert _located(rows, rows.where("false")).count() == 0
