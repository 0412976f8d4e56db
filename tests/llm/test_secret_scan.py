"""Secrets in texts. All credentials here are made up for the tests."""

import hashlib
import re

from llm.odd_texts import ODD_TEXTS

from hopcount.llm.secret_scan import RULES, Rule, document_secrets, secrets
from hopcount.llm.staging import staging_path

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXTS = [
    *ODD_TEXTS, "password = hunter22", "Password: 'abc' secret=\"abcdef12\"", "secret=token: abcdef", "é😀 API_KEY=xyz123.=- tail",
    "AKIA" + "Q" * 16, "AKIA" + "Q" * 15, "AKIAAKIA" + "7" * 14, "xAKIA" + "Z" * 40 + "AKIA", "ab" * 12, "0" * 23 + " " + "f" * 24 + "G" + "a" * 99,
    "token=" + "deadbeef" * 4 + "\ntoken=" + "deadbeef" * 4, "passwd  :  x" * 3, "apikey==secret==abcdef", "ſecret=abcdefgh toKen=abcdefgh",
    "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9,
]


def base_spans(text):
    """The first three rules by Python's own matcher."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def found_in(rows):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in rows.collect()}


def test_spans_equal_pythons_matches(spark, documents, corpus):
    for docs in (documents(TEXTS), corpus):
        got = found_in(secrets(docs, staging_path(spark, "ledger")))
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        assert {i: [s for s in spans if s[1] < 3] for i, spans in got.items()} == {i: base_spans(t) for i, t in texts.items()}


def test_further_kinds(spark, documents):
    got = found_in(secrets(documents(TEXTS), staging_path(spark, "ledger")))
    assert got[len(TEXTS) - 2] == [(0, 3, 31)] and got[len(TEXTS) - 1] == [(0, 4, 40)]


def test_only_unseen_contents_and_rules_are_read(spark, documents):
    ledger = staging_path(spark, "ledger")
    first, second = Rule("word", 1, "alpha"), Rule("word", 2, "beta")
    entries = lambda: spark.read.parquet(ledger).orderBy("blob").collect()
    docs = documents(["alpha", "alpha", "beta"])
    assert found_in(secrets(docs, ledger, (first,))) == {0: [(0, 0, 5)], 1: [(0, 0, 5)], 2: []}
    assert len(entries()) == 2
    more = documents(["alpha", "beta", "alpha beta"])
    assert found_in(secrets(more, ledger, (first,))) == {0: [(0, 0, 5)], 1: [], 2: [(0, 0, 5)]}
    assert len(entries()) == 3
    assert found_in(secrets(more, ledger, (second,))) == {0: [], 1: [(0, 0, 4)], 2: [(6, 0, 10)]}
    assert [r.rules for r in entries()].count(["word/2"]) == 3
    added = Rule("other", 1, "alp")
    assert found_in(secrets(more, ledger, (added, second)))[2] == [(0, 0, 3), (6, 1, 10)]
    assert [r.rules for r in entries()].count(["other/1"]) == 3


def test_contents_that_many_documents_hold(spark, documents):
    docs = documents(["secret=abcdefgh"] * 2_500 + ["x"])
    got = found_in(secrets(docs, staging_path(spark, "ledger")))
    assert len(got) == 2_501 and got[0] == got[2_499] == [(0, 0, 15)] and got[2_500] == []


def test_null_ids_repeated_rows_and_empty_tables(spark, documents):
    docs = documents([(None, "token=abcdef"), (None, "token=abcdef"), (1, None), (1, None), (1, "token=abcdef")])
    rows = secrets(docs, staging_path(spark, "ledger"))
    assert sorted((r.doc_id or 0, len(r.spans)) for r in rows.collect()) == [(0, 1), (0, 1), (1, 0), (1, 0), (1, 1)]
    assert secrets(docs.limit(0), staging_path(spark, "ledger")).count() == 0


def test_the_listing_and_its_digest(spark, documents):
    folder = staging_path(spark, "folder")
    documents(["token=" + "ab" * 12]).write.parquet(f"{folder}/documents.parquet")
    row = document_secrets(spark, folder).first()
    assert row.spans == "assign:0:30,hex:6:30" and (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    plan = document_secrets(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_rule_names_are_unique():
    assert len({r.name for r in RULES}) == len(RULES)
