import re
from collections import Counter

from llm.odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from hopcount.llm.quality_rules import POLICIES, RULES, ablation, ledger, mask, rejected


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements_equal_plain_python(documents, corpus):
    texts = [*ODD_TEXTS, "a b c d e f g h " * 3, "x " + "p q r s t u v w " * 2 + "y", "# * $ %% & |<>", "A\n A\nA\n\n\nA ",
             "one two three four five six seven eight nine one two three four five six seven eight"]
    for table in (documents(texts), corpus):
        texts = {r.doc_id: r.text for r in table.select("doc_id", "text").collect()}
        for r in ledger(table).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(texts[r.doc_id])
            assert bool(r.failures & mask(("few_words",))) == (r.n_words < 20)


def test_ablation_counts_what_each_rule_rejects(documents):
    prose = " ".join(f"word{i}" for i in range(40))
    rows = ledger(documents([prose, "short", "# $ %", prose + " $%&" * 30, (None, None)]))
    found = {r.rule: (r.failing, r.only_this) for r in ablation(rows, 2).collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0), "many_symbols": (2, 0), "duplicate_lines": (0, 0)}
    assert rows.where(rejected(2)).count() == 4
    assert all(set(rules) <= set(RULES) for rules in POLICIES.values())


def test_the_plan_runs_no_python(documents):
    plan = ledger(documents(["x"]).select("doc_id", F.col("text")))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_null_ids_repeated_rows_and_empty_tables(documents):
    docs = documents([(None, "x"), (1, None), (1, None)])
    assert ledger(docs).count() == 3 and ledger(docs.limit(0)).count() == 0
