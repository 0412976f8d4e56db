import random
from hashlib import sha256

from llm.odd_texts import ODD_TEXTS

from hopcount.llm.word_runs import run_digests, runs_of_texts, word_runs


def plain_runs(words, repeats=4, least=6):
    """Every stretch that repeats with a period, by comparing words at all distances."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, repeats * period) and end > start:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, period) for (a, b), period in found.items())


def plain_collapsed(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looping_texts(n, seed=0):
    """Texts of few different words, most of them with a looping end. Made up for the test."""
    draw = random.Random(seed)
    for _ in range(n):
        words = draw.choices("abcde"[:draw.choice([1, 2, 3, 5])], k=draw.choice([0, 1, 5, 6, 12, 40, 90]))
        start, period = draw.randrange(len(words) + 1), draw.randint(1, 9)
        yield [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]


def test_runs_equal_a_search_over_all_periods():
    texts = list(looping_texts(2_000))
    found = runs_of_texts([[w.encode() for w in words] for words in texts])
    assert [[tuple(r) for r in f.tolist()] for f in found] == [plain_runs(words) for words in texts]


def test_rows_and_digests(documents):
    texts = [*ODD_TEXTS, "x " * 30_000, "a b\tc " * 9 + "d " + "a b c " * 4, ("a a a a a a b c " * 5), *(" \n".join(words) for words in looping_texts(60, 1))]
    found = word_runs(documents(texts))
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    for r in found.collect():
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        runs = plain_runs(words) if len(words) < 30_000 else [(0, 30_000, 1)]
        assert [tuple(x) for x in r.runs] == runs and r.collapsed == plain_collapsed(words, runs)
        d = digests[r.doc_id]
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert d.runs_sha256 == sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == sha256(r.collapsed.encode()).hexdigest()


def test_null_ids_repeated_rows_and_empty_tables(documents):
    docs = documents([(None, "a " * 9), (1, None), (1, None), (1, "b")])
    assert sorted((r.doc_id or 0, len(r.runs)) for r in word_runs(docs).collect()) == [(0, 1), (1, 0), (1, 0), (1, 0)]
    assert word_runs(docs.limit(0)).count() == 0
