import os
import random

import pytest
from llm.odd_texts import ODD_TEXTS
from tokenizers import Tokenizer

from hopcount.llm.token_counts import count_spliced, count_tokens


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


def plain(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_splicing_equals_encoding_the_whole_text(tokenizer):
    rng = random.Random(1)
    offsets = lambda t: tokenizer.encode(t, add_special_tokens=False).offsets
    alphabet = ["the ", "it's ", "dawn", "\n", "  ", "é", "é", "!?", "42", "x" * 70, "<|endoftext|>", "İ"]
    for _ in range(150):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 120)))
        assert count_spliced(text, offsets, chunk=rng.choice([7, 40, 90]), overlap=rng.choice([1, 8])) == plain(tokenizer, text)


def test_overlap_widens_over_a_long_run_without_white_space(tokenizer):
    seen = []

    def offsets(t):
        seen.append(len(t))
        return tokenizer.encode(t, add_special_tokens=False).offsets

    text = "begin " + "qzx" * 500 + " end " * 50
    assert count_spliced(text, offsets, chunk=100, overlap=10) == plain(tokenizer, text)
    assert max(seen) > 200


def test_counts_equal_the_library(spark, documents, corpus, tokenizer, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = documents([*ODD_TEXTS, "long text with words " * 9_000])
    for table in (docs, corpus.select("doc_id", "text")):
        texts = {r.doc_id: r.text for r in table.collect()}
        got = count_tokens(table, path).collect()
        assert len(got) == len(texts)
        for r in got:
            n = plain(tokenizer, texts[r.doc_id])
            assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((texts[r.doc_id] or "").encode()), n > 2048)


def test_null_ids_repeated_rows_and_empty_tables(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = documents([(None, "two words"), (1, "one"), (1, "one")])
    assert sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs, path).collect()) == [(0, 2), (1, 1), (1, 1)]
    assert count_tokens(docs.limit(0), path).count() == 0
