import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from llm.odd_texts import ODD_TEXTS
from tokenizers import Tokenizer

from hopcount.llm.packing import ByteEncoder, pack, piece_lengths, write_buckets


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_piece_lengths_are_the_binary_digits():
    for n in range(0, 5000, 7):
        lengths = piece_lengths(n, 1024)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert all(x & (x - 1) == 0 and x <= 1024 for x in lengths)
        assert len(set(lengths) - {1024}) == len([x for x in lengths if x < 1024])


def test_pieces_join_to_the_ids_of_the_library(documents, corpus, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    for table in (documents([*ODD_TEXTS, "word " * 3_000]), corpus):
        texts = {r.doc_id: r.text for r in table.select("doc_id", "text").collect()}
        rows, pieces = pack(table, vocabulary).collect(), defaultdict(list)
        assert len({r.sequence_id for r in rows}) == len(rows)
        for r in rows:
            assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0 and len(r.ids) == 4 * r.length
            pieces[r.doc_id].append(r)
        for key, text in texts.items():
            own = sorted(pieces[key], key=lambda r: r.start)
            ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
            assert {r.doc_tokens for r in own} == {len(ids)}


def test_texts_that_the_fast_library_refuses(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        encoder = ByteEncoder(f.read())
    text = " " * 1_000_000
    assert encoder.encode(text).tolist() == encoder.plain.encode(text).ids


def test_a_vocabulary_that_splits_otherwise_is_refused(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        ByteEncoder(f.read())


def test_null_ids_repeated_rows_empty_tables_and_buckets(spark, documents, vocabulary, tmp_path):
    docs = documents([(None, "two words"), (1, "one"), (1, "one")])
    pieces = pack(docs, vocabulary)
    assert pieces.groupBy("doc_id").sum("length").count() == 2
    assert pack(docs.limit(0), vocabulary).count() == 0
    write_buckets(pieces, str(tmp_path / "packed"))
    assert {p.name for p in (tmp_path / "packed").glob("length=*")} == {"length=1", "length=2"}
    with pytest.raises(ValueError):
        pack(docs, vocabulary, max_length=1000)


def test_checksum_is_that_of_the_ids(documents, vocabulary):
    from pyspark.sql import functions as F
    row = pack(documents(["check"]), vocabulary).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(row.ids)
