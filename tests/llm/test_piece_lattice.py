import os
import random
from collections import defaultdict

import numpy as np
import pytest
from llm.odd_texts import ODD_TEXTS

from hopcount.llm.piece_lattice import Lattice, decode, encode, read_model


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattice(model_file):
    return Lattice(read_model(model_file))


def all_scores(lattice, text):
    """The scores of all segmentations, over the whole text at once, best first."""
    text = lattice.processor.normalize(text)
    paths = defaultdict(list, {0: [0.0]})
    for end in range(1, len(text) + 1):
        for start in range(end):
            if piece := lattice.pieces.get(text[start:end]):
                paths[end] += [p + piece[0] for p in paths[start]]
        if text[end - 1] not in lattice.pieces:
            paths[end] += [p + lattice.lowest for p in paths[end - 1]]
    return sorted(paths[len(text)], reverse=True)


def test_scores_equal_those_of_all_segmentations(lattice):
    rng = random.Random(4)
    parts = ["the", " ", "in", "a", ",", ".", "\n", "é", "😀", "on", "1", "  ", "er", "("]
    for _ in range(120):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 7)))
        found = lattice.encode(text, 4)
        assert [score for score, _ in found] == all_scores(lattice, text)[:4]
        assert len({ids for _, ids in found}) == len(found)
        for _, ids in found:
            assert lattice.processor.decode(np.frombuffer(ids, "<i4").tolist()) == text


def test_every_segmentation_decodes_to_its_text(documents, corpus, model_file):
    for table in (documents([*ODD_TEXTS, "many words " * 5_000]), corpus):
        texts = {r.doc_id: r.text or "" for r in table.select("doc_id", "text").collect()}
        rows = decode(encode(table, model_file, 2), model_file).collect()
        assert {r.doc_id for r in rows} == set(texts)
        assert all(r.text == texts[r.doc_id] for r in rows)


def test_null_ids_repeated_rows_and_empty_tables(documents, model_file):
    docs = documents([(None, "x"), (1, "one"), (1, "one")])
    assert encode(docs, model_file, 1).count() == 3 and encode(docs.limit(0), model_file).count() == 0
