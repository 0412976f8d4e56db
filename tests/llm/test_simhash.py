import random
import re

import xxhash
from llm.odd_texts import ODD_TEXTS

from hopcount.llm.components import connected_components
from hopcount.llm.simhash import fingerprint_links, near_duplicates, variant_masks


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, near):
    """Smallest member reachable from each of {key: value}, over all pairs."""
    label = {k: k for k in values}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    keys = sorted(values)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if near(values[a], values[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {k: root(k) for k in keys}


def test_any_four_differing_bits_leave_a_common_variant():
    masks, rng = [m % (1 << 64) for m in variant_masks()], random.Random(2)
    for _ in range(20_000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & bits == 0 for m in masks)


def test_fingerprints_and_groups_equal_all_pairs(documents, corpus):
    base = [f"w{i}" for i in range(120)]
    copies = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 120, 4)]
    for table in (documents([*ODD_TEXTS, " ".join(base), *copies]), corpus):
        texts = {r.doc_id: r.text for r in table.select("doc_id", "text").collect()}
        prints = {k: plain_fingerprint(t) for k, t in texts.items()}
        groups = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
        got = near_duplicates(table).collect()
        assert {r.doc_id: r.fingerprint for r in got} == {k: f"{p:016x}" for k, p in prints.items()}
        assert {r.doc_id: r.component_id for r in got} == groups


def test_links_of_dense_groups_and_chains(spark):
    rng = random.Random(3)
    values = {0, 1, (1 << 64) - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(60):  # a walk of up to four bits a step
            values.add(x)
            for b in rng.sample(range(64), rng.randint(1, 4)):
                x ^= 1 << b
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(3))
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = plain_components({v: v % (1 << 64) for v in signed}, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {v: found.get(v, v) for v in signed} == expected
    assert links.count() <= len(values) * len(variant_masks())


def test_null_ids_repeated_rows_and_empty_tables(documents):
    docs = documents([(None, "a b c d"), (3, "A b c d"), (3, "A b c d"), (None, "other")])
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0
