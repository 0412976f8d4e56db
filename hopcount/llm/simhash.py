"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared through deletion variants. The 64 bits are cut into
five blocks, and each segment is two neighbouring blocks, so that every bit
lies in two of five segments. Four differing bits then fall on segments eight
times in all, and at least one segment of the five gets at most one of them.
Each fingerprint is indexed under every segment with one bit left out; two
fingerprints that share such a variant are candidates, and the full distance
decides.

A variant shared by many fingerprints is searched from one member to the next
over those not reached yet, which links dense groups in about one pass and
writes one link per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.llm.components import connected_components
from hopcount.llm.staging import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BLOCKS = 5
BLOCK_OF_HASHES = 65_536


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``words`` words, joined by spaces, in blocks.

    Words are what ASCII white space separates, with A-Z in lower case, which
    is how ``bytes.lower`` and ``bytes.split`` see UTF-8."""
    from xxhash import xxh64_intdigest

    parts = text.encode().lower().split()
    if not parts:
        return
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), "int64", len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(parts) - words + 1)
    for at in range(0, last, BLOCK_OF_HASHES):
        upto = min(last, at + BLOCK_OF_HASHES)
        stops = ends[at + words - 1:upto + words - 1] if len(parts) >= words else ends[-1:]
        yield np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at:upto].tolist(), stops.tolist())], "<u8")


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number: a bit is 1 if over half of the shingle hashes have it."""
    ones, n = np.zeros(64, "int64"), 0
    for hashes in shingle_hashes(text or "", words):
        bits = np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id``, ``fingerprint`` long) of every row of ``docs``."""
    kind = docs.schema[id_column].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py(), words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column)).mapInArrow(compute, f"id {kind}, fingerprint long")


def variant_masks(distance: int = MAX_DISTANCE) -> list[int]:
    """Signed 64-bit masks of all segments with one bit left out.

    With ``distance`` differing bits and every bit in two segments, one of
    more than ``distance`` segments has at most one differing bit."""
    count = max(BLOCKS, distance + 1)
    edges = [round(64 * i / count) for i in range(count + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = []
    for i, block in enumerate(blocks):
        segment = block | blocks[(i + 1) % count]
        masks += [segment & ~(1 << bit) for bit in range(64) if segment >> bit & 1]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of signed 64-bit numbers. Counted unsigned, as numpy counts the bits of absolute values."""
    return np.bitwise_count((a ^ b).view("uint64"))


def links_within(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """One link per member, to the first of its component, for fingerprints of
    which each differs from another of the component in ``distance`` bits at most."""
    links, rest = [], group
    while len(rest) > 1:
        first, rest, queue = rest[0], rest[1:], [rest[0]]
        while queue and len(rest):
            near = bits_apart(rest, queue.pop()) <= distance
            if near.any():
                queue.extend(rest[near])
                links += [(int(x), int(first)) for x in rest[near]]
                rest = rest[~near]
    return links


def fingerprint_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``distance`` bits.

    ``distinct`` holds each ``fingerprint`` once. The partitions are sorted by
    variant and read as a stream; a task holds the 8-byte fingerprints of one
    variant at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), "int64")

        def linked(masks: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            keys = masks & prints
            cuts = np.flatnonzero((np.diff(masks) != 0) | (np.diff(keys) != 0)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(prints)]))
            two = starts[ends - starts == 2]
            two = two[bits_apart(prints[two], prints[two + 1]) <= distance]
            more = [pair for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist())
                    for pair in links_within(prints[a:b], distance)]
            src, dst = np.array(more, "int64").reshape(-1, 2).T
            return pa.record_batch([pa.array(np.concatenate((prints[two], src))),
                                    pa.array(np.concatenate((prints[two + 1], dst)))], ["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held = np.concatenate((held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]), axis=1)
            masks, prints = held
            last = (masks == masks[-1]) & (masks & prints == masks[-1] & prints[-1])
            whole = len(last) - int(last.sum())  # the last variant may go on in the next batch
            if whole:
                yield linked(masks[:whole], prints[:whole])
                held = held[:, whole:]
        if held.shape[1]:
            yield linked(*held)

    masks = F.array(*[F.lit(m).cast("long") for m in variant_masks(distance)])
    variants = distinct.select(F.explode(masks).alias("mask"), "fingerprint")
    key = F.col("mask").bitwiseAND(F.col("fingerprint"))
    return (variants.repartition("mask", key).sortWithinPartitions("mask", key)
            .select("mask", "fingerprint").mapInArrow(search, "src long, dst long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``distance`` bits.

    Texts without a word, null or empty, have fingerprint zero and are linked
    like any other. Repeated rows each give a row. A row with a null id gets
    the smallest id of its component, null if it has none. Other columns are
    ignored; an empty table gives no rows.
    """
    prints = stage(fingerprints(docs, words, id_column, text_column), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(components, distinct.fingerprint == components.node, "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return (prints.join(labels, "fingerprint")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
