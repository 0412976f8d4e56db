"""Stretches of words that repeat with a period, as in looping generated text.

The words of many texts form one sequence, in which texts share no word. Its
suffix array, with the longest common prefixes of neighbours, stands for the
suffix tree: every interval of suffixes with ``depth`` words in common is one
of its nodes. Two suffixes of a node, ``depth`` apart in the text and in
different children of it, mark a square that cannot move on to the right. Only
suffixes of the smaller child are tested, by looking up where the suffix
``depth`` further or earlier stands. Moving each square to the left as far as
it goes gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
LEAST_LENGTH = 6
# Texts are read together up to so many words. A longer one is read alone, with about 200 bytes a word.
WORDS_AT_ONCE = 250_000


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and per power of two the ranks of suffixes by so many
    words, equal ranks for equal words. The last code must be unique.

    Ordered by one word first, then by twice as many words in each round; only
    suffixes that are still tied go on."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    slots, keys, rank, ranks, reach = np.arange(n), codes[order], np.empty(n, "int64"), [], 1
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        ranks.append(rank.astype("int32"))
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order, ranks
        tied = order[slots]
        keys = rank[tied] * n + rank[tied + reach]
        by = np.argsort(keys, kind="stable")
        order[slots], keys, reach = tied[by], keys[by], 2 * reach


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
    """How many words on from ``a`` and ``b``, or before them, are equal."""
    a, b, found = a.copy(), b.copy(), np.zeros(len(a), "int64")
    for power in reversed(range(len(ranks))):
        step = 1 << power
        if forward:
            equal = ranks[power][a] == ranks[power][b]
        else:
            inside = np.minimum(a, b) >= step
            equal = inside & (ranks[power][np.where(inside, a - step, 0)] == ranks[power][np.where(inside, b - step, 0)])
        moved = np.where(equal, step, 0)
        found += moved
        a, b = (a + moved, b + moved) if forward else (a - moved, b - moved)
    return found


def intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Splits the nodes of the suffix tree in two. ``shared`` says how many words
    each suffix has in common with the one before it; suffix i then parts those
    from ``first[i]`` on from those before ``end[i]``. A node with more children
    is split several times."""
    first, end, stack = [0] * len(shared), [len(shared)] * len(shared), []
    for i, depth in enumerate(shared.tolist()):
        while stack and stack[-1][1] > depth:
            end[stack.pop()[0]] = i
        if stack:
            first[i] = stack[-1][0]
        stack.append((i, depth))
    return np.array(first, "int64"), np.array(end, "int64")


def squares(order: np.ndarray, ranks: list[np.ndarray], repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of squares that the next word breaks, where a word comes ``repeats`` times at least."""
    words = ranks[0][order]
    order = order[np.bincount(words)[words] >= repeats]  # rarer words are in no run
    n = len(order)
    shared = np.zeros(n, "int64")
    shared[1:] = common_words(ranks, order[:-1], order[1:])
    first, end = intervals(shared)
    split = np.flatnonzero((shared > 0) & (end - first >= repeats))
    first, end, depth = first[split], end[split], shared[split]

    later_smaller = end - split < split - first
    start, size = np.where(later_smaller, split, first), np.where(later_smaller, end - split, split - first)
    other, other_end = np.where(later_smaller, first, split), np.where(later_smaller, split, end)
    node = np.repeat(np.arange(len(split)), size)
    suffix = order[np.arange(len(node)) + np.repeat(start - np.cumsum(size) + size, size)]
    place = np.full(len(words), -1)
    place[order] = np.arange(n)
    found = []
    for partner in (suffix + depth[node], suffix - depth[node]):
        inside = (partner >= 0) & (partner < len(words))
        stands = np.where(inside, place[np.where(inside, partner, 0)], -1)
        hit = (stands >= other[node]) & (stands < other_end[node])
        found.append((np.minimum(suffix, partner)[hit], depth[node][hit]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def runs(codes: np.ndarray, repeats: int = REPEATS, least_length: int = LEAST_LENGTH) -> np.ndarray:
    """Rows (start, length, period) of all stretches with smallest period
    ``period`` that no neighbour continues, with ``least_length`` words and
    ``repeats`` periods at least, in order. The last code must be unique."""
    if len(codes) < least_length:
        return np.zeros((0, 3), "int64")
    order, ranks = suffix_array(codes)
    at, period = squares(order, ranks, repeats)
    start = at - common_words(ranks, at, at + period, forward=False)
    end = at + 2 * period
    long = end - start >= np.maximum(least_length, repeats * period)
    found = np.stack((start, end, period), axis=1)[long]
    # A run is also found with multiples of its period; the smallest comes first.
    found = found[np.lexsort(found.T[::-1])]
    first = np.ones(len(found), bool)
    first[1:] = (np.diff(found[:, :2], axis=0) != 0).any(axis=1)
    start, end, period = found[first].T
    return np.stack((start, end - start, period), axis=1)


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as words."""
    sizes = np.array([len(words) + 1 for words in texts])  # each ends with a code of its own
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(chain(text, [b""]) for text in texts)), "int64", sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    found = runs(owner * len(numbers) + words)
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(found[:, 0], ends)
    return [part - [start, 0, 0] for part, start in zip(np.split(found, cuts[:-1]), ends - sizes)]


def collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The words without those that a run repeats, joined by spaces."""
    kept, upto = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in found.tolist()):
        kept += words[upto:first]
        upto = max(upto, end)
    return b" ".join(kept + words[upto:])


def run_digests(found: DataFrame) -> DataFrame:
    """Rows of :func:`word_runs` in short: ``n_runs``, the longest run (the
    first of equals) with its exponent in thousandths, and digests of all runs
    and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    rows = found.withColumn("_longest", longest).withColumns({
        "length": F.col("_longest.length"), "start": -F.col("_longest.col2"), "period": -F.col("_longest.col3")})
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    kept = [c for c in found.columns if c not in ("runs", "collapsed")]
    return rows.select(*kept, F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
                       F.floor(1000 * F.col("length") / F.col("period")).cast("long").alias("exponent_milli"),
                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def word_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``runs``, an array of (``start``,
    ``length``, ``period``) by start and period, counted in words from 0, and
    ``collapsed``, the text's words with one period kept of each run.

    Words are what ASCII white space separates. A null text has none. Null ids
    and repeated rows stay as they are; other columns are ignored; an empty
    table gives no rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def several(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
        held, size = [], 0
        for text in texts:
            words = (text or "").encode().split()
            if held and size + len(words) > WORDS_AT_ONCE:
                yield held
                held, size = [], 0
            held.append(words)
            size += len(words)
        yield held

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in several(batch.column(1).to_pylist()) if batch.num_rows else ():
                found = runs_of_texts(texts)
                flat = np.concatenate(found)
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                spans = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
                rest = pa.array([collapsed(words, f).decode() for words, f in zip(texts, found)], pa.string())
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.ListArray.from_arrays(ends, spans), rest], ["id", "runs", "collapsed"])
                done += len(texts)

    spans = "array<struct<start:long,length:long,period:long>>"
    return (docs.select(F.col(id_column).alias("id"), text_column).mapInArrow(search, f"id {kind}, runs {spans}, collapsed string")
            .withColumnRenamed("id", id_column))
