"""Token counts of whole documents, huge ones included.

A text of up to ``chunk`` characters is counted at once. A longer one is
encoded in overlapping chunks, each with the character offsets of its tokens,
and the chunks are spliced where both see a token start right after white
space. Tokens never span white space in the vocabularies this serves, so
everything before such a boundary in the left chunk and everything after it in
the right one is what encoding the whole text gives. An overlap without a
common boundary is widened until it has one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 65_536
OVERLAP = 1_024
WHITE = " \t\n\r\x0b\x0c"
# Counts of words up to this length are remembered, so many per worker.
WORD_CHARS, WORDS = 48, 400_000

Offsets = Callable[[str], list[tuple[int, int]]]


def common_boundary(text: str, left: list[int], right: list[int], low: int, high: int) -> int | None:
    """The last position in (low, high) after white space where both chunks start a token."""
    shared = {p for p in left if low < p < high}.intersection(right)
    return max((p for p in shared if text[p - 1] in WHITE), default=None)


def count_spliced(text: str, offsets: Offsets, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total, begin, cut, end = 0, 0, 0, min(chunk, len(text))
    left = [a for a, _ in offsets(text[:end])]
    while end < len(text):
        width, reach = overlap, chunk
        while True:
            at = max(begin, end - width)
            stop = min(len(text), end + reach)
            right = [at + a for a, _ in offsets(text[at:stop])]
            splice = common_boundary(text, left, right, max(at, cut), end)
            if splice is None and at > begin:
                width, reach = width * 4, reach * 2
                continue
            break
        if splice is None:  # the right chunk starts where the left one did and replaces it
            splice, chunk = cut, chunk * 2
        total += sum(cut <= a < splice for a in left)
        left, begin, cut, end = right, at, splice, stop
    return total + sum(a >= cut for a in left)


class TokenCounter:
    """Counts tokens as ``tokenizers`` does without added special tokens."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {"": 0}

    def offsets(self, text: str) -> list[tuple[int, int]]:
        return self.tokenizer.encode(text, add_special_tokens=False).offsets

    def count(self, texts: list[str]) -> list[int]:
        """Texts within one chunk are summed over their words, each distinct
        word being encoded once; longer ones are spliced."""
        split = [t.replace("\n", " ").split(" ") if len(t) <= CHUNK else None for t in texts]
        if len(self.known) > WORDS:
            self.known = {"": 0}
        new = list({w for words in split if words for w in words}.difference(self.known))
        counts = dict(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        self.known.update((w, n) for w, n in counts.items() if len(w) <= WORD_CHARS)
        counts = {w: n for w, n in counts.items() if len(w) > WORD_CHARS}
        known, result = self.known, []
        for text, words in zip(texts, split):
            if words is None:
                result.append(count_spliced(text, self.offsets))
            else:
                result.append(sum([known[w] if w in known else counts[w] for w in words]))
        return result


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty; null ids and repeated rows stay as they are;
    other columns are ignored; an empty table gives no rows. Strings that look
    like special tokens count as the library takes them by default.
    ``vocabulary_file`` is read here and sent to the tasks. Its vocabulary must
    drop white space, so that no token spans it.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                counts = counter.count(part.column(2).to_pylist())
                yield pa.record_batch([part.column(0), part.column(1), pa.array(counts, pa.int64())],
                                      ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the lower-casing word vocabulary."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f"{directory}/word_bpe_49k.json")
