"""Packing by powers of two: every document is cut into pieces whose lengths
are powers of two, and each piece is a sequence of its own.

Pieces of one length fill a batch without padding, and no sequence holds
tokens of two documents, so attention needs no document mask.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.llm.staging import staging_path

MAX_LENGTH = 2048
END_ID = 1
# The usual split pattern of byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FLUSH_BYTES = 8_000_000


def byte_letters() -> dict[str, int]:
    """The printable character by which byte-level vocabulary files write each
    byte: itself where it is printable, else the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Ids of a byte-level BPE vocabulary file as ``tokenizers`` gives them.

    The file's vocabulary is handed to ``tiktoken``, which gives the same ids
    several times as fast. Texts that it refuses, such as a million spaces in
    a row, go to ``tokenizers``.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        content, letters = json.loads(vocabulary), byte_letters()
        split = content["pre_tokenizer"] or {}
        if content["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("the vocabulary file splits texts in another way than the usual one of byte-level vocabularies")
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): i
                 for piece, i in content["model"]["vocab"].items() if piece not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.plain = Tokenizer.from_str(vocabulary)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "uint32")


@lru_cache(maxsize=2)
def byte_encoder(vocabulary: str) -> ByteEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteEncoder(vocabulary)


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """``n`` as full pieces of ``longest`` and then its remaining binary digits, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, vocabulary_file: str, max_length: int = MAX_LENGTH, end_id: int = END_ID,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens`` (with
    the end id), ``sequence_id`` and ``offset`` in that sequence, always 0.

    ``max_length`` is a power of two. A null or empty text is the end id
    alone. Rows with equal or null ids are packed each on its own; other
    columns are ignored; an empty table gives no rows. Nothing is shuffled;
    sequence ids follow the input's partitions and are unique, not dense.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)
        names = ["id", "start", "length", "ids", "doc_tokens"]
        for batch in batches:
            rows, size = [], 0
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), max_length):
                    rows.append((key, start, length, ids[start:start + length].tobytes(), len(ids)))
                    start += length
                    size += 4 * length
                    if size >= FLUSH_BYTES:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    pieces = rows.mapInArrow(cut, f"id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.select(F.col("id").alias(id_column), "start", "length", "ids", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with one folder per length, from which a loader
    draws batches of equally long sequences."""
    pieces.write.partitionBy("length").parquet(path)


def bucketed(pieces: DataFrame) -> DataFrame:
    """Packed pieces, written in length buckets and read back."""
    path = staging_path(pieces.sparkSession, "packed")
    write_buckets(pieces, path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path).select(pieces.columns)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into power-of-two sequences, with a checksum of each piece's ids."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), f"{directory}/byte_bpe_50k.json")
    return bucketed(pieces).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
