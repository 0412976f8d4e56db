"""The N best segmentations of texts into the pieces of a SentencePiece model,
and texts from pieces.

A forward Viterbi pass gives each position of a word the best score of any
path from the start. A backward A* search then builds paths from the end; the
forward scores are its exact heuristic, so paths are completed in order of
their score. Pieces never reach over the space before a word, so a text's best
segmentations combine those of its words.

Scores are the model's piece scores. A character without a piece is written
in bytes, at less than the lowest score.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space within pieces
# Words for the search: cut before spaces and line breaks, and between a letter and a mark after it.
LETTER, MARK = "[A-Za-zß-ɏ]", "[,.;:!?|]"
WORD = re.compile(f"{SPACE}*{LETTER}+(?=[{SPACE}\n]|{MARK}|$)|{SPACE}*[^{SPACE}\n]+?(?=[{SPACE}\n]|$|(?<={LETTER}){MARK})|{SPACE}+|\n+")
BEST = 3
KNOWN_WORDS, KNOWN_CHARS = 900_000, 48
BYTES_BELOW_LOWEST = 10.0
FLUSH_BYTES = 8_000_000

Path = tuple[float, tuple[int, ...]]


class Lattice:
    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = p = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        self.pieces = {p.id_to_piece(i): (p.get_score(i), i) for i in ids}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece or re.search(LETTER + MARK, piece) for piece in self.pieces):
            raise ValueError("the model has pieces that reach over the end of a word")
        # What each beginning of a piece leads to: its score and id where it is a piece itself.
        self.begun = {piece[:i]: () for piece in self.pieces for i in range(1, len(piece))} | self.pieces
        self.longest = max(map(len, self.pieces))
        self.lowest = min(score for score, _ in self.pieces.values()) - BYTES_BELOW_LOWEST
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.known: dict[str, tuple[bytes, float, float]] = {}

    def edges(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """(start, score, ids) of the pieces that end at a position."""
        for start in range(max(0, end - self.longest), end):
            if found := self.pieces.get(word[start:end]):
                yield start, found[0], (found[1],)
        if word[end - 1] not in self.pieces:
            yield end - 1, self.lowest, tuple(self.byte_ids[b] for b in word[end - 1].encode())

    def forward(self, word: str) -> tuple[list[float], list[float], list[tuple]]:
        """For each position the best and second best score from the start, and the best path's last edge."""
        n = len(word)
        best, second, last = [0.0] + [-np.inf] * n, [-np.inf] * (n + 1), [()] * (n + 1)
        begun = self.begun

        def reach(end: int, one: float, two: float, edge: tuple) -> None:
            if one > best[end]:
                best[end], second[end], last[end] = one, max(best[end], two), edge
            elif one > second[end]:
                second[end] = one

        for start in range(n):
            one, two = best[start], second[start]
            for end in range(start + 1, n + 1):
                found = begun.get(word[start:end])
                if found is None:
                    break
                if found:
                    reach(end, one + found[0], two + found[0], (start, found[1]))
            if word[start] not in self.pieces:
                spelled = [self.byte_ids[b] for b in word[start].encode()]
                reach(start + 1, one + self.lowest, two + self.lowest, (start, *spelled))
        return best, second, last

    def best_of_word(self, word: str, n: int) -> list[Path]:
        """The ``n`` best paths of a word, best first, by backward A*."""
        best = self.forward(word)[0]
        # Entries: total score (negated), position, count, score of what follows, ids that follow.
        queue, count, found = [(-best[-1], len(word), 0, 0.0, None)], 0, []
        while queue and len(found) < n:
            total, at, _, behind, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-total, tuple(ids)))
                continue
            for start, score, ids in self.edges(word, at):
                count += 1
                heapq.heappush(queue, (-(best[start] + score + behind), start, count, score + behind, (ids, path)))
        return found

    def word(self, word: str) -> tuple[bytes, float, float]:
        """Ids of a word's best path, its score, and how far the second best is behind."""
        if known := self.known.get(word):
            return known
        best, second, last = self.forward(word)
        ids, at = [], len(word)
        while at:
            at, *own = last[at]
            ids += reversed(own)
        result = np.array(ids[::-1], "<i4").tobytes(), best[-1], best[-1] - second[-1]
        if len(word) <= KNOWN_CHARS and len(self.known) < KNOWN_WORDS:
            self.known[word] = result
        return result

    def encode(self, text: str, n: int = BEST) -> list[tuple[float, bytes]]:
        """Score and ids (signed 32-bit little-endian) of the ``n`` best segmentations, best first.

        All but the best differ from it in some words. Whichever words another
        one changes, as many of those with the nearest second choice would do
        at least as well, so only ``n - 1`` words need a search."""
        words = WORD.findall(self.processor.normalize(text))
        known = self.known
        parts, scores, behind = zip(*[known.get(w) or self.word(w) for w in words]) if words else ((), (), ())
        total = sum(scores)
        near = [i for i in heapq.nsmallest(n - 1, range(len(words)), key=behind.__getitem__) if behind[i] < np.inf]
        options: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
        for i in near:
            paths = self.best_of_word(words[i], n)
            options = heapq.nsmallest(n, ((loss + paths[0][0] - score, {**changed, i: ids} if k else changed)
                                          for loss, changed in options for k, (score, ids) in enumerate(paths)), key=lambda o: o[0])
        result = []
        for loss, changed in options:
            own = list(parts)
            for i, ids in changed.items():
                own[i] = np.array(ids, "<i4").tobytes()
            result.append((total - loss, b"".join(own)))
        return result


@lru_cache(maxsize=2)
def lattice(model: bytes) -> Lattice:
    return Lattice(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def text_of(own, ids: bytes) -> str:
    return own.decode(np.frombuffer(ids, "<i4").tolist()) if ids else ""


def encode(docs: DataFrame, model_file: str, n: int = BEST, with_text: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Up to ``n`` rows per row of ``docs``: id, ``rank`` from 1, ``score``,
    ``ids`` (signed 32-bit little-endian) and on request the ``text`` that they decode to.

    A text with fewer segmentations has fewer rows; a null or empty text has
    one without ids. Null ids and repeated rows are encoded each on its own;
    other columns are ignored; an empty table gives no rows."""
    model, kind = read_model(model_file), docs.schema[id_column].dataType.simpleString()

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lattice(model)
        for batch in batches:
            fields = [pa.field("id", batch.schema.field(0).type), pa.field("rank", pa.int32()), pa.field("score", pa.float64()),
                      pa.field("ids", pa.binary()), pa.field("text", pa.string())][:4 + with_text]
            rows, size = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = own.encode(text.as_py(), n)
                rows += [(key, rank, score, ids, *([text_of(own.processor, ids)] if with_text else [])) for rank, (score, ids) in enumerate(found, 1)]
                size += sum(len(ids) for _, ids in found)
                if size >= FLUSH_BYTES:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=pa.schema(fields))
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=pa.schema(fields))

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.mapInArrow(segment, f"id {kind}, rank int, score double, ids binary" + ", text string" * with_text).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds the ``text`` that ``ids`` stand for."""
    model = read_model(model_file)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        own = processor(model)
        return ids.map(lambda x: text_of(own, x))

    return encoded.withColumn("text", text("ids"))


def document_segmentations(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The best segmentations of all documents, with checksums of their ids and of the text that these decode to."""
    model_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    found = encode(spark.read.parquet(f"{folder}/documents.parquet"), model_file, with_text=True)
    return found.select("doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                        F.crc32("ids").alias("ids_crc32"), F.crc32("text").alias("text_crc32"))
