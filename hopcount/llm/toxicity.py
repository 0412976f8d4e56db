"""Toxicity categories predicted by a chain of linear models.

The features are letter sequences of four to ten letters that are far more
common in toxic documents than in others, so word stems count in any language
and inflection, also long ones whose parts are common in clean text. Each
category's model also gets the probabilities of the categories before it. While
training these come from models that did not see the document, nor were their
letter sequences chosen by it, as when the chain is applied.

The categories insult and contempt are defined by English words and cover
English only; toxicity of any kind is learnt in every labelled language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.llm.linear import Logistic, fit_logistic, labelled_sample
from hopcount.llm.staging import stage

# The chain is fitted on so many labelled documents and features at most.
MAX_SAMPLE, MAX_FEATURES = 12_000, 300
SIZES = range(4, 11)
MIN_TOXIC_DOCUMENTS = 3
FOLDS = 4
# Labels only say that a document is toxic. These words tell two kinds apart
# in toxic documents; the last category is toxicity of any kind.
SEEDS = {
    "insult": ("idiot", "moron", "loser", "clown", "stupid", "fool"),
    "contempt": ("worthless", "pathetic", "disgusting", "scum", "trash", "vermin"),
}
CATEGORIES = (*SEEDS, "toxic")


def letter_sequences(text: str) -> set[str]:
    words = set(re.findall(r"[^\W\d_]{4,}", text.lower()))
    return {w[i:i + n] for w in words for n in SIZES for i in range(len(w) - n + 1)}


def telling_sequences(sample: DataFrame, most: int = MAX_FEATURES) -> list[list[str]]:
    """The letter sequences whose share of toxic documents exceeds that of others
    most clearly: for each fold those chosen without it, and last those of all."""

    groups = [f"{name}{k}" for name in ("toxic", "clean") for k in range(FOLDS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {g: Counter() for g in groups}
            for text, label, fold in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                seen[f"{'toxic' if label else 'clean'}{fold}"].update(letter_sequences(text.as_py()))
            keys = list(set().union(*seen.values()))
            yield pa.record_batch([pa.array(keys, pa.string()), *[pa.array([c[k] for k in keys], pa.int64()) for c in seen.values()]],
                                  ["sequence", *groups])

    def without_each_fold(rows: DataFrame) -> DataFrame:
        """Toxic and clean documents without each fold, then of all."""
        others = {(name, k): sum((F.col(f"{name}{i}") for i in range(FOLDS) if i != k), F.lit(0))
                  for name in ("toxic", "clean") for k in range(FOLDS + 1)}
        return rows.select(*[c for c in rows.columns if c not in groups], *[v.alias(f"{name}{k}") for (name, k), v in others.items()])

    members = [F.count(F.when((F.col("fold") == int(g[5:])) & (F.col("label") == int(g[:5] == "toxic")), 1)).alias(g) for g in groups]
    totals = without_each_fold(sample.agg(*members)).first()
    counts = (sample.select("text", "label", "fold").mapInArrow(count, "sequence string, " + ", ".join(f"{g} long" for g in groups))
              .groupBy("sequence").agg(*[F.sum(g).alias(g) for g in groups]))
    found = stage(without_each_fold(counts).where(F.col(f"toxic{FOLDS}") >= MIN_TOXIC_DOCUMENTS), "sequences")
    chosen = []
    for k in range(FOLDS + 1):
        toxic, clean = ((F.col(f"{name}{k}") + 0.5) / (totals[f"{name}{k}"] + 1) for name in ("toxic", "clean"))
        best = (found.where((F.col(f"toxic{k}") >= MIN_TOXIC_DOCUMENTS) & (toxic > 5 * clean))
                .orderBy((toxic * F.ln(toxic / clean)).desc(), "sequence").limit(most))
        chosen.append([r.sequence for r in best.select("sequence").collect()])
    return chosen


@dataclass
class Chain:
    sequences: list[str]
    models: list[Logistic]

    def features(self, texts: list[str]) -> np.ndarray:
        """1 where a text has a sequence."""
        import ahocorasick

        found = np.zeros((len(texts), len(self.sequences)))
        if self.sequences:
            automaton = ahocorasick.Automaton()
            for i, s in enumerate(self.sequences):
                automaton.add_word(s, i)
            automaton.make_automaton()
            for row, text in enumerate(texts):
                found[row, list({i for _, i in automaton.iter(text.lower())})] = 1
        return found

    def predict(self, texts: list[str]) -> np.ndarray:
        """One column of probabilities per category."""
        x = self.features(texts)
        for model in self.models:
            x = np.column_stack([x, model.predict(x)])
        return x[:, len(self.sequences):]


def fit_chain(x: np.ndarray, y: np.ndarray, fold: np.ndarray, columns: list[list[int]]) -> list[Logistic]:
    """One model per column of ``y``, each after the first also over the
    out-of-fold probabilities of those before. ``columns`` are the features
    chosen without each fold, and last those of the models."""
    models, before = [], np.zeros((len(x), 0))
    for target in y.T:
        models.append(fit_logistic(np.column_stack([x[:, columns[-1]], before]), target))
        unseen = np.zeros(len(x))
        for k, chosen in enumerate(columns[:-1]):
            held, inputs = fold == k, np.column_stack([x[:, chosen], before])
            unseen[held] = fit_logistic(inputs[~held], target[~held]).predict(inputs[held])
        before = np.column_stack([before, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_SAMPLE,
          id_column: str = "doc_id", text_column: str = "text") -> Chain:
    """The chain, from at most ``most`` labelled documents. Equal texts are in one fold."""
    sample = labelled_sample(docs, labels, "toxic", most, id_column, text_column)
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    chosen = telling_sequences(sample)
    every = sorted({s for sequences in chosen for s in sequences})
    place = {s: i for i, s in enumerate(every)}
    finder = Chain(every, [])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            present = [np.flatnonzero(row).tolist() for row in finder.features(texts)]
            kinds = [[float(bool(label) and any(w in t.lower() for w in words)) for words in SEEDS.values()] + [label]
                     for t, label in zip(texts, batch.column(2).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(3), pa.array(present, pa.list_(pa.int32())),
                                   pa.array(kinds, pa.list_(pa.float64()))], ["key", "fold", "present", "kinds"])

    rows = (sample.select(F.xxhash64("id", "text").alias("key"), "text", "label", "fold")
            .mapInArrow(reduce, "key long, fold int, present array<int>, kinds array<double>").collect())
    rows.sort()
    x = np.zeros((len(rows), len(every)))
    for i, r in enumerate(rows):
        x[i, r.present] = 1
    y = np.array([r.kinds for r in rows]).reshape(-1, len(CATEGORIES))
    return Chain(chosen[-1], fit_chain(x, y, np.array([r.fold for r in rows]), [[place[s] for s in c] for c in chosen]))


def score(docs: DataFrame, chain: Chain, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, a probability per category, and
    ``is_toxic`` where toxicity of any kind reaches ``threshold``.

    A null text counts as empty; null ids and repeated rows stay as they are;
    other columns are ignored; an empty table gives no rows.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                found = chain.predict(part.column(1).to_pylist())
                yield pa.record_batch([part.column(0), *[pa.array(c) for c in found.T]], ["id", *CATEGORIES])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = rows.mapInArrow(predict, f"id {kind}, " + ", ".join(f"{c} double" for c in CATEGORIES))
    return found.select(F.col("id").alias(id_column), *CATEGORIES, (F.col("toxic") >= threshold).alias("is_toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
