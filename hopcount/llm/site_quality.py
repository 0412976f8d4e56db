"""Document quality from a classifier and what its site is like.

A linear classifier over the make-up of a text gives each document's own
evidence. Sites are judged by hierarchical empirical Bayes: the mean evidence
of a path is shrunk toward its host's, and the host's toward the mean of all
documents, the more so the fewer documents there are. How strongly is
estimated from the spread between sites. A document's verdict adds the
evidence of the others on its path to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.llm.linear import Logistic, fit_logistic, labelled_sample
from hopcount.llm.staging import stage

# The classifier is fitted on so many labelled documents at most.
MAX_SAMPLE = 20_000
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&<>", b"|", b"!?", b"0123456789", b".,;:", b" \t\n\r\x0b\x0c")
FEATURES = len(BYTE_CLASSES) + 3


def features(text: str) -> list[float]:
    """Shares of kinds of bytes, of words equal to the one before, mean word length, and log of the number of words."""
    data = text.encode()
    words = data.split()
    counts, size = np.bincount(np.frombuffer(data, "uint8"), minlength=256), max(len(data), 1)
    shares = [float(counts[list(kind)].sum()) / size for kind in BYTE_CLASSES]
    n = max(len(words), 1)
    return [*shares, sum(map(eq, words, words[1:])) / n, min(len(data) / n, 50.0), float(np.log1p(len(words)))]


def with_features(rows: DataFrame, model: Logistic | None = None) -> DataFrame:
    """Replaces the column ``text`` by its ``features``, or by their ``evidence`` under a model."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            found = np.array([features(t.as_py()) for t in batch.column(at)]).reshape(-1, FEATURES)
            made = pa.array(found.tolist(), pa.list_(pa.float64())) if model is None else pa.array(model.predict(found))
            rest = [i for i in range(batch.num_columns) if i != at]
            yield pa.record_batch([*[batch.column(i) for i in rest], made],
                                  [*[batch.schema.field(i).name for i in rest], "features" if model is None else "evidence"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(compute, ", ".join([*kept, "features array<double>" if model is None else "evidence double"]))


def fit_evidence(docs: DataFrame, labels: DataFrame, target: str = "quality", most: int = MAX_SAMPLE,
                 id_column: str = "doc_id", text_column: str = "text") -> Logistic:
    """The document classifier, from at most ``most`` labelled documents."""
    rows = with_features(labelled_sample(docs, labels, target, most, id_column, text_column)).select("features", "label").collect()
    return fit_logistic(np.array([r.features for r in rows]).reshape(-1, FEATURES), np.array([r.label for r in rows]))


def log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.ln(p / (1 - p))


def prior_strength(groups: DataFrame, mean: Column, parent: Column) -> Column:
    """How many documents the parent's mean counts for: the variance within
    groups over that between them, by the method of moments."""
    within = parent * (1 - parent)
    between = F.sum(F.col("n") * (mean - parent) ** 2 - within) / F.sum(F.col("n"))
    return F.greatest(F.lit(1.0), F.least(F.lit(1e4), F.avg(within) / F.greatest(between, F.lit(1e-6))))


def site_quality(docs: DataFrame, model: Logistic, host_column: str = "source", path_column: str = "lang",
                 id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: id, the document's own ``evidence``,
    ``host_quality``, ``path_quality``, ``quality`` and ``kept`` (quality of
    ``threshold`` or more).

    A null text counts as empty; a null host or path is a site of its own.
    Null ids and repeated rows stay as they are; other columns are ignored; an
    empty table gives no rows. Sites are summed before they are shuffled.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"),
                       F.coalesce(text_column, F.lit("")).alias("text"))
    scored = stage(with_features(rows, model), "evidence")
    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    overall = F.lit(hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5)
    mean = F.col("total") / F.col("n")
    strength = F.lit(hosts.agg(prior_strength(hosts, mean, overall)).first()[0] or 1.0)
    hosts = hosts.select("host", ((F.col("total") + strength * overall) / (F.col("n") + strength)).alias("host_quality"))
    paths = paths.join(hosts, "host")
    strength = F.lit(paths.agg(prior_strength(paths, mean, F.col("host_quality"))).first()[0] or 1.0)
    others = (F.col("total") - F.col("evidence") + strength * F.col("host_quality")) / (F.col("n") - 1 + strength)
    judged = scored.join(paths, ["host", "path"]).withColumn("path_quality", others)
    score = log_odds(F.col("evidence")) + log_odds(F.col("path_quality")) - log_odds(overall)
    return (judged.withColumn("quality", 1 / (1 + F.exp(-score)))
            .select(F.col("id").alias(id_column), "evidence", "host_quality", "path_quality", "quality",
                    (F.col("quality") >= threshold).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, with their source as host and their language section as path."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return site_quality(docs, fit_evidence(docs, spark.read.parquet(f"{folder}/labels.parquet")))
