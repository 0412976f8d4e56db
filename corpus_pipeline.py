"""Turns a table of documents into training sequences, stage by stage.

Each stage reads what the one before it wrote: documents that fail quality
rules go, then those that the quality model rejects, then all but one of each
group of exact copies and of near copies. The rest is packed into sequences.

All stages take any table with the columns of documents, in Parquet files.
Nulls in any column, repeated rows and repeated ids are allowed, as rows are
told apart by their place in the files; a null text counts as empty, and an
empty table stays empty. All but the last keep the columns and whole rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.llm.exact_dedup import exact_duplicates
from hopcount.llm.packing import bucketed, pack
from hopcount.llm.quality_rules import passing
from hopcount.llm.simhash import near_duplicates
from hopcount.llm.site_quality import fit_evidence, site_quality
from hopcount.llm.staging import stage, staging_path, temporary_tables

KEY = "_row"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that no two rows share and that sorts by id."""
    return docs.withColumn(KEY, F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Keyed ``docs`` without the keys in ``dropped``, and without the key. The
    dropped keys are written first, so that Spark knows their size and moves
    the texts only if it is large."""
    return docs.join(stage(dropped.select(KEY), "dropped"), KEY, "left_anti").drop(KEY)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the current policy does not reject. Those without words go."""
    return passing(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model keeps. It is fitted on the labelled
    ones of all documents, also of those dropped since."""
    model = fit_evidence(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    rows = keyed(docs)
    return without(rows, site_quality(rows, model, id_column=KEY).where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts, that with the largest id."""
    path = staging_path(spark, "texts")
    rows = keyed(docs)
    rows.select(KEY, "text").write.parquet(path)
    texts = spark.read.parquet(path)
    found = exact_duplicates(spark.readStream.schema(texts.schema).parquet(path), texts, id_column=KEY)
    return without(rows, found.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    rows = keyed(docs)
    return without(rows, near_duplicates(rows, id_column=KEY).where(F.col(KEY) != F.col("component_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of power-of-two lengths."""
    return bucketed(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``. Only the result stays on
    disk; what a stage wrote goes when the next one has been written."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, apply in STAGES:
        path = staging_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark) as made:
            apply(spark, docs, folder).write.parquet(path)
            made += [before] if before else []
        docs, before = spark.read.parquet(path), path
    return docs
