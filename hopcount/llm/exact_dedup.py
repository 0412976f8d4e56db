"""Exact deduplication as a stream whose state never expires.

Every text, with A-Z in lower case, is known by its SHA-256. A first stream
notes id, digest and locator (file and row) of each arriving row in a ledger. A
second one keeps one state row per digest on disk: how often it came, the id to
keep (the largest) and the locator of its content. Where a digest came more than
once, the texts at its locators are read and their full bytes compared before
they count as copies.
A later run with the same ``state_dir`` reads only what is new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.llm.staging import stage
from hopcount.streaming.sinks import epoch_writer, job_dir, read_latest, stream_table

# State lives on disk. Without preallocated logs, since each of many partitions
# has a store of its own, which would take megabytes before its first row.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


# Locators of texts to compare are marked in a bitmap of fixed size (8 MB), cut into rows of 4 KB.
LOCATOR_BITS, ROW_BITS = 1 << 26, 1 << 15


def with_digest(rows: DataFrame, digest_chars: int = 64, keep_bytes: bool = False) -> DataFrame:
    """Adds ``digest``, and on request the normalised ``bytes``, to rows of (id, locator, text), without the text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode().lower() for t in batch.column(2)]  # bytes.lower changes A-Z only
            columns = {"id": batch.column(0), "locator": batch.column(1),
                       "digest": pa.array([hashlib.sha256(t).hexdigest()[:digest_chars] for t in texts], pa.string())}
            if keep_bytes:
                columns["bytes"] = pa.array(texts, pa.binary())
            yield pa.record_batch(list(columns.values()), list(columns))

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"id {kind}, locator string, digest string" + ", bytes binary" * keep_bytes)


def _finish(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def exact_duplicates(arriving: DataFrame, docs: DataFrame, state_dir: str | None = None, digest_chars: int = 64,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id`` (the largest id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256``.

    ``arriving`` streams the files of the table that ``docs`` reads. A null
    text counts as empty. Null ids lose against others; in a group of null ids
    alone, and where an id is repeated with an equal text, each row of the id
    to keep is kept. Other columns are ignored; an empty table gives no rows.
    ``digest_chars`` shortens the digest, which only makes more hits to check.
    """
    spark = docs.sparkSession
    base = job_dir(spark, "exact_duplicates", state_dir)
    ledger_path, sink = f"{base}/ledger", f"{base}/digests"
    kind = docs.schema[id_column].dataType.simpleString()
    locator = F.concat_ws("#", "_metadata.file_path", F.col("_metadata.row_index").cast("string"))
    columns = [F.col(id_column).alias("id"), locator.alias("locator"), F.col(text_column).alias("text")]

    entries = with_digest(arriving.select(*columns), digest_chars)
    _finish(entries.writeStream.format("parquet").option("path", ledger_path), f"{base}/ledger-checkpoint")
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        held = (spark.readStream.schema(entries.schema).parquet(ledger_path).groupBy("digest")
                .agg(F.max(F.struct("id", "locator")).alias("retained"), F.count(F.lit(1)).alias("group_size")))
        _finish(held.writeStream.outputMode("update").foreachBatch(epoch_writer(sink)), f"{base}/state-checkpoint")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)

    ledger = spark.read.schema(entries.schema).parquet(ledger_path)
    digests = read_latest(spark, sink, ["digest"], ["digest", "retained", "group_size"],
                          f"digest string, retained struct<id:{kind},locator:string>, group_size long")
    found = (ledger.join(digests, "digest")
             .select("id", "locator", "digest", F.col("retained.id").alias("keep_id"), "group_size"))
    hits = with_digest(_located(docs.select(*columns), found.where("group_size > 1")), digest_chars, keep_bytes=True)
    false_hits = _texts_sharing_a_digest(hits)
    found = found.drop("locator")
    if not false_hits.isEmpty():
        apart = hits.join(false_hits, ["digest", "bytes"]).select("id", "digest", "keep_id", "group_size")
        found = found.join(false_hits.select("digest").distinct(), "digest", "left_anti").select(apart.columns).unionByName(apart)
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def _located(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` at the locators of ``wanted``, and few others, found while reading
    and without moving any text. The more locators are wanted, the more others pass."""
    slot = F.pmod(F.xxhash64("locator"), F.lit(LOCATOR_BITS))
    part, bit = F.floor(slot / ROW_BITS).cast("int"), slot % ROW_BITS
    marks = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumns({"part": part, "bit": bit}).join(F.broadcast(marks), "part")
            .where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*rows.columns))


def _texts_sharing_a_digest(hits: DataFrame) -> DataFrame:
    """Different texts with one digest, each with its own id to keep and count.

    Equal bytes are merged before the shuffle, so a large group of copies is no
    large task."""
    classes = hits.groupBy("digest", "bytes").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    several = F.struct("bytes", "keep_id", "group_size")
    apart = (classes.groupBy("digest").agg(F.collect_list(several).alias("texts")).where(F.size("texts") > 1)
             .select("digest", F.inline("texts")))
    return stage(apart, "shared-digests")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, streamed from their files."""
    return exact_duplicates(stream_table(spark, folder, "documents"), spark.read.parquet(f"{folder}/documents.parquet"))
