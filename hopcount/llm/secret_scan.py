"""Secrets in every version of every document, each content scanned once.

Contents are known by their SHA-256. A ledger on shared storage notes which
rules, in which version, have read which content and what they found. A run
reads only the contents that some current rule has not seen, and finds its
results by joining all documents to the ledger. A new rule, or a new version
of one, thus reads old contents again, but alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.llm.quality_rules import let
from hopcount.llm.staging import stage, staging_path


class Rule(NamedTuple):
    """Matches of ``pattern``, leftmost first and without overlaps, whose ``group`` has ``least`` characters."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0


# Rules that read whole runs of characters state the least length in the pattern, which finds the same matches.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("host_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<start:int,kind:int,end:int>>"
FOUND = "array<struct<start:int,rule:string,end:int>>"
LEDGER = f"blob string, rules array<string>, spans {FOUND}"
# A content that more than one in so many rows hold is joined in parts.
COMMON = 1_000
PARTS = 64


def spans(text: Column, rule: Rule) -> Column:
    """Start and end, in characters, of a rule's matches. The text between the
    matches gives their positions."""

    def placed(pieces: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.least else matches
        found = F.arrays_zip(F.slice(pieces, 1, F.size(pieces) - 1).alias("before"), matches.alias("match"), counted.alias("counted"))
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

        def add(done: Column, m: Column) -> Column:
            start = done["at"] + F.length(m["before"])
            end = start + F.length(m["match"])
            kept = F.when(F.length(m["counted"]) >= rule.least, F.array(F.struct(start.alias("start"), end.alias("end"))))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.coalesce(kept, F.array().cast("array<struct<start:int,end:int>>"))).alias("spans"))

        return F.aggregate(found, none, add, lambda done: done["spans"])

    return F.when(text.rlike(rule.pattern), let(F.split(text, rule.pattern, -1), placed))


def _known_as(rule: Rule) -> str:
    return f"{rule.name}/{rule.version}"


def blobs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id``, ``blob``) of every row: the SHA-256 of its text, null counting as empty."""
    return docs.select(F.col(id_column).alias("id"), F.sha2(F.coalesce(text_column, F.lit("")), 256).alias("blob"))


def unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(``blob``, ``id``, ``rules``): contents that some rule has not read, the
    rules missing, and a row that holds the content."""
    wanted = F.array(*[F.lit(_known_as(r)) for r in rules])
    seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    held = versions.groupBy("blob").agg(F.min("id").alias("id"))
    missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    return held.join(seen, "blob", "left").select("blob", "id", missing.alias("rules")).where(F.size("rules") > 0)


def read_contents(docs: DataFrame, todo: DataFrame, rules: tuple[Rule, ...] = RULES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ledger rows of the contents in ``todo``."""
    texts = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    held = texts.withColumn("_blob", F.sha2("text", 256)).join(todo, (F.col("_blob") == F.col("blob")) & F.col("_id").eqNullSafe(F.col("id")))

    def found(rule: Rule) -> Column:
        here = F.when(F.array_contains("rules", _known_as(rule)), spans(F.col("text"), rule))
        named = F.transform(here, lambda s: F.struct(s["start"].alias("start"), F.lit(rule.name).alias("rule"), s["end"].alias("end")))
        return F.coalesce(named, F.array().cast(FOUND))

    return held.select("blob", "rules", F.concat(*[found(r) for r in rules]).alias("spans"))


def joined_back(versions: DataFrame, findings: DataFrame) -> DataFrame:
    """``versions`` with the ``spans`` found in their contents, null without any.

    A content that a large share of the rows hold would make one large task.
    Of such contents there can be only ``COMMON``; their findings are repeated,
    and their rows spread, over ``PARTS`` keys."""
    total = versions.count()
    common = (versions.groupBy("blob").count().where(F.col("count") > max(total // COMMON, 1_000))
              .select(F.col("blob").alias("_common"))).join(findings.select("blob"), F.col("_common") == F.col("blob"), "left_semi")
    common = F.broadcast(stage(common, "common-contents"))
    is_common = F.col("_common").isNotNull()
    parts = F.when(is_common, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = findings.join(common, F.col("blob") == F.col("_common"), "left").select("blob", "spans", F.explode(parts).alias("part"))
    part = F.when(is_common, F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")).otherwise(0)
    return (versions.join(common, F.col("blob") == F.col("_common"), "left").select("id", "blob", part.alias("part"))
            .join(repeated, ["blob", "part"], "left").select("id", "blob", "spans"))


def secrets(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``blob`` and ``spans``, an array of
    (``start``, ``kind``, ``end``) in order, ``kind`` being the position in ``rules``.

    ``ledger_path`` names the ledger, which is made on first use and added to.
    A null text counts as empty. Null ids and repeated rows stay as they are;
    other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    versions = stage(blobs(docs, id_column, text_column), "contents")
    empty = spark.range(0).select(F.lit("").alias("blob"), F.array().cast("array<string>").alias("rules"), F.array().cast(FOUND).alias("spans"))
    empty.write.mode("append").parquet(ledger_path)
    todo = stage(unseen(versions, spark.read.schema(LEDGER).parquet(ledger_path), rules), "unseen-contents")
    read_contents(docs, todo, rules, id_column, text_column).write.mode("append").parquet(ledger_path)

    current = F.array(*[F.lit(r.name) for r in rules])
    named = F.create_map(*[F.lit(x) for r in rules for x in (r.name, _known_as(r))])
    # What other versions of a rule found does not count, nor does an entry written twice.
    entries = (spark.read.schema(LEDGER).parquet(ledger_path).where(F.size("spans") > 0)
               .select("blob", F.filter("spans", lambda s: F.array_contains("rules", F.try_element_at(named, s["rule"]))).alias("spans"))
               .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("spans"))).alias("spans")).where(F.size("spans") > 0))
    numbered = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (F.array_position(current, s["rule"]) - 1).cast("int").alias("kind"),
                                                       s["end"].alias("end")))
    findings = stage(entries.select("blob", F.array_sort(numbered).alias("spans")), "findings")
    return joined_back(versions, findings).select(F.col("id").alias(id_column), "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: how many of each of the first three kinds,
    their digest, and all spans as text (``kind:start:end``)."""
    found = secrets(spark.read.parquet(f"{folder}/documents.parquet"), staging_path(spark, "secret-ledger"))
    names = F.array(*[F.lit(r.name) for r in RULES])
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{RULES[k].name}") for k in range(3)],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed("spans").alias("spans"))
