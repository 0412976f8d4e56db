"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger holds the measurements
and one failure bit per rule; a policy is a versioned set of rules whose bits
reject. Trying another policy, or asking what a rule costs, reads the ledger's
bits and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8

# Rule name -> failing condition over the measurements. The position is the bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
BASE = ("few_words", "repeated_words")
POLICIES = {
    1: BASE,
    2: (*BASE, "many_symbols", "duplicate_lines"),
    # Many good documents repeat headings or refrains, so repeated lines no longer reject.
    3: (*BASE, "many_symbols", "short_words", "long_words"),
}
CURRENT_POLICY = 3


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where body uses it within a lambda."""
    return F.transform(F.array(value), body)[0]


def repeated_positions(hashes: Column) -> Column:
    """Number of words in windows whose hash comes twice or more. ``hashes``: one per word that starts a window."""

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next repeated one, its whole width at most.
        return F.aggregate(starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
                           lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(WINDOW), x - a["last"])).alias("n")),
                           lambda a: a["n"])

    def starts(pairs: Column) -> Column:
        same = lambda p, k: F.coalesce(F.get(pairs, k)["h"] == p["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(pairs, lambda p, k: same(p, k - 1) | same(p, k + 1)), lambda p: p["i"]))

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(covered(let(pairs, starts)))


def measure(text: Column) -> Column:
    """The measurements of a text that is not null, as a struct of longs."""
    long = lambda c, name: c.cast("long").alias(name)

    def of_words(words: Column) -> Column:
        windows = F.when(F.size(words) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                                                              lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
        return F.struct(long(F.size(words), "n_words"), long(F.length(F.array_join(words, "")), "word_chars"),
                        long(F.coalesce(let(windows, lambda h: F.when(h.isNotNull(), repeated_positions(h))), F.lit(0)), "n_repeat_words"))

    words = let(F.array_remove(F.split(text, WHITE), ""), of_words)
    lines = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                lambda x: F.struct(long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    return F.struct(words.alias("words"), lines.alias("lines"), long(F.length(F.regexp_replace(text, SYMBOLS, "")), "n_symbols"))


def judged(docs: DataFrame, carried: Column, text_column: str) -> DataFrame:
    """``carried``, the measurements and ``failures`` of every row."""
    measured = docs.select(carried.alias("carried"), measure(F.coalesce(text_column, F.lit(""))).alias("m"))
    rows = measured.select("carried", "m.words.*", "m.lines.*", "m.n_symbols")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    return rows.withColumn("failures", sum(bits[1:], bits[0]))


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, the measurements and ``failures``, whose bit k says that rule k failed.

    A null text has no words and fails like an empty one. Null ids and
    repeated rows stay as they are; other columns are ignored; an empty table
    gives no rows. ``n_repeat_words`` counts the words in windows of eight
    that occur twice or more in the text.
    """
    return judged(docs, F.col(id_column), text_column).withColumnRenamed("carried", id_column)


def passing(docs: DataFrame, policy: int | None = None, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that a policy does not reject."""
    rows = judged(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]), text_column)
    return rows.where(~rejected(policy or CURRENT_POLICY)).select("carried.*")


def rejected(policy: int = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails a rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablation(rows: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that no other rule of the policy rejects."""
    enforced = mask(POLICIES[policy])
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(enforced)).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]])
    return (patterns.select(F.inline(rules), "failed", "count").groupBy("rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this")))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents with the base verdict and that of the current policy."""
    rows = ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.col("failures").bitwiseAND(F.lit(mask(BASE))) != 0
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), (~base & ~rejected()).alias("kept"), "failures")
