"""Licence notices in documents: a trained classifier names the family, and a
comparison with the family's own notice confirms it.

Notices are often wrapped, so each line that mentions licensing is read with
its neighbours up to the next blank line. The passage there that is most like
a notice, or else the line, is classified by a sparse logistic regression
over its one- to three-word sequences. Its class
``unknown`` is trained on ordinary text with licensing words in it, and
calibrated: a family must be more probable than it is for nearly all held-out
text of that kind. A family then counts only if the passage holds most words
of one of its notices, with all their numbers and names. Several licences
begin with the same grant; there the clauses that follow decide.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcount.llm.quality_rules import let

# What notices of each family commonly say.
GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
              "either version {} of the License")
NOTICES = {
    "MIT": ["Released under the MIT License.", "MIT License", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "GNU General Public License version 2",
                GNU_HEADER.format("General Public License", 2), "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License version 3",
                GNU_HEADER.format("General Public License", 3), "SPDX-License-Identifier: GPL-3.0"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3.", "GNU Lesser General Public License version 3",
                 GNU_HEADER.format("Lesser General Public License", 3), "SPDX-License-Identifier: LGPL-3.0"],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1.", "GNU Lesser General Public License version 2.1",
                 GNU_HEADER.format("Lesser General Public License", 2.1), "SPDX-License-Identifier: LGPL-2.1"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.", "GNU Affero General Public License version 3",
                 GNU_HEADER.format("Affero General Public License", 3), "SPDX-License-Identifier: AGPL-3.0"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "ISC": ["Released under the ISC License.", "ISC License", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "NCSA": ["Released under the University of Illinois/NCSA Open Source License.", "SPDX-License-Identifier: NCSA"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0",
                "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Available under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License.",
                  "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Available under CC BY-SA 4.0.",
                     "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "all-rights-reserved": ["All rights reserved."],
}
UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *NOTICES)
MENTION = r"(?i)licen[cs]e|rights\W+reserved|permission\W+(is|to)\W|are\W+permitted|\bcc\W+by\b|\b[al]?gpl\b"
# Grants that several licences begin with, and the clauses that tell which it is, the first one found deciding.
GRANTS = {
    "permission is hereby granted free of charge": {"to deal with the software": "NCSA", "to deal in the software": "MIT"},
    "redistribution and use in source and binary forms": {
        "all advertising materials": UNKNOWN, "neither the name": "BSD-3-Clause", "in binary form must reproduce": "BSD-2-Clause"},
    "distribute this software for any purpose": {"provided that the above copyright notice": "ISC"},
}
# The clauses stand within so many lines after the grant, which may have begun some lines before.
CLAUSE_LINES = 60
LINES_BEFORE = 4
# Numbers and names in a notice that a passage must have too, and words that make another licence of it.
NAMES = "^([0-9].*|mit|apache|l?gpl|gnu|bsd|mpl|mozilla|cc|creative)$"
QUALIFIERS = ("lesser", "affero", "nc", "noncommercial", "sa", "sharealike", "nd", "noderivatives", "noderivs")
# Ordinary text for the class unknown comes from so many documents at most.
SAMPLE_DOCUMENTS = 400
# Each of them gives so many lines, and a line as many words as a short notice has.
SAMPLE_LINES = 10
SAMPLE_WORDS = 12
FEATURES = 1 << 13
SIMILARITY = 0.8


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))


def notice_words(notice: str) -> list[str]:
    return re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", notice.lower())


LONGEST = max(len(notice_words(n)) for notices in NOTICES.values() for n in notices) * 3 // 2


def paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id``, ``paragraph_no`` from 0, ``own``, ``before``, ``after``, ``clauses``): the
    words of each line that mentions licensing, and of its neighbours up to a
    line without words, as many as a notice can reach; and the text in which
    the clauses of a grant stand."""
    none = F.array().cast("array<string>")

    def mentioning(lines: Column) -> Column:
        # A mention may begin on one line and end on the next.
        def mentions(line: Column, i: Column) -> Column:
            following = F.coalesce(F.get(lines, i + 1), F.lit(""))
            return line.rlike(MENTION) | (F.concat(line, F.lit("\n"), following).rlike(MENTION) & ~following.rlike(MENTION))

        def around(i: Column) -> Column:
            first = F.greatest(i - LONGEST, F.lit(0))
            joined = lambda part, add: F.aggregate(part, none, lambda a, line: let(words(line), lambda w: F.when(F.size(w) == 0, none).otherwise(add(a, w))))
            before = joined(F.slice(lines, first + 1, i - first), lambda a, w: F.concat(a, w))
            after = joined(F.reverse(F.slice(lines, i + 2, F.lit(LONGEST))), lambda a, w: F.concat(w, a))
            return F.struct(i.alias("paragraph_no"), words(F.get(lines, i)).alias("own"),
                            F.reverse(F.slice(F.reverse(before), 1, LONGEST)).alias("before"), F.slice(after, 1, LONGEST).alias("after"),
                            F.array_join(words(F.array_join(F.slice(lines, F.greatest(i - LINES_BEFORE, F.lit(0)) + 1, CLAUSE_LINES), " ")), " ").alias("clauses"))

        numbers = F.transform(lines, lambda line, i: F.when(mentions(line, i), i))
        return F.transform(F.filter(numbers, lambda i: i.isNotNull()), around)

    return (docs.where(F.col(text_column).rlike(MENTION))
            .select(F.col(id_column).alias("id"), F.inline(let(F.split(text_column, "\n"), mentioning))))


def nearest_passage(own: Column, before: Column, after: Column) -> Column:
    """The words that are most like a notice: the line itself, or words from a
    notice's first one on that the line has a part in. The shortest of equals."""
    notices = F.array(*[F.array(*map(F.lit, notice_words(n))) for notices in NOTICES.values() for n in notices])
    firsts = sorted({notice_words(n)[0] for notices in NOTICES.values() for n in notices})

    def passages(context: Column) -> Column:
        start, stop = F.size(before), F.size(before) + F.size(own)
        begins = F.filter(F.transform(context, lambda w, i: F.when((i < stop) & w.isin(firsts), i)), lambda i: i.isNotNull())

        def rated(notice: Column, passage: Column) -> Column:
            return F.struct(share(notice, passage).alias("share"), (-F.size(passage)).alias("size"), passage.alias("words"))

        def of(notice: Column) -> Column:
            here = F.filter(begins, lambda i: F.get(context, i) == F.get(notice, F.lit(0)))
            sizes = F.array(F.size(notice), F.floor(F.size(notice) * 1.5).cast("int"))
            cuts = F.flatten(F.transform(here, lambda i: F.transform(F.filter(sizes, lambda n: i + n > start), lambda n: F.slice(context, i + 1, n))))
            return F.transform(F.concat(F.array(own), cuts), lambda p: rated(notice, p))

        return F.array_max(F.flatten(F.transform(notices, of)))

    best = let(F.concat(before, own, after), passages)
    return let(best, lambda b: F.when(b["share"] >= SIMILARITY, b["words"]).otherwise(own))


def training_rows(docs: DataFrame, most: int = SAMPLE_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``words``, ``label``, ``held_out``): every notice whole and with each
    word left out, and lines of at most ``most`` documents, half of them begun
    with licensing words."""
    spark = docs.sparkSession
    notices = spark.createDataFrame([(text, float(CLASSES.index(family))) for family, texts in NOTICES.items() for text in texts],
                                    "text string, label double").select(words(F.col("text")).alias("words"), "label")
    known = notices.select("label", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("out")).select(
        F.filter("words", lambda w, i: i != F.col("out") - 1).alias("words"), "label", F.lit(False).alias("held_out"))
    # A notice that lacks a word can be another family's.
    owned = notices.select("words", F.col("label").alias("own"))
    known = known.join(owned, "words", "left").where("own is null or own = label").drop("own")
    picked = docs.select(F.col(id_column).alias("id")).where("id is not null").orderBy(F.xxhash64("id")).limit(most)
    lines = (docs.select(F.col(id_column).alias("id"), text_column).join(F.broadcast(picked), "id")
             .select(F.explode(F.slice(F.split(text_column, "\n"), 1, SAMPLE_LINES)).alias("line"))
             .where(~F.col("line").rlike(MENTION)).select(F.slice(words(F.col("line")), 1, SAMPLE_WORDS).alias("words"), F.xxhash64("line").alias("h")))
    openings = F.array(*[F.array(*map(F.lit, t.split())) for t in ("licensed under", "released under the", "this license", "license version", "is licensed")])
    begun = F.when(F.col("h") % 2 == 0, F.concat(F.get(openings, F.pmod("h", F.lit(5)).cast("int")), "words")).otherwise(F.col("words"))
    unknown = lines.select(begun.alias("words"), F.lit(0.0).alias("label"), (F.pmod("h", F.lit(3)) == 0).alias("held_out"))
    bare = spark.range(1).select(F.explode(openings).alias("words"), F.lit(0.0).alias("label"), F.lit(False).alias("held_out"))
    return known.unionByName(unknown).unionByName(bare)


def best_family(probability: Column) -> Column:
    """The most probable family and its probability, ``unknown`` apart."""
    each = F.transform(F.slice(probability, 2, len(CLASSES)), lambda p, i: F.struct(p.alias("p"), (i + 1).alias("class")))
    return F.array_max(each)


def train(docs: DataFrame, most: int = SAMPLE_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text") -> tuple[PipelineModel, float]:
    """The classifier, and the probability from which a family counts: what
    99 % of held-out unknown text stays under, one half at least."""
    rows = training_rows(docs, most, id_column, text_column).coalesce(1).cache()
    stages = [NGram(n=2, inputCol="words", outputCol="pairs"), NGram(n=3, inputCol="words", outputCol="triples"),
              SQLTransformer(statement="SELECT *, concat(words, pairs, triples) AS sequences FROM __THIS__"),
              HashingTF(numFeatures=FEATURES, binary=True, inputCol="sequences", outputCol="features"),
              LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40)]
    try:
        model = Pipeline(stages=stages).fit(rows.where("not held_out"))
        scores = model.transform(rows.where("held_out")).select(best_family(vector_to_array("probability"))["p"].alias("p"))
        return model, max(0.5, scores.agg(F.percentile("p", F.lit(0.99))).first()[0] or 0.5)
    finally:
        rows.unpersist()


def share(notice: Column, found: Column) -> Column:
    """The share of a notice's words that a passage has; 0 without all its
    numbers and names, or with other qualifiers. A title of two words has to
    stand by itself, as longer text may hold both by chance."""
    own = F.array_distinct(notice)
    names = F.filter(own, lambda w: w.rlike(NAMES))
    qualifiers = F.array(*map(F.lit, QUALIFIERS))
    other = F.filter(qualifiers, lambda q: F.array_contains(own, q) != F.array_contains(found, q))
    return F.when((F.size(F.array_except(names, found)) == 0) & (F.size(other) == 0) & ((F.size(own) > 2) | (F.size(found) <= 2)),
                  F.size(F.array_intersect(own, found)) / F.size(own)).otherwise(0.0)


def by_clauses(family: Column, passage: Column, clauses: Column) -> Column:
    """The family, or for a grant that several share, the one whose clauses follow; ``unknown`` if none do."""
    text = F.array_join(passage, " ")
    for grant, decisive in GRANTS.items():
        decided = F.coalesce(*[F.when(clauses.contains(clause), name) for clause, name in decisive.items()], F.lit(UNKNOWN))
        family = F.when(text.contains(grant), decided).otherwise(family)
    return family


def similarity(found: Column, family: Column) -> Column:
    """The largest share among the family's notices."""
    result = F.lit(0.0)
    for name, notices in NOTICES.items():
        shares = [share(F.array(*map(F.lit, notice_words(n))), found) for n in notices]
        result = F.when(family == name, F.greatest(*shares, F.lit(0.0))).otherwise(result)
    return result


def scan(docs: DataFrame, model: PipelineModel, threshold: float, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per line that mentions licensing: id, ``paragraph_no``,
    ``family`` (or ``unknown``), ``probability`` of the most probable family
    and ``similarity`` to its nearest notice.

    Documents without such a line, null and empty texts give no row; null
    ids and repeated rows stay as they are; other columns are ignored.
    """
    rows = paragraphs(docs, id_column, text_column).select(
        "id", "paragraph_no", "clauses", nearest_passage(F.col("own"), F.col("before"), F.col("after")).alias("words"))
    best = best_family(vector_to_array("probability"))
    names = F.array(*map(F.lit, CLASSES))
    found = (model.transform(rows).select("id", "paragraph_no", "clauses", "words", best.alias("best"))
             .select("id", "paragraph_no", "clauses", "words", F.col("best.p").alias("probability"), F.get(names, F.col("best.class")).alias("named"))
             .withColumn("similarity", similarity(F.col("words"), F.col("named"))))
    sure = (F.col("probability") >= threshold) & (F.col("similarity") >= SIMILARITY)
    return found.select(F.col("id").alias(id_column), "paragraph_no", F.when(sure, by_clauses(F.col("named"), F.col("words"), F.col("clauses"))).otherwise(UNKNOWN).alias("family"),
                        "probability", "similarity")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan(docs, *train(docs))
