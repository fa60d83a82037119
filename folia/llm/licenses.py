"""Licence notices in documents by a trained paragraph classifier.

A sparse logistic regression over words and word pairs names the licence family of a
paragraph. It learns from notices with words left out and other words around them, and from
paragraphs without a notice. A family is confirmed where the model is sure enough, the
paragraph holds the words that set the family apart, and it holds most of one of the
family's notices; all other notices are ``unknown``. Lines that hold a whole notice are
paragraphs of their own; other lines belong together up to the next blank one, so notices
may be wrapped and may stand inside prose. Only DataFrame operations and MLlib are used.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Families, their licence's name in a sentence and its SPDX identifier.
NAMES = [
    ("MIT", "MIT", "MIT"),
    ("Apache", "Apache", "Apache-2.0"),
    ("GPL", "GNU General Public", "GPL-3.0"),
    ("LGPL", "GNU Lesser General Public", "LGPL-2.1"),
    ("AGPL", "GNU Affero General Public", "AGPL-3.0"),
    ("BSD", "BSD", "BSD-3-Clause"),
    ("MPL", "Mozilla Public", "MPL-2.0"),
    ("EPL", "Eclipse Public", "EPL-2.0"),
    ("ISC", "ISC", "ISC"),
    ("zlib", "zlib", "Zlib"),
    ("Boost", "Boost Software", "BSL-1.0"),
    ("CDDL", "Common Development and Distribution", "CDDL-1.0"),
    ("EUPL", "European Union Public", "EUPL-1.2"),
    ("Artistic", "Artistic", "Artistic-2.0"),
    ("OFL", "SIL Open Font", "OFL-1.1"),
    ("CC", "Creative Commons Attribution", "CC-BY-4.0"),
]
# Words that set a family apart, as patterns over lower-case words with one space between them.
TELLING = {
    "MIT": "mit licen[sc]e|mit lizenz|identifier mit|under (the )?mit|hereby granted free of charge",
    "Apache": "apache",
    "GPL": "(gnu|the) general public|gpl",
    "LGPL": "(lesser|library) general public|lgpl",
    "AGPL": "affero|agpl",
    "BSD": "bsd|redistribution and use in source",
    "MPL": "mozilla|mpl",
    "EPL": "eclipse public|epl",
    "ISC": "isc",
    "zlib": "zlib",
    "Boost": "boost software|bsl",
    "CDDL": "common development and distribution|cddl",
    "EUPL": "european union public|eupl",
    "Artistic": "artistic licen[sc]e|artistic lizenz|identifier artistic",
    "OFL": "open font|ofl",
    "CC": "creative commons|cc by|cc0",
    "public domain": "public domain|unlicense",
    "proprietary": "rights reserved",
}
UNKNOWN, NONE = "unknown", "none"
# Other notices by which documents state their licence. Those of unknown family name one that is not listed.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "You may not use this file except in compliance with the License. See apache.org/licenses"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it under the terms of the GNU General Public License"),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC", "Licensed under CC BY-NC 4.0."),
    ("CC", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("public domain", "This is free and unencumbered software released into the public domain."),
    ("public domain", "SPDX-License-Identifier: Unlicense"),
    ("GPL", "Under GPL v3."),
    ("LGPL", "Under LGPL v2.1."),
    ("AGPL", "Under AGPL v3."),
    ("Apache", "Under Apache 2.0."),
    ("MPL", "Under MPL 2.0."),
    ("CC", "Under CC BY 4.0."),
    ("CC", "Under CC BY-SA 4.0."),
    ("proprietary", "Copyright. All rights reserved. No part of this may be copied without written permission."),
    (UNKNOWN, "Licensed under the License."),
    (UNKNOWN, "Released under the terms of its own Public License, version 1.0."),
    (UNKNOWN, "SPDX-License-Identifier: LicenseRef"),
    (UNKNOWN, "Lizenziert unter der eigenen Lizenz."),
]
SENTENCES = NOTICES + [(family, form) for family, name, spdx in NAMES for form in (
    f"Licensed under the {name} License.", f"Lizenziert unter der {name}-Lizenz.", f"SPDX-License-Identifier: {spdx}")]
TITLES = [(family, f"{name} License") for family, name, _ in NAMES]
# Sentences that use a notice's words without being one.
OTHER = [
    "Her driving license expired last week and she asked for permission to drive.",
    "The restaurant lost its liquor license after the inspection.",
    "The new version of the work was released to the public on Monday.",
    "He was licensed as a pilot under the old rules.",
    "A copy of the report is free for any person who asks.",
    "Terms and conditions of the general sale apply.",
    "Er kam mit dem Zug und fuhr mit dem Rad weiter.",
    "Mit der Zeit ging sie mit ihm.",
]
VARIANTS = 30
MARGIN = 0.02
CONFIRMS = 0.6
# Families share words: a single line of a wrapped notice may hold much of another one's.
STANDS_ALONE = 0.9


@dataclass(frozen=True)
class LicenseModel:
    """The fitted pipeline, its families in order, the least probability of a known one, and
    the words without which no paragraph can be a notice (None: any may be)."""

    pipeline: PipelineModel
    families: list[str]
    least: float
    evidence: list[str] | None = None


def _plain(text) -> Column:
    """Lower-case words with one space between them; line breaks stay."""
    low = F.replace(F.lower(text), F.lit("gplv"), F.lit("gpl v"))
    return F.regexp_replace(F.regexp_replace(low, "[.](?![\\p{L}\\p{N}])", " "), "[^\\p{L}\\p{N}.+\n]+", " ")


def _words(plain) -> Column:
    return F.filter(F.split(plain, "[ \n]+"), lambda w: w != "")


def _tells(plain, patterns) -> Column:
    """Whether the words hold one of the patterns, at word boundaries."""
    return F.concat(F.lit(" "), plain, F.lit(" ")).rlike(f"[ \n]({'|'.join(patterns).replace(' ', '[ \n]+')})[ \n]")


def _notices(notices: list[tuple[str, str]]) -> Column:
    return F.array(*(F.struct(F.lit(family).alias("family"), F.array_distinct(_words(_plain(F.lit(text)))).alias("words"))
                     for family, text in notices))


def _share(words, notice) -> Column:
    """The share of a notice's words that are among ``words``."""
    return F.size(F.array_intersect(words, notice["words"])) / F.size(notice["words"])


def _classify(rows: DataFrame, model: LicenseModel) -> DataFrame:
    scored = model.pipeline.transform(rows)
    shares = vector_to_array("probability")
    best = F.array_max(shares)
    names = F.array(*map(F.lit, model.families))
    return (scored.withColumn("share", best)
            .withColumn("top", F.element_at(names, F.array_position(shares, best).cast("int"))))


def _paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, plain)``: the words of each paragraph and the number of its first line."""
    def part(line, number):
        whole = _tells(line, TELLING.values()) & F.exists(
            _notices(SENTENCES), lambda notice: _share(_words(line), notice) >= STANDS_ALONE)
        marked = F.concat(number.cast("string"), F.lit("\x01"), line)
        return (F.when(~line.rlike("[\\p{L}\\p{N}]"), "")
                .when(whole, F.concat(F.lit("\n"), marked, F.lit("\n"))).otherwise(marked))
    parts = F.split(F.array_join(F.transform(F.split(_plain("text"), "\n"), part), "\n"), "\n{2,}")
    return (docs.select("doc_id", F.explode(parts).alias("part")).filter(F.col("part") != "")
            .select("doc_id", F.regexp_extract("part", "([0-9]+)\x01", 1).cast("int").alias("paragraph"),
                    F.regexp_replace("part", "(?m)^[0-9]+\x01", "").alias("plain")))


def _background(docs: DataFrame, rows: int) -> DataFrame:
    """The words of at most ``rows`` paragraphs that name no licence, from documents drawn by a hash."""
    order = F.xxhash64("doc_id", "text")
    share = min(1.0, 2 * rows / max(1, docs.count()))
    drawn = docs.filter(F.pmod(order, F.lit(1_000_000)) < share * 1_000_000)
    plain = _paragraphs(drawn).filter(~_tells("plain", TELLING.values()) & ~F.col("plain").rlike("licen|lizen"))
    return plain.orderBy(F.xxhash64("doc_id", "plain"), "paragraph").limit(rows).select(_words("plain").alias("words"))


def evidence_words(words: list[str], pairs: list[str], start: np.ndarray, weights: np.ndarray, none: int) -> list[str] | None:
    """Words of which a paragraph must hold one for any family to be likelier than ``none``.

    ``words`` and ``pairs`` are the terms of the columns of ``weights``, frequent ones first; ``start`` holds the
    families' intercepts. Frequent words are left out as long as all of them together, with the pairs that
    they form, can't raise a family above ``none``. None: a family needs no word at all."""
    lead = start[none] - np.delete(start, none) - 1e-6
    if (lead <= 0).any():
        return None
    gains = np.maximum(0, np.delete(weights - weights[none], none, axis=0)).T
    of = dict(zip([*words, *pairs], gains))
    partners = defaultdict(set)
    for pair in pairs:
        if of[pair].any():
            a, b = pair.split(" ")
            partners[a].add(pair)
            partners[b].add(pair)
    weak, total, needed = set(), np.zeros(len(lead)), []
    for word in [*words, *sorted(partners.keys() - set(words))]:
        formed = [pair for pair in partners[word] if set(pair.split(" ")) <= weak | {word}]
        more = total + of.get(word, 0) + sum(of[pair] for pair in formed)
        if (more < lead).all():
            weak.add(word)
            total = more
        else:
            needed.append(word)
    return sorted(needed)


def _evidence(fitted: PipelineModel, families: list[str]) -> list[str] | None:
    words, pairs = (stage.vocabulary for stage in fitted.stages if hasattr(stage, "vocabulary"))
    model = fitted.stages[-1]
    return evidence_words(words, pairs, model.interceptVector.toArray(), model.coefficientMatrix.toArray(), families.index(NONE))


def train_licenses(docs: DataFrame, background_rows: int = 2000) -> LicenseModel:
    """Fit on variants of the notices and on at most ``background_rows`` paragraphs of
    ``docs`` that name no licence. The least probability of a known family is the value that
    all but two in a hundred variants held out of training reach."""
    spark = docs.sparkSession
    notes = spark.createDataFrame([*SENTENCES, *TITLES, *((NONE, t) for t in OTHER)], "family string, text string")
    noise = lambda salt: F.slice(F.shuffle(F.flatten(F.array([F.split(F.lit(t.lower()), " ") for t in OTHER])), salt), 1, 6)
    draw = lambda w, i: F.pmod(F.xxhash64(w, i, F.col("variant")), F.lit(100))
    # Without the words that tell its family, a notice is no example of it: those are not left out.
    telling = F.array(*map(F.lit, sorted({w for _, name, spdx in NAMES for w in f"{name} {spdx}".lower().replace("-", " ").split()})))
    variants = (notes.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
                .withColumn("words", F.filter(_words(_plain("text")), lambda w, i: (
                    draw(w, i) >= F.pmod("variant", F.lit(4)) * 8) | F.array_contains(telling, w)))
                .withColumn("words", F.when(F.pmod("variant", F.lit(3)) == 0, F.concat("words", noise(5)))
                            .otherwise(F.col("words")))
                .select("family", "words", (F.pmod("variant", F.lit(5)) == 4).alias("held")))
    plain = _background(docs, background_rows).select(F.lit(NONE).alias("family"), "words", F.lit(False).alias("held"))
    rows = variants.union(plain)
    stages = [
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        CountVectorizer(inputCol="words", outputCol="one", vocabSize=4096, minDF=5, binary=True),
        CountVectorizer(inputCol="pairs", outputCol="two", vocabSize=4096, minDF=5, binary=True),
        VectorAssembler(inputCols=["one", "two"], outputCol="features"),
        LogisticRegression(regParam=0.001, elasticNetParam=0.9, maxIter=40, standardization=False),
    ]
    # The sample is a few thousand rows: in one partition, each of the fit's many passes is one short task.
    train = rows.filter("not held").drop("held").coalesce(1).cache()
    fitted = Pipeline(stages=stages).fit(train)
    families = list(fitted.stages[0].labels)
    train.unpersist()
    scorer = LicenseModel(PipelineModel(fitted.stages[1:]), families, 0.0)
    held = _classify(variants.filter(F.col("held") & ~F.col("family").isin(NONE, UNKNOWN)), scorer).filter("top = family")
    least = held.agg(F.percentile("share", F.lit(MARGIN))).first()[0]
    return LicenseModel(scorer.pipeline, families, min(0.9, max(0.3, least or 0.5)), _evidence(fitted, families))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``(doc_id, paragraph, family, probability, template_match, confirmed)`` for each
    paragraph that is a notice; ``paragraph`` is the number of its first line. ``family``
    is ``unknown`` where the model is unsure, the family's own words are missing or none of
    its notices agrees. Null and empty texts have none."""
    parts = lambda some: _paragraphs(some).withColumn("words", _words("plain"))
    if model.evidence is None:
        parts = parts(docs)
    else:  # the model finds nothing in any other text or paragraph
        needed = lambda words: F.arrays_overlap(words, F.array(*map(F.lit, model.evidence)).cast("array<string>"))
        parts = parts(docs.filter(needed(_words(_plain("text"))))).filter(needed("words"))
    scored = _classify(parts, model).filter(F.col("top") != NONE)
    own = F.filter(_notices(SENTENCES + TITLES), lambda notice: notice["family"] == F.col("top"))
    told = F.lit(False)
    for family, pattern in TELLING.items():
        told = told | ((F.col("top") == family) & _tells("plain", [pattern]))
    return (scored.withColumn("template_match", F.array_max(F.transform(own, lambda notice: _share(F.col("words"), notice))))
            .withColumn("confirmed", (F.col("share") >= model.least) & (F.col("template_match") >= CONFIRMS) & told)
            .select(F.col("doc_id").cast("long").alias("doc_id"), "paragraph",
                    F.when(F.col("confirmed"), F.col("top")).otherwise(F.lit(UNKNOWN)).alias("family"),
                    F.col("share").alias("probability"), "template_match", "confirmed"))
