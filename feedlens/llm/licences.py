"""Licence scan: a trained paragraph classifier names the licence family, a template comparison confirms it.

Everything runs on built-in column functions and Spark's own logistic regression. Paragraphs end at blank lines.
Notices may be wrapped over several lines or stand in one line among others, so each paragraph is classified whole
and line by line, by words and word pairs, and compared with known notices. What has a licensing term but no
family of sufficient calibrated confidence is ``unknown``.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedlens.session import fresh_dir

#: Whatever matches ``TERMS`` holds one of ``TERM_PARTS`` in lower case.
TERM_PARTS = ["licen", "copyright", "rights", "public domain", "permission", "cc by"]
TERMS = r"(?i)licen[cs]e|copyright|all rights reserved|public domain|permission is hereby granted|\bcc by\b"
MIN_CONFIDENCE = 0.6
MIN_OVERLAP = 0.8
SAMPLE_PARAGRAPHS = 2_000
#: Share of sampled paragraphs in which a word or pair is common.
COMMON = 0.02
TEMPERATURES = (0.5, 1.0, 2.0, 4.0)
NONE, UNKNOWN = "none", "unknown"

# Usual short notices of each licence family.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation."],
    "bsd": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}
FAMILIES = [NONE, *NOTICES]


def notice_grams(notice: str) -> list[str]:
    """Words and word pairs of a notice, as ``grams`` finds them."""
    known = re.sub(r"[^a-z0-9.-]+|\.(?![a-z0-9])", " ", notice.lower()).split()
    return known + [" ".join(pair) for pair in zip(known, known[1:])]


#: All words and word pairs of the notices. The classifier looks at those that are rare in the corpus.
VOCABULARY = sorted({gram for notices in NOTICES.values() for notice in notices for gram in notice_grams(notice)})


def words(text: Column) -> Column:
    """Lower-case words of letters, digits, dots and hyphens, without dots at their ends."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^a-z0-9.-]+|\.(?![a-z0-9])", " "), " +"), lambda w: w != "")


def grams(text: Column) -> Column:
    """Words and word pairs."""
    w = words(text)
    pairs = F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(w, pairs)


def paragraphs(documents: DataFrame) -> DataFrame:
    """Paragraphs of each text and their lines: doc_id, paragraph (from 0), place, part, line.

    ``part`` counts the lines of a paragraph from 1; part 0 is a whole paragraph of several lines. ``place`` tells apart
    paragraphs of rows that share a ``doc_id``.
    """
    whole = documents.select("doc_id", F.posexplode(F.split("text", r"\n\s*\n")).alias("paragraph", "whole"))
    lines = F.split("whole", "\n")
    parts = F.when(F.size(lines) > 1, F.concat(F.array("whole"), lines)).otherwise(F.array(F.lit(""), F.col("whole")))
    return (whole.select("doc_id", "paragraph", F.xxhash64("whole").alias("place"), F.posexplode(parts).alias("part", "line"))
            .filter(F.trim("line") != ""))


def holds(notice: str) -> Column:
    """Share of a notice's words that a line holds; for whole paragraphs, which have many words, of its words and pairs."""
    known = notice_grams(notice)

    def share(items: list[str]) -> Column:
        return F.size(F.array_intersect("grams", F.array(*map(F.lit, items)))) / len(set(items))
    return F.when(F.col("part") == 0, share(known)).otherwise(share([gram for gram in known if " " not in gram]))


def _features(lines: DataFrame, vocabulary: list[str]) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features").setBinary(True).transform(lines)


class LicenceModel:
    """Vocabulary, classifier and the temperature that makes its confidence match its accuracy."""

    def __init__(self, vocabulary: list[str], classifier: LogisticRegressionModel, temperature: float = 1.0):
        self.vocabulary, self.classifier, self.temperature = vocabulary, classifier, temperature

    def decisive_words(self) -> list[str]:
        """Words of which text must hold one to get a family: all others together cannot outweigh the start of ``none``."""
        weights, start = self.classifier.coefficientMatrix.toArray(), self.classifier.interceptVector.toArray()
        raised = np.maximum(weights[1:] - weights[0], 0)
        order = np.argsort(raised.max(axis=0), kind="stable")
        enough = (np.cumsum(raised[:, order], axis=1) >= (start[0] - start[1:])[:, None]).any(axis=0)
        decisive = [self.vocabulary[i] for i in order[enough]]
        found = {gram for gram in decisive if " " not in gram}
        rare = lambda gram: set(gram.split()) & set(self.vocabulary)
        return sorted(found | {max(rare(gram), key=len) for gram in decisive if not found & rare(gram)})

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``scores`` in the order of ``FAMILIES`` to rows with ``grams``."""
        scored = self.classifier.transform(_features(lines, self.vocabulary))
        return scored.withColumn("scores", vector_to_array("rawPrediction")).drop("rawPrediction", "probability", "prediction", "features")

    def name(self, lines: DataFrame) -> DataFrame:
        """Add ``family``, the likeliest one, and its calibrated ``confidence`` to rows with ``grams``.

        The columns come out of a generator, so that later filters stay behind it and the classifier runs once per line.
        """
        best = F.array_max("scores")
        others = F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp((x - best) / self.temperature))
        family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("scores", best).cast("int"))
        named = F.inline_outer(F.array(F.struct(family.alias("family"), (1 / others).alias("confidence"))))
        return self.score(lines).select(*lines.columns, named)


def train_licence_model(documents: DataFrame) -> LicenceModel:
    """Fit on the notices, alone and inside other text, against corpus paragraphs and lines without a term or a notice.

    These are at most ``SAMPLE_PARAGRAPHS``, those of least hash from all texts. One row in four is left out to calibrate the temperature.
    """
    spark: SparkSession = documents.sparkSession
    notices = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(float(FAMILIES.index(family))).alias("label"), F.lit(notice).alias("line"))
        for family, texts in NOTICES.items() for notice in texts])).alias("n")).select("n.*")
    text = paragraphs(documents)
    other = (text.orderBy(F.xxhash64("doc_id", "paragraph", "part"), "line").limit(SAMPLE_PARAGRAPHS).filter(~F.col("line").rlike(TERMS))
             .withColumn("grams", grams(F.col("line")))
             .filter(F.greatest(*[holds(notice) for texts in NOTICES.values() for notice in texts]) < MIN_OVERLAP).select("line"))
    around = notices.select("label", F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in (
        ("", ""), ("copyright 2020 the authors ", ""), ("", " see the file for details"), ("this project is ", " thanks"))])).alias("c"), "line") \
        .select("label", F.concat("c.a", "line", "c.b").alias("line"))
    rows = around.unionByName(other.select(F.lit(0.0).alias("label"), "line")).withColumn("grams", grams(F.col("line")))
    path = fresh_dir(spark, "licence-lines")
    rows.withColumn("held", F.pmod(F.xxhash64("line"), F.lit(4)) == 0).coalesce(1).write.parquet(path)
    rows = spark.read.schema("label double, line string, grams array<string>, held boolean").parquet(path)
    plain = rows.filter("label = 0").select("grams", F.count("*").over(Window.partitionBy()).alias("n"))
    common = {r.gram for r in plain.select("n", F.explode(F.array_intersect("grams", F.array(*map(F.lit, VOCABULARY)))).alias("gram"))
              .groupBy("gram").agg((F.count("*") / F.max("n")).alias("share")).filter(F.col("share") >= COMMON).collect()}
    vocabulary = [gram for gram in VOCABULARY if not common.issuperset(gram.split())]
    fit = LogisticRegression(family="multinomial", regParam=2e-3, elasticNetParam=1.0, maxIter=40)
    # every family must be known to the classifier, so whole notices are always learned
    classifier = fit.fit(_features(rows.filter(~F.col("held") | F.col("line").isin([notice for notices in NOTICES.values() for notice in notices])), vocabulary))
    model = LicenceModel(vocabulary, classifier)
    of_label = F.element_at("scores", F.col("label").cast("int") + 1)

    def loss(temperature: float) -> Column:
        total = F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp((x - of_label) / temperature))
        return F.coalesce(F.avg(F.log(total)), F.lit(0.0))
    held = model.score(rows.filter("held")).select("label", "scores")
    losses = held.agg(*[loss(t) for t in TEMPERATURES]).first()
    model.temperature = min(zip(losses, TEMPERATURES))[1]
    return model


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Every licence statement: doc_id, paragraph, part, line, family, confidence, confirmed.

    A statement is a line that has a licensing term or that the classifier gives a family. A whole paragraph is one
    instead of its lines if only together they hold a notice, or if none of them is a statement by itself.
    ``confirmed`` says that it holds four fifths of a notice of its family. Null texts have no statements.
    """
    decisive = model.decisive_words()

    def telling(text: str) -> Column:
        """Whether there can be a statement; a search for parts of words spares most texts the slower tests."""
        parts = F.exists(F.array(F.lower(text)), lambda low: reduce(Column.__or__, [low.contains(part) for part in TERM_PARTS + decisive]))
        return parts & (F.col(text).rlike(TERMS) | F.arrays_overlap(words(F.col(text)), F.array(*map(F.lit, decisive))))
    lines = paragraphs(documents.filter(telling("text"))).filter(telling("line"))
    scored = model.name(lines.withColumn("grams", grams(F.col("line"))))
    likeness = reduce(lambda rest, item: F.when(F.col("family") == item[0], F.greatest(F.lit(0.0), *map(holds, item[1]))).otherwise(rest),
                      NOTICES.items(), F.lit(0.0))
    named = scored.filter(
        (F.col("part") > 0) & F.col("line").rlike(TERMS) | (F.col("family") != NONE) & (F.col("confidence") >= MIN_CONFIDENCE))
    judged = named.withColumn("confirmed", likeness >= MIN_OVERLAP).withColumn(
        "family", F.when((F.col("confidence") < MIN_CONFIDENCE) | (F.col("family") == NONE), UNKNOWN).otherwise(F.col("family")))
    together = Window.partitionBy("doc_id", "paragraph", "place")
    is_whole, sure = F.col("part") == 0, F.col("confirmed")
    by_lines = F.collect_set(F.when(~is_whole & sure, F.col("family"))).over(together)
    by_whole = F.max(F.when(is_whole & sure, F.col("family"))).over(together)
    return (judged.select("doc_id", "paragraph", "place", "part", "line", "family", "confidence", "confirmed")
            .withColumns({"by_lines": by_lines, "by_whole": by_whole, "last": F.max("part").over(together)})
            .withColumn("joint", F.coalesce(~F.array_contains("by_lines", F.col("by_whole")), F.lit(False)))
            .filter(F.when(is_whole, F.col("joint") | (F.col("last") == 0)).otherwise(sure | ~F.col("joint")))
            .select("doc_id", "paragraph", "part", "line", "family", "confidence", "confirmed"))
