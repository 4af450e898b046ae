"""Find licence notices in documents with a trained paragraph classifier.

A paragraph is a line. A logistic regression over hashed single words and word
pairs tells licence families apart from each other and from other text. It is
trained on pieces of known notices and on a bounded sample of the corpus's own
paragraphs as the unknown class. The confidence from which a family counts is
set on the paragraphs of all documents, so that about one in a thousand ordinary
ones passes. A prediction is confirmed by the words it shares with a notice of
that family.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.llm.staging import read_table, stage

#: Public notices by which each family is usually declared.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC", "Licensed under CC BY-NC 4.0."),
    ("CC", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("proprietary", "Copyright. All rights reserved. No part of this publication may be reproduced without permission."),
    # Headings and labels.
    ("MIT", "MIT License"),
    ("MIT", "License: MIT"),
    ("Apache-2.0", "Apache License"),
    ("Apache-2.0", "License: Apache"),
    ("GPL", "GPL License"),
    ("GPL", "License: GPL"),
    ("BSD", "BSD License"),
    ("BSD", "License: BSD"),
    ("MPL-2.0", "MPL 2.0"),
    ("MPL-2.0", "License: MPL"),
    ("CC", "CC BY"),
    ("CC", "License: CC"),
    # How the line "SPDX-License-Identifier: ..." ends; its first words are the same for every licence.
    ("MIT", "Identifier: MIT"),
    ("Apache-2.0", "Identifier: Apache"),
    ("GPL", "Identifier: GPL"),
    ("BSD", "Identifier: BSD"),
    ("MPL-2.0", "Identifier: MPL"),
    ("CC", "Identifier: CC"),
]
UNKNOWN = "unknown"
FEATURES = 1 << 14
#: A paragraph with such a share of a notice's words is no example of ordinary text.
LIKE_A_NOTICE = 0.5
LEAST_CONFIDENCE = 0.5


def notice_words(text: Column) -> Column:
    """Lower-case words and version numbers of a paragraph."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def terms(words: Column) -> Column:
    """The words and the pairs of neighbouring words."""
    after = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, after, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda pair: pair.isNotNull()))


def paragraphs(documents: DataFrame) -> DataFrame:
    """doc_id, paragraph (its line number from 0) and words of every line with a word; null texts have none."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "_line"))
    return lines.select("doc_id", "paragraph", notice_words(F.col("_line")).alias("words")).where(F.size("words") > 0)


def hashed(rows: DataFrame) -> DataFrame:
    """Add the sparse vector of hashed terms."""
    counted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="features")
    return counted.transform(rows.withColumn("_terms", terms(F.col("words")))).drop("_terms")


def notices(spark: SparkSession) -> DataFrame:
    """The known notices: family and words."""
    return spark.createDataFrame(NOTICES, "family string, text string").select("family", notice_words(F.col("text")).alias("words"))


def train(documents: DataFrame, most_documents: int = 600) -> tuple[LogisticRegressionModel, list[str]]:
    """The classifier, and its families by class number.

    The unknown class is learned from the paragraphs of ``most_documents``
    documents, chosen by a hash of their id. Those that read like a notice are
    left out.
    """
    spark = documents.sparkSession
    known = notices(spark)
    sample = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    found = paragraphs(documents.join(F.broadcast(sample), "doc_id", "left_semi"))
    # Stored first, so that the documents are read in many tasks and only the sample's paragraphs in one.
    ordinary = stage(found.where(template_share() < LIKE_A_NOTICE).select(F.lit(UNKNOWN).alias("family"), "words"), "ordinary-paragraphs")
    # Pieces of a notice stand for notices that are cut short or reworded.
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - 3, F.lit(1))))
    pieces = known.withColumn("_start", starts).withColumn("_length", F.explode(F.array(*[F.lit(n) for n in (4, 6, 9, 14, 40)])))
    pieces = pieces.select("family", F.slice("words", F.col("_start"), F.col("_length")).alias("words")).distinct()
    families = [UNKNOWN, *dict.fromkeys(family for family, _ in NOTICES)]
    number = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")) - 1
    training = stage(hashed(pieces.union(ordinary)).select(number.cast("double").alias("label"), "features").coalesce(1), "notice-training")
    return LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial").fit(training), families


def template_share(family: Column | None = None) -> Column:
    """The largest share of the paragraph's or the notice's words that both have.

    Notices of ``family`` count, or all without one. At least three words must
    be shared; of a shorter notice all, in a row.
    """
    shares = []
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    for name, text in NOTICES:
        words = re.findall(r"[^\W_]+", text.lower())
        if len(words) < 3:
            fits, share = line.contains(f" {' '.join(words)} "), F.lit(1.0)
        else:
            common = F.size(F.array_intersect("words", F.array(*[F.lit(w) for w in words])))
            fits, share = common >= 3, common / F.least(F.size(F.array_distinct("words")), F.lit(len(set(words))))
        shares.append(F.when(fits if family is None else (family == name) & fits, share).otherwise(0.0))
    return F.greatest(*shares)


def find_licenses(documents: DataFrame, least_share: float = 0.6) -> DataFrame:
    """doc_id, paragraph, license, confidence and template_share of every licence notice in ``documents``.

    Needs doc_id and text. Documents that are null, empty or without a notice
    give no rows; a notice given twice gives two.
    """
    model, families = train(documents)
    family = F.get(F.array(*[F.lit(f) for f in families]), F.col("prediction").cast("int"))
    scored = model.transform(hashed(paragraphs(documents))).select("doc_id", "paragraph", "words", family.alias("license"), (1 - vector_to_array("probability")[0]).alias("confidence"))
    # What the classifier takes for ordinary text is not compared with the notices.
    likely = F.col("confidence") >= LEAST_CONFIDENCE
    judged = stage(scored.select(
        "doc_id", "paragraph", "license", "confidence",
        F.when(likely, template_share(F.col("license"))).otherwise(0.0).alias("template_share"),
        F.when(likely, template_share() < LIKE_A_NOTICE).otherwise(True).alias("ordinary"),
    ), "judged-paragraphs")
    least = judged.where("ordinary").agg(F.percentile_approx("confidence", 0.999)).first()[0]
    confirmed = judged.where((F.col("license") != UNKNOWN) & (F.col("confidence") >= max(LEAST_CONFIDENCE, least or 0.0)) & (F.col("template_share") >= least_share))
    return confirmed.drop("ordinary")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in all documents of ``root``."""
    return find_licenses(read_table(spark, root, "documents"))
