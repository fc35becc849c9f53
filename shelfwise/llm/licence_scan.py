"""Finds licence notices, on one line or wrapped over several, with a trained classifier.

Where one line, or the fewest neighbouring lines of a paragraph, hold enough words of a
family's template, they are a candidate. Word n-grams of a candidate feed a naive Bayes
classifier with one class for each licence family and one for everything else. It counts the
n-grams of worded templates and of half of the corpus lines without a notice, in one pass. The
least probability that counts is calibrated on the other half, and a comparison with the
family's templates confirms each finding. Everything runs inside Spark SQL and Spark ML.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

#: Usual wordings of notices by licence family.
NOTICES = {
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3",
             "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "Released under the terms of the Apache License 2.0",
               "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Licensed under the BSD 3-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "boost": ["Distributed under the Boost Software License, Version 1.0",
              "SPDX-License-Identifier: BSL-1.0"],
    "cc": ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring "
            "rights to this work",
            "SPDX-License-Identifier: CC0-1.0"],
    "epl": ["This program and the accompanying materials are made available under the terms of the "
            "Eclipse Public License 2.0",
            "SPDX-License-Identifier: EPL-2.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "isc": ["Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
            "SPDX-License-Identifier: ISC"],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3",
             "This library is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License as published by the Free Software Foundation",
             "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "SPDX-License-Identifier: MPL-2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain",
                  "SPDX-License-Identifier: Unlicense"],
}
FAMILIES = ["none", *NOTICES]

HASHED_TERMS = 1 << 12
CONFIRMED_SHARE = 0.6
#: Distinct words of every template, and the most words that a notice has in all.
TEMPLATES = {family: [sorted(set(re.findall(r"[a-z0-9]+", notice.lower()))) for notice in notices]
             for family, notices in NOTICES.items()}
NOTICE_WORDS = max(len(re.findall(r"[a-z0-9]+", notice.lower())) for notices in NOTICES.values() for notice in notices)


def words_of(text: Column) -> Column:
    """Lower-case words and numbers of a text, in order."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _lines() -> Column:
    """Every line of ``text`` with its words."""
    return F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("notice"), words_of(line).alias("words")))


def plain_lines(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Words of all lines that belong to none of the candidates ``near``, so hold no template.

    Words are made before the lines become rows, or Spark would split a line again for
    every expression that reads them. Of the candidates' lines only hashes are sent to the
    executors, so that the other lines stay where they are.
    """
    known = near.select(F.explode("parts").alias("words")).select(F.xxhash64("words").alias("line")).distinct()
    return (docs.select(F.explode(_lines()).alias("line")).select("line.words").where(F.size("words") > 0)
            .withColumn("line", F.xxhash64("words")).join(F.broadcast(known), "line", "left_anti").select("words"))


def _templates() -> Column:
    """All templates as one array, so that expressions stay as small with many families as with one."""
    return F.array(*(F.struct(F.lit(family).alias("family"), F.lit(template).alias("words"))
                     for family, templates in TEMPLATES.items() for template in templates))


def _share(words: Column, template: Column) -> Column:
    """Share of the distinct words of a template found in ``words``."""
    return F.size(F.array_intersect(words, template["words"])) / F.size(template["words"])


def _resembles(words: Column) -> Column:
    return F.exists(_templates(), lambda template: _share(words, template) >= CONFIRMED_SHARE)


def _own_share(words: Column) -> Column:
    """Share of the best template of the family in ``candidate``."""
    own = F.filter(_templates(), lambda template: template["family"] == F.col("candidate"))
    return F.array_max(F.transform(own, lambda template: _share(words, template)))


def _reach(at: Column) -> Column:
    """How many lines a notice that begins on line ``at`` can cover.

    It ends before a line without words, and all lines between its first and last one
    belong to it, so they have no more words than the longest template.
    """
    state = lambda lines, words: F.struct(lines.cast("int").alias("lines"), words.cast("int").alias("words"))

    def taken(so_far: Column, line: Column) -> Column:
        size = F.size(line["words"])
        return F.when((size > 0) & (so_far["words"] <= NOTICE_WORDS), state(so_far["lines"] + 1, so_far["words"] + size)
                      ).otherwise(state(so_far["lines"], F.lit(NOTICE_WORDS + 1)))

    return F.aggregate(F.slice("lines", at + 2, F.lit(NOTICE_WORDS + 1)), state(F.lit(1), F.lit(0)), taken,
                       lambda end: end["lines"])


def candidates(docs: DataFrame) -> DataFrame:
    """The fewest neighbouring lines that hold enough of a template, for each family.

    ``row`` tells the rows of ``docs`` apart, ``paragraph`` and ``last`` are line numbers
    from 0, and ``parts`` has the words line by line.
    """
    known = F.lit(sorted({word for templates in TEMPLATES.values() for template in templates for word in template}))
    # Most texts hold no template even with all lines together; the others are looked at line by line.
    texts = (docs.select("doc_id", _lines().alias("lines"))
             .select("doc_id", "lines", F.monotonically_increasing_id().alias("row"),
                     F.array_intersect(F.flatten("lines.words"), known).alias("held"))
             .where(_resembles(F.col("held")))
             .withColumn("lines", F.transform("lines", lambda line: F.struct(
                 line["notice"].alias("notice"), line["words"].alias("words"),
                 F.array_intersect(line["words"], known).alias("held")))))
    ahead = F.transform("lines", lambda line, at: F.when(F.size(line["held"]) > 0, F.slice("lines", at + 1, _reach(at))))
    held = lambda first, n: F.flatten(F.slice("ahead.held", first, n))
    enough = lambda words: _own_share(words) >= CONFIRMED_SHARE
    return (texts.select("doc_id", "row", F.posexplode(ahead).alias("paragraph", "ahead")).where("ahead IS NOT NULL")
            .withColumn("candidate", F.explode(F.array(*map(F.lit, NOTICES)))).where(enough(F.flatten("ahead.held")))
            .withColumn("n", 1 + F.size(F.filter(F.sequence(F.lit(1), F.size("ahead")), lambda n: ~enough(held(F.lit(1), n)))))
            .where(~enough(held(F.lit(2), F.col("n") - 1)))
            .select("doc_id", "row", "paragraph", (F.col("paragraph") + F.col("n") - 1).alias("last"), "candidate",
                    F.array_join(F.slice("ahead.notice", F.lit(1), F.col("n")), "\n").alias("notice"),
                    F.slice("ahead.words", F.lit(1), F.col("n")).alias("parts"))
            .withColumn("words", F.flatten("parts")))


def _without_overlaps(found: DataFrame) -> DataFrame:
    """Of wrapped notices that share lines, those with more of a template."""
    order = F.struct((-F.col("template_share")).alias("order"), "paragraph", "last", "doc_id", "probability",
                     "template_share", "family", "notice")
    apart = lambda kept, new: F.when(
        F.exists(kept, lambda old: (old["paragraph"] <= new["last"]) & (new["paragraph"] <= old["last"])), kept
    ).otherwise(F.concat(kept, F.array(new)))
    wrapped = (found.where("last > paragraph").groupBy("row").agg(F.sort_array(F.collect_list(order)).alias("all"))
               .select(F.explode(F.aggregate("all", F.slice("all", 1, 0), apart)).alias("one")).select("one.*"))
    return found.where("last = paragraph").drop("row").unionByName(wrapped.drop("order"))


def _examples(spark: SparkSession, others: DataFrame) -> DataFrame:
    """Templates, whole and in the middle of corpus words, and plain corpus lines."""
    rows = [(float(FAMILIES.index(family)), notice) for family, notices in NOTICES.items() for notice in notices]
    notices = (spark.createDataFrame(rows, "label double, notice string")
               .select("label", words_of(F.col("notice")).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(39))).alias("k")))
    around = others.select(F.slice("words", 1, 12).alias("near"), F.pmod(F.xxhash64("words"), F.lit(40)).alias("k"))
    around = around.groupBy("k").agg(F.min("near").alias("near"))
    mixed = notices.join(around, "k", "left").withColumn("near", F.coalesce("near", F.array().cast("array<string>")))
    cut = (F.col("k") % 4 * 3 + 1).cast("int")
    words = F.when(F.col("k") < 10, F.col("own")).otherwise(
        F.concat(F.slice("near", F.lit(1), cut), F.col("own"), F.slice("near", cut, F.lit(3))))
    return mixed.select("label", words.alias("words")).unionByName(others.select(F.lit(0.0).alias("label"), "words"))


def _model(examples: DataFrame) -> PipelineModel:
    stages = [NGram(n=2, inputCol="words", outputCol="pairs"),
              HashingTF(numFeatures=HASHED_TERMS, binary=True, inputCol="words", outputCol="f1"),
              HashingTF(numFeatures=HASHED_TERMS, binary=True, inputCol="pairs", outputCol="f2"),
              VectorAssembler(inputCols=["f1", "f2"], outputCol="features"),
              # Related families differ in a word or two, so what a family never says must weigh heavily.
              NaiveBayes(smoothing=0.01)]
    return Pipeline(stages=stages).fit(examples)


def _predicted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows).withColumn("p", vector_to_array("probability"))
    names = F.array(*map(F.lit, FAMILIES))
    return (scored.withColumn("family", F.element_at(names, F.col("prediction").cast("int") + 1))
            .withColumn("probability", F.array_max("p")).drop("pairs", "f1", "f2", "features", "rawPrediction", "prediction", "p"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Every licence notice with its family.

    Returns ``doc_id``, ``paragraph`` (the number of its first line, from 0), ``family``,
    ``probability``, ``template_share`` and the ``notice`` itself: one line, or of a
    wrapped notice the fewest neighbouring lines that hold enough of a template. Null and empty texts have no notices; repeated
    rows repeat theirs; other columns are ignored. Half of all plain lines train the classifier,
    the other half calibrate it.
    """
    near = stored(candidates(docs), "licence_candidates")
    plain = stored(plain_lines(docs, near), "plain_lines")
    half = F.pmod(F.hash("words"), F.lit(2)) == 0
    model = _model(_examples(docs.sparkSession, plain.where(half)))
    # The unknown class is right unless a family is surer than it ever is on plain lines.
    least = _predicted(model, plain.where(~half)).where("family != 'none'").agg(F.max("probability")).first()[0] or 0.5
    found = (_predicted(model, near).where((F.col("family") == F.col("candidate")) & (F.col("probability") > F.lit(min(least, 0.99))))
             .withColumn("template_share", _own_share(F.col("words")))
             .select("row", "doc_id", "paragraph", "last", "family", "probability", "template_share", "notice"))
    return _without_overlaps(stored(found, "licence_notices")).select(
        "doc_id", "paragraph", "family", "probability", "template_share", "notice")
