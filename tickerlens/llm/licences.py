"""Licence notices in texts, by a trained classifier of paragraphs.

Neighbouring lines with words are one paragraph, so a notice may be wrapped anywhere.
Paragraphs are read sentence by sentence, long sentences in overlapping windows, so
a notice within other text still makes up most of what is judged at a time.

A logistic regression on hashed words and word pairs judges every sentence that holds
a word without which no licence could be confirmed. It learns the licence families from usual notices and from their names in
usual phrases, alone and amid ordinary text, and the unknown class from ordinary lines
of the corpus and from sentences that use the same words in another sense. A family
counts from a chance on that ordinary lines kept back rarely reach, and if the
sentence shares enough of what is particular to one of the family's notices.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.stage import staged

#: Usual notices of each licence family.
NOTICES: dict[str, list[str]] = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "You may not use this file except in compliance with the Apache License",
               "This project is released under the Apache 2.0 license"],
    "mit": ["Released under the MIT License", "This software is licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Released under the BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it under the terms of the GNU General Public License",
            "Released under the GPL license"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License",
            "Licensed under the Mozilla Public License, version 2.0"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial License"],
    "public-domain": ["This work is dedicated to the public domain under the CC0 license",
                      "This is free and unencumbered software released into the public domain"],
    "reserved": ["All rights reserved", "Copyright, all rights reserved, no part may be reproduced without permission",
                 "Copyright by the authors, all rights reserved", "The publisher reserves all rights", "All rights reserved worldwide",
                 "No part of this work may be copied without written permission", "Reproduction without permission is forbidden"],
}
#: How notices name each licence.
NAMES: dict[str, list[str]] = {
    "apache": ["the Apache License, Version 2.0", "the Apache 2.0 license", "Apache-2.0", "the Apache Software License", "the Apache 2 licence"],
    "mit": ["the MIT License", "the MIT licence", "an MIT-style license", "the MIT/X11 license"],
    "bsd": ["the BSD 3-Clause License", "a BSD-style license", "the 2-clause BSD licence", "the new BSD license"],
    "gpl": ["the GNU General Public License, version 3", "the GPL", "GPLv3", "the GNU GPL, version 2 or later", "the GNU General Public Licence"],
    "mpl": ["the Mozilla Public License, version 2.0", "the MPL", "MPL 2.0", "the Mozilla Public Licence", "MPL-2.0"],
    "cc-by": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "the CC-BY license", "a Creative Commons Attribution licence"],
    "cc-by-sa": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike License", "the CC-BY-SA license", "a Creative Commons ShareAlike licence"],
    "cc-by-nc": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial License", "the CC-BY-NC license", "a Creative Commons NonCommercial licence"],
    "public-domain": ["the CC0 license", "CC0 1.0", "the Unlicense", "the CC0 public domain dedication"],
}
PHRASES = ["Licensed under {}", "Released under {}", "This work is licensed under {}", "This project is distributed under {}",
           "The code is available under the terms of {}", "Use of this software is governed by {}", "Published under {}", "License: {}",
           "You may copy and change these files under {}", "This library is covered by {}", "All files here are subject to {}",
           "{} applies to this package", "See the file LICENSE for {}"]
#: Sentences that use the words of notices in another sense.
OTHER_SENSES = [
    "You need permission to enter the garden", "Students must ask permission before they leave", "Her driving licence was renewed under the new rules",
    "The pub lost its licence to sell beer", "A hunting license costs ten dollars and needs a photo", "The council released its report under the new law",
    "Apache helicopters flew over the valley", "The Apache people lived in this region", "Researchers at MIT published the study",
    "She studied physics at MIT and works in Boston", "The minister asked the general public for patience", "A gnu is a large animal of the open plains",
    "He reserved all the seats for the morning train", "All rights and duties are listed in the treaty", "The debate about the public domain went on for years",
    "Creative people share common spaces", "Mozilla opened an office in the city", "The letters were redistributed among the members",
    "Version 2.0 of the plan is subject to the terms of the treaty", "The work is available in the library", "Use of the hall is governed by the council",
    "The software was distributed to all schools", "No part of the road may be closed without permission", "The source of the river is free of charge to visit",
    "Er kam mit dem Zug", "Das Haus mit der roten Tür ist mit Efeu bewachsen", "Wir sprechen mit den Nachbarn",
]
UNKNOWN = "unknown"
#: What speaks of a licence, and is reported as unknown where no notice is found.
CUES = ["license", "licence", "public domain", "permission", "redistribut", "rights reserved"]
#: Ordinary lines of the corpus that the classifier learns from, at most.
MAX_ORDINARY = 2000
#: Share of unknown lines that may pass for a family.
FALSE_PASS = 0.001
#: Least share of a notice's particular words.
MIN_SHARED = 0.3
#: Longest run of words judged at a time; the next one begins half as many words on.
WINDOW = 40
FEATURES = 1 << 13


def _words(text: Column) -> Column:
    """Lower-case words; marks separate them, but keep ``by-nc`` and ``2.0`` whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*"), F.lit(0))


def _pairs(words: Column) -> Column:
    """Neighbouring words."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), rest), F.slice(words, F.lit(2), rest), lambda a, b: F.concat_ws(" ", a, b))


def _holds(text: Column, parts: Iterable[str]) -> Column:
    """Whether a text holds one of the strings, in either case."""
    return reduce(Column.__or__, (F.contains(F.lower(text), F.lit(part)) for part in parts))


def notices(spark: SparkSession) -> DataFrame:
    """Every notice to learn from and compare with: family and words."""
    named = [(f, phrase.format(name)) for f, names in NAMES.items() for name in names for phrase in PHRASES]
    usual = [(f, t) for f, texts in NOTICES.items() for t in texts]
    return spark.createDataFrame(usual + named, "family string, notice string").select("family", _words(F.col("notice")).alias("words"))


def telling_words(weighted: Iterable[list[tuple[str, float]]], min_shared: float) -> set[str]:
    """Words one of which stands in everything that shares ``min_shared`` of any of the weighted notices."""
    telling: set[str] = set()
    for notice in weighted:
        left = {w: x for w, x in notice if w not in telling}
        for word in sorted(left, key=lambda w: (-left[w], -len(w), w)):
            if sum(left.values()) < (min_shared - 1e-6) * sum(x for _, x in notice):
                break
            telling.add(word)
            del left[word]
    return telling


def sentences(docs: DataFrame, telling: set[str]) -> DataFrame:
    """Windows of at most WINDOW words of every sentence with a telling word or a cue: doc_id, row, part (paragraph), piece, text, at (first word) and words.

    ``text`` is the sentence with the number of its line in front, and a mark and the number before each further line.
    """
    known = F.array(*map(F.lit, sorted(telling)))
    numbered = F.transform(F.split(F.translate("text", "\x01\x02", "  "), "\n"), lambda line, i: F.when(
        line.rlike(r"[\p{L}\p{N}]"), F.concat(F.lit("\x01"), i.cast("string"), F.lit(" "), line)).otherwise("\n"))
    parts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
             .filter(F.arrays_overlap(_words(F.col("text")), known) | _holds(F.col("text"), CUES))
             .select("doc_id", "row", F.posexplode(F.split(F.array_join(numbered, ""), "\n+")).alias("part", "text")).filter("text <> ''"))
    ends = F.transform(F.split(F.ltrim("text", F.lit("\x01")), "\x01"), lambda line: F.replace(
        F.regexp_replace(line, r"(?<=[\p{L}\p{N}]{2}[.!?])\s+", "\x02"), F.lit("\x02"), F.concat(F.lit("\x02"), F.substring_index(line, " ", 1), F.lit(" "))))
    pieces = parts.select("doc_id", "row", "part", F.posexplode(F.split(F.array_join(ends, "\x01"), r"\x02|(?<=[\p{L}\p{N}]{2}[.!?])\x01")).alias("piece", "text"))
    words = _words(F.regexp_replace("text", r"(?:^|\x01)\d+ ", " "))
    step = WINDOW // 2
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - step - 1, F.lit(0)), F.lit(step))
    return (pieces.select("*", F.explode(F.array(words)).alias("words")).filter("size(words) > 0")
            .select("doc_id", "row", "part", "piece", "text", F.explode(F.transform(starts, lambda i: F.struct(
                i.alias("at"), F.slice("words", i + 1, F.lit(WINDOW)).alias("words")))).alias("w"))
            .select("doc_id", "row", "part", "piece", "text", "w.*")
            .filter(F.arrays_overlap("words", known) | _holds(F.col("text"), CUES)))


def _featured(rows: DataFrame) -> DataFrame:
    return rows.withColumn("grams", F.concat("words", _pairs(F.col("words"))))


def _training_rows(spark: SparkSession, ordinary: DataFrame) -> DataFrame:
    """Notices alone and amid ordinary words; ordinary lines and other senses."""
    whole = notices(spark)
    plain = ordinary.select(F.slice(_words(F.col("text")), 1, WINDOW).alias("words")).filter("size(words) > 0")
    around = plain.limit(4).select(F.slice("words", 1, 12).alias("before"), F.slice("words", 13, 12).alias("after"))
    amid = lambda rows: rows.crossJoin(F.broadcast(around)).select("family", F.concat("before", "words", "after").alias("words"))
    other = spark.createDataFrame([(UNKNOWN, t) for t in OTHER_SENSES], "family string, t string").select("family", _words(F.col("t")).alias("words"))
    return whole.union(amid(whole)).union(other).union(amid(other)).union(plain.select(F.lit(UNKNOWN), "words"))


def train(docs: DataFrame, max_ordinary: int = MAX_ORDINARY) -> tuple[PipelineModel, list[str], float]:
    """The fitted pipeline, its classes and the chance from which a family counts."""
    spark = docs.sparkSession
    # Ids are chosen first: sorting whole texts would send many of them to one task.
    chosen = docs.filter("text is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ordinary // 4)
    ordinary = (docs.filter("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
                .select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line", "text")).filter(~_holds(F.col("text"), CUES))
                .orderBy(F.xxhash64("doc_id", "line"), "doc_id", "line").limit(max_ordinary))
    ordinary = staged(ordinary, "ordinary-lines")
    classes = [*NOTICES, UNKNOWN]
    rows = (_featured(_training_rows(spark, ordinary))
            .withColumn("label", (F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1).cast("double"))
            .withColumn("kept_back", (F.col("family") == UNKNOWN) & (F.pmod(F.xxhash64("words"), F.lit(3)) == 0) & (F.size("words") > 12)).coalesce(2).cache())
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.0005, elasticNetParam=0.5, maxIter=30, standardization=False, family="multinomial"),
    ]).fit(rows.filter("not kept_back"))
    known = F.array_max(F.slice(vector_to_array("probability"), 1, len(NOTICES)))
    pass_at = (model.transform(rows.filter("kept_back")).agg(F.percentile_approx(known, 1 - FALSE_PASS, 10_000)).first()[0]) or 0.0
    rows.unpersist()
    return model, classes, max(0.5, pass_at)


def _templates(spark: SparkSession) -> DataFrame:
    """Per family its word pairs and its notices, each as words weighted by how few families use them; common English words are left out."""
    words = notices(spark).select("family", F.monotonically_increasing_id().alias("notice"), "words")
    each = words.select("family", "notice", F.explode(F.array_distinct("words")).alias("word")).filter(
        ~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english")) & (F.length("word") > 1))
    weight = each.groupBy("word").agg((F.log(F.lit(len(NOTICES) + 1.0) / F.count_distinct("family"))).alias("weight"))
    weighted = (each.join(weight, "word").groupBy("family", "notice").agg(F.collect_list(F.struct("word", "weight")).alias("words"))
                .groupBy("family").agg(F.collect_set("words").alias("notices")))
    pairs = words.groupBy("family").agg(F.array_distinct(F.flatten(F.collect_list(_pairs(F.col("words"))))).alias("pairs"))
    return weighted.join(pairs, "family")


def licence_notices(docs: DataFrame, max_ordinary: int = MAX_ORDINARY, min_shared: float = MIN_SHARED) -> DataFrame:
    """Find licence notices in the whole ``text`` of every row.

    Returns one row per notice, and one per other paragraph that speaks of a licence:
    doc_id, paragraph (number from 0 of the line where the notice or paragraph begins),
    family (``unknown`` when no family is likely enough or no notice of it confirms
    it), chance (of the likeliest family; of equally likely ones the first in NOTICES),
    shared (largest weighted share of one of its notices' words that the sentence has).
    Neighbouring sentences of one family are one notice. Null and empty texts have no
    rows; repeated rows repeat theirs. Other columns are not read.
    """
    spark = docs.sparkSession
    model, classes, pass_at = train(docs, max_ordinary)
    templates = staged(_templates(spark), "licence-templates")
    telling = telling_words([[tuple(w) for w in n] for r in templates.orderBy("family").collect() for n in r.notices], min_shared)
    chances = F.slice(vector_to_array("probability"), 1, len(NOTICES))
    judged = (model.transform(_featured(sentences(docs, telling))).select("doc_id", "row", "part", "piece", "text", "at", "words", chances.alias("chances"))
              .withColumn("chance", F.array_max("chances")).filter((F.col("chance") >= pass_at) | _holds(F.col("text"), CUES))
              .withColumn("likely", F.element_at(F.array(*map(F.lit, classes)), F.array_position("chances", F.col("chance")).cast("int"))))
    total = lambda words: F.aggregate(words, F.lit(0.0), lambda s, w: s + w["weight"])
    shared = F.array_max(F.transform("notices", lambda n: total(F.filter(n, lambda w: F.array_contains("words", w["word"]))) / total(n)))
    # Where a notice begins: at its first word pair that the family's notices have.
    first = F.col("at") + F.greatest(F.lit(0), F.array_position(F.transform(_pairs(F.col("words")), lambda p: F.array_contains("pairs", p)), True).cast("int") - 1)
    lines = F.flatten(F.transform(F.split("text", "\x01"), lambda line: F.transform(
        _words(F.regexp_replace(line, r"^\d+ ", "")), lambda w: F.substring_index(line, " ", 1).cast("int"))))
    compared = (judged.join(F.broadcast(templates), F.col("likely") == F.col("family"))
                .select("doc_id", "row", "part", "piece", "at", "chance", "likely", shared.alias("shared"), F.get(lines, first).alias("line"),
                        F.substring_index("text", " ", 1).cast("int").alias("begin"))
                .withColumn("found", (F.col("chance") >= pass_at) & (F.col("shared") >= min_shared)))
    in_order = Window.partitionBy("row", "part").orderBy("piece", "at")
    paragraph = Window.partitionBy("row", "part")
    kept = compared.withColumn("any", F.max("found").over(paragraph)).filter("found or not any")
    new = F.when(~F.col("found"), F.lit(0)).when((F.lag("likely").over(in_order) == F.col("likely")) & (F.col("piece") - F.lag("piece").over(in_order) <= 1), 0).otherwise(1)
    best = lambda c: F.max_by(c, F.struct("chance", "shared", -F.col("piece"), -F.col("at")))
    return (kept.withColumn("new", new).withColumn("notice", F.sum("new").over(in_order))
            .groupBy("doc_id", "row", "part", "notice")
            .agg(F.min(F.when(F.col("found"), F.col("line")).otherwise(F.col("begin"))).alias("paragraph"),
                 best(F.when(F.col("found"), F.col("likely")).otherwise(UNKNOWN)).alias("family"), F.max("chance").alias("chance"), best("shared").alias("shared"))
            .select("doc_id", "paragraph", "family", "chance", "shared"))
