"""Licence notices: a paragraph classifier names families, and templates confirm them.

Every text is read in passages of 128 words that overlap, so that each notice
stands whole in one of them, however its lines are wrapped. A multinomial
logistic regression on words and word pairs gives every passage a licence
family or the class "unknown". It learns from the notices below, each with
single words left out in turn, alone and within ordinary passages,
and from all passages of texts without a notice alone. How probable a licence must be is
calibrated on all of them too.

Passages that give notice of a licence are then compared with the notices. Each has words that
tell its licence from others; near them must stand all telling words and most
of the rest. Where several notices fit at one place, those that another one includes are
dropped, so "GNU Lesser General Public License" does not count as the GPL too.
Where the classifier is sure of a licence and its family, though no notice confirms it, the family is returned without a notice.
SPDX tags name their licences outright and are read as they stand.

Everything runs on DataFrame functions and Spark's own estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.memo import stored

OVERLAP = 0.7  # share of a notice's distinct words that confirms its family
SURE = 0.95  # probability of any licence from which a family that is likelier than not is named without a notice
LENGTH, STEP = 128, 80  # words in a passage, and from one passage to the next; the longest notice fits into what they share
OTHER = "unknown"

# Notices by licence family (SPDX identifiers). Stars mark the telling words, ^ the one to look for first.
NOTICES = {
    "MIT": [
        "^MIT *License",
        "The ^MIT License (MIT)",
        "Released under the ^MIT License",
        "Permission is ^hereby granted, free of *charge, to any *person obtaining a copy of this software",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to "
        "the warranties of *merchantability, fitness for a particular purpose and ^noninfringement",
    ],
    "Apache-2.0": [
        "^Apache *License 2.0",
        "Licensed under the ^Apache *License, Version 2.0",
        "Unless required by ^applicable *law or *agreed to in *writing, software distributed under the License is distributed on an as is basis",
        "you may not use this file except in ^compliance with the License. You may *obtain a copy of the License at *apache org licenses LICENSE *2.0",
    ],
    "Apache-1.1": ["^Apache *License, Version *1.1", "The ^Apache Software *License, Version *1.1"],
    "MPL-2.0": [
        "^Mozilla *Public License 2.0",
        "^Mozilla *Public License Version 2.0",
        "This Source Code Form is subject to the terms of the ^Mozilla *Public License, v. 2.0",
        "If a copy of the ^MPL was not distributed with this *file, You can *obtain one at mozilla org MPL *2.0",
    ],
    "MPL-1.1": ["^Mozilla *Public License Version *1.1", "The contents of this file are subject to the ^Mozilla *Public License Version *1.1"],
    "BSD-3-Clause": [
        "^BSD *3-*Clause License",
        "Released under the *3-*Clause ^BSD License",
        "*New ^BSD License",
        "^Redistribution and use in source and *binary forms, with or without modification, are permitted",
        "*Neither the name of the copyright holder nor the names of its contributors may be used to ^endorse or *promote products derived from this software",
    ],
    "BSD-2-Clause": ["^BSD *2-*Clause License", "Released under the *2-*Clause ^BSD License", "*Simplified ^BSD License"],
    "CC0-1.0": ["^CC0 *1.0", "Dedicated to the public domain under ^CC0 1.0", "^Creative Commons *Zero"],
    "ISC": [
        "^ISC *License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without *fee is ^hereby granted",
        "The software is provided as is and the *author ^disclaims all *warranties with *regard to this software",
    ],
    "Unlicense": ["This is free and ^unencumbered software released into the public domain", "The ^Unlicense"],
    "BSL-1.0": [
        "^Boost *Software *License",
        "Distributed under the ^Boost *Software *License, Version 1.0",
        "Permission is ^hereby granted, free of *charge, to any *person or *organization obtaining a copy of the software",
    ],
    "Zlib": [
        "^zlib *License",
        "This software is provided 'as-is', without any express or implied warranty. "
        "In no event will the *authors be held liable for any *damages ^arising from the use of this software",
    ],
    "EPL-1.0": ["^Eclipse *Public License *1.0", "made available under the terms of the ^Eclipse *Public License v*1.0"],
    "EPL-2.0": ["^Eclipse *Public License *2.0", "made available under the terms of the ^Eclipse *Public License *2.0"],
    "CDDL-1.0": ["*Common *Development and ^Distribution License"],
    "EUPL-1.2": ["^European *Union *Public Licence"],
    "Artistic-2.0": ["^Artistic *License *2.0"],
    "OFL-1.1": ["^SIL *Open *Font License, Version 1.1"],
    "WTFPL": ["Do *What The ^Fuck You Want To *Public License"],
    # The GPL without a version: any version may be chosen.
    "GPL-1.0-or-later": ["Licensed *under the ^GNU *General *Public License", "Licensed *under the ^GPL"],
}
_GNU = {
    "GPL-2.0": ("*General", "2"), "GPL-3.0": ("*General", "3"), "AGPL-3.0": ("*Affero *General", "3"),
    "LGPL-2.0": ("*Library *General", "2"), "LGPL-2.1": ("*Lesser *General", "2.1"), "LGPL-3.0": ("*Lesser *General", "3"),
}
for _family, (_kind, _version) in _GNU.items():
    _name, _short = f"^GNU {_kind} *Public License", _family.split("-")[0]
    NOTICES[_family] = [
        f"{_name} version *{_version}",
        f"{_name} v*{_version}",
        f"This work is licensed *under the {_name}, version *{_version}",
        f"you can redistribute it and/or modify it *under the terms of the {_name} as published by the Free Software Foundation, either version *{_version} of the License",
        f"^{_short} *{_version}",
        f"^{_short} version *{_version}",
        f"Licensed *under the ^{_short}, version *{_version}",
    ]
_COMMONS = {
    "BY": "*Attribution", "BY-SA": "*Attribution-*ShareAlike", "BY-NC": "*Attribution-*NonCommercial", "BY-ND": "*Attribution-*NoDerivatives",
    "BY-NC-SA": "*Attribution-*NonCommercial-*ShareAlike", "BY-NC-ND": "*Attribution-*NonCommercial-*NoDerivatives",
}
for _code, _name in _COMMONS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_code}-{_version}"] = [
            f"^CC *{_code.replace('-', '-*')} *{_version}",
            f"^Creative Commons {_name} *{_version}",
            f"This work is licensed under a ^Creative Commons {_name} *{_version} International License",
        ]

# Spellings that count as one.
_SPELLINGS = [
    (r"licence", "license"), (r"share[- ]alike", "sharealike"), (r"non[- ]commercial", "noncommercial"),
    (r"no[- ]?deriv(?:ative)?s?(?: works)?(?![a-z])", "noderivatives"), (r"(?:(?<![a-z])|(?<=gpl))v\.? ?(?=[0-9])", " "), (r"(?<=[0-9])\.0(?![0-9.]*[0-9])", ""),
]


def words(text: Column) -> Column:
    """Lower-case words in one spelling; digits joined by points stay together, and 2.0 is 2."""
    text = F.lower(text)
    for pattern, one in _SPELLINGS:
        text = F.regexp_replace(text, pattern, one)
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def notices(spark: SparkSession) -> DataFrame:
    """``family, notice, notice_words, telling, anchor, ahead, room`` of the notices.

    ``anchor`` is the telling word to look for, with ``ahead`` words before it
    in the notice; ``room`` is how many further words may stand on either side.
    """
    rows = [(family, n) for family, known in NOTICES.items() for n in known]
    plain = F.regexp_replace("marked", r"[*^]", "")
    marked = lambda marks: F.flatten(F.transform(F.regexp_extract_all("marked", F.lit(marks + r"([\p{L}\p{N}.]*[\p{L}\p{N}])"), F.lit(1)), words))
    known = spark.createDataFrame(rows, "family string, marked string").select(
        "family", plain.alias("notice"), words(plain).alias("notice_words"), marked(r"[*^]").alias("telling"), marked(r"\^")[0].alias("anchor")
    )
    return known.withColumns({
        "ahead": (F.array_position("notice_words", F.col("anchor")) - 1).cast("int"),
        "room": F.floor(F.size("notice_words") / 4).cast("int"),
    })


def _features(words: Column, known: DataFrame) -> Column:
    """Those of ``words`` that any notice uses, without common words that tell no licence from others."""
    common = StopWordsRemover.loadDefaultStopWords("english")
    used = known.select(F.explode("notice_words").alias("word")).where(~F.col("word").isin(common)).union(known.select(F.explode("telling")))
    used = sorted(r[0] for r in used.distinct().collect())
    return F.filter(words, lambda w: w.isin(used))


def passages(docs: DataFrame, known: DataFrame, key: str, text: str) -> DataFrame:
    """``key, _text, start, line, own, words``: all words of the texts in overlapping passages.

    ``start`` is how many words stand before, ``line`` the line of the first
    word, counted from 0, and ``words`` are those to classify by. ``own`` holds
    each word with its line, in passages with a word by which notices are looked for.
    """
    anchors = F.array(*[F.lit(r[0]) for r in known.select("anchor").distinct().collect()])
    lines = F.transform(F.split(F.col(text), "\n"), lambda t, i: F.transform(words(t), lambda w: F.struct(w.alias("word"), i.alias("line"))))
    split = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(text).alias("_text"), F.flatten(lines).alias("_words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - 1 - (LENGTH - STEP), F.lit(0)), F.lit(STEP))
    cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("_words", s + 1, F.lit(LENGTH)).alias("own")))
    read = split.select("key", "_text", F.inline(cut)).where(F.size("own") > 0).withColumn("words", _features(F.col("own.word"), known))
    own = F.when(F.arrays_overlap("words", anchors), F.col("own"))
    return read.select("key", "_text", "start", F.col("own")[0]["line"].alias("line"), own.alias("own"), "words")


def confirm(read: DataFrame, known: DataFrame, overlap: float = OVERLAP, probability: Column | None = None) -> DataFrame:
    """``key, _text, line, family, overlap, notice, probability`` for every notice in the passages.

    ``line`` is the line of the telling word looked for first. ``probability``
    may refer to the passage's columns and to ``family``.
    """
    rows = known.select("anchor", F.size("notice_words").alias("n"), "room").collect()
    anchors, reach = sorted({r.anchor for r in rows}), max(r.n + r.room for r in rows)
    places = F.filter(F.transform("own", lambda w, i: F.when(w["word"].isin(anchors), i + 1)), lambda i: i.isNotNull())
    first = lambda at: F.greatest(at - reach, F.lit(1))
    around = F.transform(places, lambda at: F.struct(
        (F.col("start") + at).alias("at"), F.element_at("own", at).alias("anchored"), (at - first(at)).alias("before"),
        F.slice("own", first(at), F.lit(2 * reach + 1)).alias("around"),
    ))
    found = read.where("own is not null").select(*[c for c in read.columns if c not in ("own", "words", "line")], F.inline(around))
    begin = F.greatest(F.col("before") - F.col("ahead") - F.col("room"), F.lit(0))
    end = F.col("before") - F.col("ahead") + F.size("notice_words") + F.col("room")
    share = F.size(F.array_intersect("notice_words", "near")) / F.size(F.array_distinct("notice_words"))
    near = F.transform(F.slice("around", begin + 1, end - begin), lambda w: w["word"])
    # A few hundred notices.
    compared = found.join(F.broadcast(known), F.col("anchored.word") == F.col("anchor")).withColumn("near", near)
    fitting = compared.where(F.size(F.array_except("telling", "near")) == 0).withColumn("overlap", share).where(F.col("overlap") >= overlap)
    one = F.struct("family", "overlap", "notice", (F.lit(None).cast("double") if probability is None else probability).alias("probability"), "telling")
    # Passages overlap: the one that holds more of a notice decides.
    at_place = fitting.groupBy("key", "_text", "at", F.col("anchored.line").alias("line")).agg(F.collect_list(one).alias("all"))
    included = lambda a, b: (F.size(F.array_except(a["telling"], b["telling"])) == 0) & (F.size(a["telling"]) < F.size(b["telling"]))
    widest = F.filter("all", lambda a: ~F.exists("all", lambda b: included(a, b)))
    return at_place.select("key", "_text", "line", F.inline(widest)).drop("telling")


def tagged(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, line, family, overlap, notice`` for every licence that an SPDX tag lists, up to the end of its line."""
    tag = r"(?i)SPDX-License-Identifier:(.*)"
    lines = docs.where(F.col(text).rlike(tag)).select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("line", "own"))
    ids = F.regexp_extract_all(F.lower(F.regexp_extract("own", tag, 1)), F.lit(r"[a-z0-9.+-]+"), F.lit(0))
    # "-only", "-or-later" and "+" tell which versions apply, not which licence.
    both = F.flatten(F.transform(ids, lambda i: F.array(i, F.regexp_replace(i, r"(?:-only|-or-later|\+)$", ""))))
    listed = lines.select("key", "line", F.explode(F.array_distinct(both)).alias("id"))
    families = F.create_map(*[F.lit(v) for family in NOTICES for v in (family.lower(), family)])
    named = listed.withColumn("family", F.try_element_at(families, "id")).where("family IS NOT NULL")
    notice = F.concat(F.lit("SPDX-License-Identifier: "), "family")
    return named.select("key", "line", "family", F.lit(1.0).alias("overlap"), notice.alias("notice"))


def _ordinary(read: DataFrame, known: DataFrame) -> DataFrame:
    """``words, n``: the words of all passages from texts without a confirmed notice, and how many passages have them."""
    plain = read.join(confirm(read, known).select("key", "_text").distinct(), ["key", "_text"], "left_anti")
    return plain.groupBy("words").agg(F.count(F.lit(1)).alias("n"))


def train(read: DataFrame, known: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """Fit the classifier on all passages; returns it with its families in order and the calibrated least probability of a licence."""
    spark = read.sparkSession
    families = [OTHER, *NOTICES]
    ordinary = stored(_ordinary(read, known), "ordinary-passages")
    whole = known.select("family", "notice_words", F.explode(F.sequence(F.lit(0), F.size("notice_words"))).alias("_left_out"))
    left = F.filter("notice_words", lambda w, i: i + 1 != F.col("_left_out"))
    noisy = [tuple(r) for r in whole.select("family", _features(left, known)).collect()]
    noisy = spark.createDataFrame([(i, *r) for i, r in enumerate(noisy)], "_slot long, family string, words array<string>").persist()
    # Every ordinary passage takes in a notice; where there are few, each takes several in turn, so that all notices have their place.
    notices, distinct, total = noisy.count(), max(ordinary.count(), 1), ordinary.agg(F.sum("n")).first()[0] or 1
    turns = -(-notices // distinct)
    slot = F.pmod(F.xxhash64("words") % notices + F.col("_turn") * distinct, F.lit(notices))
    around = ordinary.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))).select(F.col("words").alias("_before"), "n", slot.alias("_slot"))
    within = around.join(F.broadcast(noisy), "_slot").select("family", F.concat("_before", "words").alias("words"), (F.col("n") * notices / total / turns).alias("weight"))
    # Talk about licences that names none.
    talk = ["The driver lost the license", "All rights reserved", "Copyright 2020 by the authors", "Version 2.0 of the work", "A public license for the general public"]
    vague = spark.createDataFrame([(t,) for t in talk], "text string").select(_features(words(F.col("text")), known).alias("words"), F.lit(1.0).alias("weight"))
    # However large the corpus, ordinary passages weigh no more than the notices.
    other = ordinary.select("words", (F.col("n") * min(1.0, notices / total)).alias("weight")).unionByName(vague).withColumn("family", F.lit(OTHER))
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = noisy.select("family", "words", F.lit(1.0).alias("weight")).unionByName(within).unionByName(other).withColumn("label", label.cast("double"))
    vectors = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        CountVectorizer(inputCol="words", outputCol="word_vector", binary=True, minDF=2),
        CountVectorizer(inputCol="pairs", outputCol="pair_vector", binary=True, minDF=2),
        VectorAssembler(inputCols=["word_vector", "pair_vector"], outputCol="features"),
    ]).fit(noisy)
    regression = LogisticRegression(family="multinomial", maxIter=30, regParam=0.001, standardization=False, weightCol="weight")
    model = PipelineModel([*vectors.stages, regression.fit(vectors.transform(rows).select("features", "label", "weight"))])
    # Four digits, so that counts of each value suffice.
    licence = F.round(1 - vector_to_array("probability")[0], 4)
    highest = model.transform(ordinary).agg(F.percentile(licence, 0.999, F.col("n"))).first()[0]
    noisy.unpersist()
    return model, families, min(0.9, max(0.5, highest or 0.0))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", overlap: float = OVERLAP, ordinary: DataFrame | None = None) -> DataFrame:
    """``key, line, family, probability, overlap, notice`` for each line and licence family it gives notice of.

    ``line`` counts the lines of the text from 0. ``probability`` is the
    classifier's for the family, null for SPDX tags. Where it alone names the
    family, ``overlap`` and ``notice`` are null and ``line`` is the first of the passage;
    such rows are left out for texts with a confirmed notice. ``ordinary`` has
    other documents to learn ordinary passages from, with the same columns. Null and
    empty texts hold none, and rows that repeat a key and text count once.
    """
    spark = docs.sparkSession
    known = notices(spark).persist()
    read = stored(passages(docs, known, key, text), "passages")
    model, families, least = train(read if ordinary is None else stored(passages(ordinary, known, key, text), "passages"), known)
    scored = model.transform(read).withColumn("_p", vector_to_array("probability"))
    named = stored(scored.where(1 - F.col("_p")[0] >= least).select("key", "_text", "start", "line", "own", "_p"), "licence-passages")
    all_families = F.array(*map(F.lit, families))
    own = F.element_at("_p", F.array_position(all_families, F.col("family")).cast("int"))
    confirmed = confirm(named, known, overlap, own)
    highest = F.array_max(F.slice("_p", 2, len(NOTICES)))
    alone = (
        named.where((1 - F.col("_p")[0] >= SURE) & (highest > 0.5))
        .join(confirmed.select("key", "_text").distinct(), ["key", "_text"], "left_anti")
        .select("key", "line", F.element_at(all_families, F.array_position("_p", highest).cast("int")).alias("family"), highest.alias("probability"))
    )
    found = confirmed.select("key", "line", "family", "overlap", "notice", "probability")
    found = found.unionByName(tagged(docs, key, text), allowMissingColumns=True).unionByName(alone, allowMissingColumns=True)
    closest = found.groupBy("key", "line", "family").agg(F.max(F.struct("overlap", "probability", "notice")).alias("closest"))
    return closest.select(F.col("key").alias(key), "line", "family", "closest.probability", "closest.overlap", "closest.notice")
