"""Toxicity, quality, licences, archives, shards and the whole pipeline; example texts are invented for these tests."""

from __future__ import annotations

import hashlib
from base64 import b32encode

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import licences, plans, quality, sharding, toxicity, warc
from quarry.session import work_path


def test_toxic_words_are_tagged_with_offsets(spark):
    rng = np.random.default_rng(6)
    common = [f"word{i}" for i in range(80)]
    docs = [" ".join(rng.choice(common, 40)) for _ in range(300)]
    rows = [(f"{d[:60]} grumblefoo {d[60:]}" if i % 5 == 0 else d, int(i % 5 == 0)) for i, d in enumerate(docs)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["word1 Grumblefoo word2", "word1 word2 word3", "", None]
    found = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), model).orderBy("id").collect()
    assert found[0].score > 0.7 and [(s.start, s.end) for s in found[0].toxic_spans] == [(6, 16)]
    assert found[1].score < 0.3 and [r.score for r in found[2:]] == [0, 0]


def test_held_out_toxicity_accuracy(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = plans.score_toxicity(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.97


def test_rule_counts():
    memo = quality._Words()
    text = "a b c a b c d\n\nx | y\nx | y\n \nq"
    assert quality.rule_counts(text, quality._numbers(memo, text)) == (14, 14, 2, 1, 12)
    assert quality.rule_counts(None, quality._numbers(memo, None)) == (0, 0, 0, 0, 0)


def test_licences_are_named_and_talk_about_them_is_not(spark):
    texts = ["x y\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "He lost his driving license.", "", None]
    texts += [f"ordinary text number {i}\nand more of it" for i in range(60)]
    found = licences.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == {(0, 1, "MIT"), (1, 0, "Apache-2.0")}


def test_licence_titles_tags_and_wrapped_headers_are_found(spark):
    gpl = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    )
    want = {
        "MIT License": "MIT", "The MIT License (MIT)": "MIT", "// SPDX-License-Identifier: MIT": "MIT", "BSD 3-Clause License": "BSD-3-Clause",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": "AGPL-3.0", gpl: "GPL-3.0", gpl.replace("General", "Lesser General"): "LGPL-3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0", "CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0", "GPLv2": "GPL-2.0",
        "Licensed under the GNU General Public License": "GPL-1.0-or-later", "Licensed under the Apache\nLicense, Version 2.0": "Apache-2.0",
        "the mit in german text": None, "Apache helicopters of version 2.0": None, "a gnu in the general public": None,
    }
    texts = [*want, *(f"ordinary text number {i}\nand more of it" for i in range(60))]
    found = licences.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(i, family) for i, family in enumerate(want.values()) if family]


def test_every_licence_of_a_line_is_named(spark):
    texts = ["Released under the MIT License. Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: GPL-2.0-or-later OR Apache-2.0"]
    listed = ["GPL-3.0-only", "Apache-2.0", "BSD-3-Clause", "MPL-1.1", "ISC", "CC-BY-4.0", "EPL-2.0"]
    texts.append("# SPDX-License-Identifier: (" + " OR ".join(listed) + ")")
    texts += [f"ordinary text number {i}\nand more of it" for i in range(60)]
    found = licences.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = {(0, "MIT"), (0, "Apache-2.0"), (1, "GPL-2.0"), (1, "Apache-2.0")}
    assert {(r.doc_id, r.family) for r in found} == want | {(2, family.removesuffix("-only")) for family in listed}


def test_licence_paragraphs_are_classified_wherever_they_stand(spark):
    filler = " ".join(f"plain{i % 50}" for i in range(5000))
    terms = "Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an AS IS basis."
    reworded = "Unless required by applicable rules, software distributed under the License is distributed on an AS IS basis."
    texts = [f"{filler}\n{terms}\n{filler}", reworded, filler, terms, terms]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, terms), (None, None)]
    ordinary = [(i, f"ordinary text number {i} of the software and the work\nis on a list to read") for i in range(60)]
    schema = "doc_id long, text string"
    found = licences.find(spark.createDataFrame(rows, schema), ordinary=spark.createDataFrame(ordinary, schema))
    got = sorted((r.doc_id, r.line, r.family, r.notice is not None) for r in found.collect())
    assert got == [(0, 1, "Apache-2.0", True), (1, 0, "Apache-2.0", False), (3, 0, "Apache-2.0", True), (4, 0, "Apache-2.0", True)]


def test_the_licence_classifier_learns_from_all_texts(spark):
    known = licences.notices(spark)
    texts = ["software " * 300, "MIT License", *["a public work"] * 5000]
    read = licences.passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known, "doc_id", "text")
    got = {tuple(r.words): r.n for r in licences._ordinary(read, known).collect()}
    assert got == {("software",) * 128: 3, ("software",) * 60: 1, ("public", "work"): 5000}


def test_licences_of_an_empty_table(spark):
    assert licences.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/ä b", "same"), (2, None, "same"), (3, "http://c", "é\r\n\r\nWARC/1.1"), (4, "http://d", None), (5, "http://e", "")]
    root = work_path(spark, "warc-test")
    index = warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), root)
    got = {r.page_id: r for r in warc.read(index, root).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None),
    }
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i].payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload is None or bytes(got[i].payload) == payload


def test_pages_of_a_frequent_payload_are_shared_by_many_tasks(spark, monkeypatch):
    pages = spark.range(4000).select(
        F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.when(F.col("id") % 2 == 0, "same").otherwise(F.col("id").cast("string")).alias("html")
    )
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        marked = warc.mark_revisits(pages).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.page_id: r["first"] for r in marked} == {i: 3998 if i % 2 == 0 and i != 3998 else None for i in range(4000)}
    assert np.bincount([r.task for r in marked]).max() < 2000
    monkeypatch.setattr(warc, "TASK_BYTES", 100_000)
    root = work_path(spark, "warc-test")
    back = warc.read(warc.write(pages, root), root).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in back) == 4000 and max(r["count"] for r in back) < 2000


def test_shards_are_contiguous_gapless_and_even(spark):
    rows = spark.range(0, 1000, 1, 7).withColumn("n", F.col("id") % 13 + 1)
    got = sharding.balanced_shards(rows, F.col("n"), 8).orderBy("id").collect()
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    for shard in range(8):
        own = [r for r in got if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in got) / 8) <= 13


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
