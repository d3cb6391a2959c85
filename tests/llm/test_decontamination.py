"""Test-set passages in documents; all texts are invented for these tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quarry.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    """Hit word numbers and items found, by comparing every window with every place."""
    own, hit, found = split(text), set(), set()
    for item, item_text in items:
        words = split(item_text)
        k = min(10, len(words))
        for i in range(len(words) - k + 1) if k else ():
            for j in range(len(own) - k + 1):
                if own[j : j + k] == words[i : i + k]:
                    hit.update(range(j, j + k))
                    found.add(item)
    return len(own), hit, found


def made_up(seed=3):
    rng = random.Random(seed)
    vocabulary = ["Ab", "cd", "Éf", "éf", "g1", "h", "中文", "𝒳y"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, text(rng.choice([0, 2, 6, 12, 25]))) for i in range(12)] + [(50, None), (51, "..."), (3, "Ab ab AB cd")]
    docs = [(i, text(rng.choice([0, 3, 9, 10, 60, 200])) + (rng.choice(items)[1] or "") + text(5)) for i in range(60)]
    return docs + [(100, None), (101, ""), (102, "?!"), (103, docs[5][1]), (5, docs[5][1]), (None, docs[6][1]), (7, "x " * 30_000)], items


def test_spans_and_items_equal_brute_force(spark):
    docs, items = made_up()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("words", F.lit("mine"))
    got = dc.find(frame.repartition(3), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = []
    for doc, text in docs:
        n, hit, found = brute_force(text, items)
        want.append((str(doc), n, sorted(hit), sorted(found)))
    have = [(str(r.doc_id), r.n_words, sorted(i for s in r.spans for i in range(s["from"], s["to"])), sorted(r["items"])) for r in got]
    assert sorted(have) == sorted(want)


def test_several_scans_find_the_same(spark, monkeypatch):
    docs, items = made_up(5)
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")

    def rows():
        return sorted((str(r.doc_id), r.n_words, sorted(r.spans), sorted(r["items"])) for r in dc.find(*frames).collect())

    once = rows()
    monkeypatch.setattr(dc, "KEYS_PER_SCAN", 40)
    assert rows() == once


def test_documents_or_spans_are_removed(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"Before, {passage.upper()}; after.", "a"), (2, "nothing here.", "b"), (3, None, "c"), (4, passage, "d")], "doc_id long, text string, spans string"
    )
    found = dc.find(docs, spark.createDataFrame([(9, passage)], "item_id long, text string"))
    assert {r.doc_id for r in dc.drop_documents(docs, found).collect()} == {2, 3}
    cut = dc.cut_spans(docs, found)
    assert cut.columns == docs.columns
    assert {(r.doc_id, r.text, r.spans) for r in cut.collect()} == {(1, "Before; after.", "a"), (2, "nothing here.", "b"), (3, None, "c"), (4, "", "d")}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans, r["items"]) for r in dc.find(docs, items).collect()] == [(2, [], [])]
    assert dc.find(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
