"""Near-duplicates and repeated passages against brute force, on texts and vectors invented here."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import ngram_join, passages, plans, vectors


def classes(linked: list[set[int]]) -> list[int]:
    label = list(range(len(linked)))
    for i in range(len(linked)):
        stack = [i]
        while stack:
            for j in linked[stack.pop()]:
                if label[j] > label[i]:
                    label[j] = label[i]
                    stack.append(j)
    return label


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)  # large groups then span several cells
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    docs = ["", None, " .. ", "a b", "a b", "A  b!"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 40, 200]))
        for _ in range(rng.choice([1, 2, 5, 30])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs.append(" ".join(words))
    rows = ngram_join.join(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(5)).collect()
    shingler = ngram_join.Shingler(5)
    sets = [set(shingler.shingles(t).tolist()) for t in docs]
    linked = [{j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    want = {i: (len(n), c) for i, (n, c) in enumerate(zip(linked, classes(linked)))}
    assert {r.doc_id: (r.n_links, r.class_id) for r in rows} == want


def test_copies_without_a_key_belong_to_the_class_of_the_others(spark):
    base = " ".join(f"w{i}" for i in range(100))
    near, alone = base.replace("w99", "other"), " ".join(f"v{i}" for i in range(9))
    rows = [(None, base), (4, base), (5, base), (3, near), (None, alone), (None, alone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.join(docs).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.class_id or 0) for r in got) == [(0, 1, 0), (0, 1, 0), (0, 3, 3), (3, 3, 3), (4, 3, 3), (5, 3, 3)]
    assert {tuple(r) for r in plans.drop_similar(spark, docs, "").collect()} == {(3, near), (None, alone)}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 24))
    rows = [(i, (centres[i % 20] + rng.normal(size=24) * 0.05).tolist(), i % 3) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 0), (302, rows[0][1], None), (303, None, 0), (304, [0.0] * 24, 0), (305, [float("nan")] * 24, 0)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), "vec_id", "embedding", "label")
    unit = [None if v is None or not np.isfinite(v).all() or not any(v) or label is None else np.float32(v).astype(float) for _, v, label in rows]
    unit = [None if v is None else v / np.linalg.norm(v) for v in unit]
    linked = [
        {j for j, b in enumerate(unit) if i != j and a is not None and b is not None and rows[i][2] == rows[j][2] and a @ b >= 0.98}
        for i, a in enumerate(unit)
    ]
    want = {i: (len(n), c, c == i) for i, (n, c) in enumerate(zip(linked, classes(linked)))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == want


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    shared = ["".join(rng.choices("abcdé ", k=rng.choice([60, 95, 100, 130, 400]))) for _ in range(12)]
    docs = ["a" * 350, "ab" * 200, "a" * 120, "", None, "\0" * 230, "x" * 99 + "y" + "x" * 99]
    for _ in range(200):
        parts = [rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choices("abcdéfgh ", k=rng.randint(0, 120))) for _ in range(rng.randint(0, 6))]
        docs.append("".join(parts))
    docs += docs[10:13]
    seen, want = set(), {}
    for i, text in enumerate(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(data[a : a + 100])
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    rows = passages.cut_repeats(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(6)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == want


def test_only_characters_cut_in_half_go_with_a_passage(spark):
    # Made-up texts with replacement characters; é and ĩ end in the same byte.
    shared = "".join(random.Random(8).choices("abcdefgh ", k=120))
    texts = ["é" + shared, f"a \ufffd€ĩ{shared}\ufffd b", "clean \ufffd text", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in plans.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: texts[0], 1: "a \ufffd€\ufffd b", 2: texts[2], 3: ""}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.join(docs).collect() == []
    assert passages.cut_repeats(docs).collect() == []
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(rows, "vec_id", "embedding", "label").collect() == []


def test_bands_with_the_same_members_are_compared_once(spark):
    rows = [(1, [10, 11, 12, 13]), (2, [10, 11, 12, 14]), (3, [10, 15, 16, 14]), (4, [17, 18, 19, 20])]
    met = ngram_join.meetings(spark.createDataFrame(rows, "node long, bands array<long>")).collect()
    assert sorted((r.band, r.node) for r in met) == [(10, 1), (10, 2), (10, 3), (11, 1), (11, 2), (14, 2), (14, 3)]
