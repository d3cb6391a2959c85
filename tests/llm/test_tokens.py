"""Encoding and packing against the tokenizers library, on stored texts and on odd strings invented here."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe, packing

ODD = ["", None, "<|endoftext|>x <|endoftext|> <|startoftext|>Y", "it's WE'LL don't 'S", "ΑΣ ΣΑΣ", " \x1c\x85 ½²Ⅷ١٣中文 İıǅﬁ", "a" * 3000, "  \n\n x"]


def vocab(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rng = random.Random(1)
    letters = "aAbBéÉİσςß ½²中́  \x85'stdre!?<|>_\x00"
    made = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(200)]
    return ODD + made + [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").limit(100).collect()]


def test_ids_and_decoded_text_equal_the_library(spark, texts):
    path = vocab("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path, lexicon_words=300), path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_knows_its_words_and_no_others(tmp_path):
    entries = {"and": [1], "band": [2, 3], "bands": [2, 4], "sand": [5], "é": [6, 7, 8]}
    bpe.compile_lexicon(entries, str(tmp_path / "lexicon"))
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    rows = lexicon.rows([*entries, "an", "bandsaw", "", "x"])
    assert [lexicon.ids[lexicon.ends[r] : lexicon.ends[r + 1]].tolist() for r in rows[:5]] == list(entries.values())
    assert rows[5:].tolist() == [-1] * 4


def test_empty_lexicon_and_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, vocab("word_bpe_49k.json")).collect() == []
    assert packing.pack(packing.pieces(docs, vocab("byte_bpe_50k.json"), 64, 2), 64).collect() == []


def test_packed_pieces_hold_every_token_once(spark, texts):
    path, size = vocab("byte_bpe_50k.json"), 128
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack(packing.pieces(docs, path, size, end_id=2), size).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == size for r in own[1:])
    for held in by_sequence.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size


def test_plans_use_every_piece_and_few_sequences():
    rng = np.random.default_rng(2)
    for n in (1, 7, 300, 20_000):
        lengths = rng.integers(1, 1025, n)
        plan = packing.plan(Counter(lengths.tolist()), 1024)
        used = Counter()
        for held, times in plan:
            assert sum(held) <= 1024
            for length in held:
                used[length] += times
        assert used == Counter(lengths.tolist())
        least = max(-(-int(lengths.sum()) // 1024), int((lengths > 512).sum()))
        assert sum(times for _, times in plan) <= least * 1.03 + 1


def test_sequences_of_many_short_pieces_are_filled():
    lengths = Counter(np.random.default_rng(7).integers(150, 250, 20_000).tolist())
    plan = packing.plan(lengths, 1024)
    used = Counter()
    for held, times in plan:
        assert sum(held) <= 1024
        used.update({length: times * n for length, n in Counter(held).items()})
    assert used == lengths
    assert sum(times for _, times in plan) <= 1.01 * sum(length * n for length, n in lengths.items()) / 1024


def test_fillings_are_all_undominated_sets():
    have = {2: 2, 3: 1, 5: 1}
    assert [f for f in packing.fillings(have, 7) if f] == [(2, 5)]
    assert next(packing.fillings({2: 2, 3: 1}, 7)) == (2, 2, 3)
