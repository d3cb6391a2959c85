"""Text quality: counts behind fixed rules, and a likelihood ratio between trusted and ordinary text.

Two multinomials over hashed token n-grams are counted, one from documents
known to be good and one from the whole corpus. A document's score is the mean
logarithm of the ratio between their probabilities over its n-grams, so that
long and short documents are judged alike. Text that resembles the trusted
documents scores around zero; markup, symbol noise and shouting, which they
lack, score far below it. Every document is compared with the same threshold.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.memo import light_slices
from quarry.session import ship_package

BUCKETS = 1 << 16
THRESHOLD = -0.5
MEMO_WORDS = 150_000
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_OTHER_SPACES = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_WORD = re.compile(r"[^ \t-\r]+")
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def split_words(text: str | None) -> list[str]:
    """Runs of characters other than ASCII white space."""
    if not text:
        return []
    return _WORD.findall(text) if _OTHER_SPACES.search(text) else text.split()


class _Words(dict):
    """Numbers words and keeps the hashes of each one's tokens."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes, self.ends = array("q"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.hashes.extend(crc32(t.encode("utf-8", "replace")) for t in _TOKEN.findall(word))
        self.ends.append(len(self.hashes))
        self[word] = number = len(self)
        return number

    def ngrams(self, numbers: np.ndarray) -> np.ndarray:
        """Buckets of the tokens of a word sequence and of their adjacent pairs."""
        if not len(numbers):
            return np.empty(0, np.int64)
        ends, hashes = np.frombuffer(self.ends, np.int64), np.frombuffer(self.hashes, np.int64)
        sizes = ends[numbers + 1] - ends[numbers]
        until = np.cumsum(sizes)
        tokens = hashes[np.repeat(ends[numbers + 1] - until, sizes) + np.arange(sizes.sum())]
        pairs = (tokens[:-1] * 0x9E3779B1 + tokens[1:] * 0x85EBCA6B) >> 13
        return np.concatenate([tokens, pairs]) % BUCKETS


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a window of three which occurs at least twice in the text."""
    if len(numbers) < 4:
        return 0
    rows = numbers.astype(np.int64)
    if rows.max() < 1 << 21:
        windows = (rows[:-2] << 42) | (rows[1:-1] << 21) | rows[2:]
    else:
        windows = np.unique(np.stack([rows[:-2], rows[1:-1], rows[2:]], 1), axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(rows), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def rule_counts(text: str | None, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """The counts named in ``STATS``, for a text and the numbers of its words."""
    text = text or ""
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if line in seen:
            duplicates += 1
        elif line.strip(SPACES):
            seen.add(line)
    chars = len(text) - sum(map(text.count, SPACES))
    return len(words), chars, sum(map(text.count, SYMBOLS)), duplicates, repeated_words(words)


def _numbers(memo: _Words, text: str | None) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(memo.__getitem__, words), np.int64, len(words))


def fit(docs: DataFrame, trusted: Column, text: str = "text") -> np.ndarray:
    """Log ratio of trusted to corpus-wide probability per n-gram bucket, counted over all of ``docs``.

    ``trusted`` marks the rows known to be good; null marks none. Without
    trusted text every ratio is zero.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, memo = np.zeros((2, BUCKETS), np.int64), _Words()
        for batch in light_slices(batches, 0):
            for value, good in zip(batch.column(0), batch.column(1).to_pylist()):
                if len(memo) > MEMO_WORDS:
                    memo = _Words()
                found = memo_counts(memo, value.as_py())
                counts[0] += found
                if good:
                    counts[1] += found
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "corpus": counts[0][used], "trusted": counts[1][used]})

    def memo_counts(memo: _Words, value: str | None) -> np.ndarray:
        return np.bincount(memo.ngrams(_numbers(memo, value)), minlength=BUCKETS)

    rows = (
        docs.select(F.col(text), F.coalesce(trusted, F.lit(False)))
        .mapInArrow(count, "bucket int, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"]] = rows["corpus"], rows["trusted"]
    if not counts[1].any():
        return np.zeros(BUCKETS)
    corpus, good = (counts + 1) / (counts.sum(1, keepdims=True) + BUCKETS)
    return np.log(good / corpus)


def score(docs: DataFrame, ratios: np.ndarray, text: str = "text", name: str = "llr") -> DataFrame:
    """``docs`` with the counts of ``STATS`` and the mean log ratio ``name`` of each text, 0 for a text without tokens.

    Null texts count as empty. Columns that already have these names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(*STATS, name)
    at = kept.columns.index(text)
    ratios = ratios.astype(np.float32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Words()
        for batch in light_slices(batches, at):
            stats, means = [], []
            for value in batch.column(at):
                if len(memo) > MEMO_WORDS:
                    memo = _Words()
                value = value.as_py()
                words = _numbers(memo, value)
                stats.append(rule_counts(value, words))
                found = memo.ngrams(words)
                means.append(float(ratios[found].mean(dtype=np.float64)) if len(found) else 0.0)
            counts = np.array(stats, np.int64).reshape(-1, len(STATS)).T
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, counts), pa.array(means, pa.float64())], [*batch.schema.names, *STATS, name])

    added = {**{s: F.lit(None).cast("long") for s in STATS}, name: F.lit(None).cast("double")}
    return kept.mapInArrow(run, kept.withColumns(added).schema)


def base_failed() -> Column:
    """Whether a scored document is too short or mostly repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
