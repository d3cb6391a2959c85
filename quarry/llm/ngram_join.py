"""Similarity join of documents on their word n-grams, with Bayesian pruning of candidates.

Documents are sets of word n-grams and match if the Jaccard similarity of their
sets reaches a threshold. Equal sets are handled as one. The others become
candidates if they agree on a band of MinHash values; 25 bands of 5 let a pair
at a similarity of 0.8 slip through with a probability of about 5 in 100,000.

Candidates are compared a few MinHash values at a time. After each step, the
values that agree so far give the posterior distribution of the similarity, and
a pair is dropped once reaching the threshold is less likely than a tolerance.
What survives connects the documents into clusters, and inside a cluster all
pairs are verified on their exact sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quarry.llm.clusters import across, cells, components, each_cell, roots
from quarry.llm.memo import stored
from quarry.session import ship_package

BANDS, ROWS = 25, 5
STEP = 25  # MinHash values compared before each decision
TOLERANCE = 1e-4
BLOCK = 1024
MEMO_WORDS = 150_000
_WORD = re.compile(r"\w+")
_SEEDS = np.random.default_rng(11).integers(1, 1 << 62, (2, BANDS * ROWS), np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Turns texts into sorted arrays of hashed word n-grams, case and punctuation aside."""

    def __init__(self, size: int):
        self.size, self.words = size, {}

    def _hash(self, word: str) -> int:
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
        self.words[word] = value = xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct n-grams; a text of fewer words is one n-gram, a text without words has none."""
        words = _WORD.findall(text.lower()) if text else []
        if not words:
            return np.empty(0, np.uint64)
        known = self.words.get
        codes = np.array([known(w) or self._hash(w) for w in words], np.uint64)
        width = min(self.size, len(codes))
        grams = np.full(len(codes) - width + 1, width, np.uint64)
        for i in range(width):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i : len(codes) - width + 1 + i]
        return np.unique(_mix(grams))


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(_mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, as 32-bit numbers."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint64)
    for part in np.array_split(shingles, len(shingles) // 4096 + 1):
        least = np.minimum(least, ((part * _SEEDS[0][:, None] + _SEEDS[1][:, None]) >> np.uint64(32)).min(1))
    return least.astype(np.uint32)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = _mix(keys ^ (column + (keys << np.uint64(32))))
    return keys.astype(np.int64)


@cache
def least_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Fewest agreeing values out of ``compared`` that keep a pair in the race.

    With a uniform prior, ``m`` agreements give the posterior Beta(m + 1, n - m + 1),
    whose upper tail is a binomial sum.
    """
    n, tail = compared + 1, 0.0
    for m in range(compared + 1):
        tail += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if tail >= tolerance:
            return m
    return compared


def surviving_roots(signatures: np.ndarray, threshold: float) -> np.ndarray:
    """Join rows whose signatures pass every step; pairs already joined are not compared again."""
    root = np.arange(len(signatures))
    for i in range(len(signatures) - 1):
        others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        agreed = np.zeros(len(others), np.int64)
        for start in range(0, signatures.shape[1], STEP):
            if not len(others):
                break
            agreed += (signatures[others, start : start + STEP] == signatures[i, start : start + STEP]).sum(1)
            stay = agreed >= least_matches(min(start + STEP, signatures.shape[1]), threshold)
            others, agreed = others[stay], agreed[stay]
        if len(others):
            joined = np.union1d(root[others], root[i])
            root[np.isin(root, joined)] = joined[0]
            if not root.any():
                break
    return root


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    shared = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single document add nothing but to its own size.
    common = np.flatnonzero(count > 1)
    place = np.full(len(values), -1)
    place[common] = np.arange(len(common))
    column = place[column]
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0) :]
    for start in range(0, len(common), 4096):
        a, b = np.searchsorted(column[order], [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[order[a:b]], column[order[a:b]] - start] = 1
        shared += part @ part.T
    return shared


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs reach the threshold exactly."""
    sizes = np.array([len(s) for s in sets])
    shared = overlaps(sets).astype(np.float64)
    linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(linked, False)
    return linked


def meetings(sets: DataFrame) -> DataFrame:
    """``band, node`` for the sets that share a band with others; bands with the same members count once.

    Near copies agree on most of their bands, and comparing the same sets again finds nothing new.
    """
    places = sets.select("node", F.explode("bands").alias("band"))
    members = [F.min("node").alias("lo"), F.max("node").alias("hi"), F.count(F.lit(1)).alias("n")]
    members += [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    shared = places.groupBy("band").agg(*members).where("lo < hi")
    once = shared.groupBy(*[c for c in shared.columns if c != "band"]).agg(F.min("band").alias("band"))
    return places.join(once.select("band"), "band", "left_semi")


def join(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_links, class_id`` for every row of ``docs``.

    ``n_links`` counts the other rows whose similarity reaches ``threshold``,
    equal texts included; ``class_id`` is the smallest key reachable over such
    links. Texts without words, null ones too, match nothing.
    """
    return classes(docs, threshold, size, key, text).select(key, "n_links", "class_id")


def classes(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The result of :func:`join` with ``text_hash`` and ``is_first``.

    ``is_first`` marks the row of each class with the smallest key, rows
    without a key coming last, and its exact copies with the same key.
    """
    spark = docs.sparkSession
    ship_package(spark)
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            nodes, bands, signatures = [], [], []
            for value in batch.column(1):
                found = shingler.shingles(value.as_py())
                signature = minhashes(found) if len(found) else None
                nodes.append(set_id(found) if len(found) else None)
                bands.append(band_keys(signature) if len(found) else None)
                signatures.append(signature.astype(np.uint16).tobytes() if len(found) else None)
            columns = [pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["key", "text_hash", "node", "bands", "signature"])

    signed = own.mapInArrow(sign, f"key {own.schema['key'].dataType.simpleString()}, text_hash long, node long, bands array<long>, signature binary")
    signed = stored(signed, "signatures")
    # Nulls come first in Spark's order, but a row with a key is to stand for its copies.
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash", "bands", "signature")).alias("first")
    distinct = stored(signed.where("node is not null").groupBy("node").agg(first, F.count(F.lit(1)).alias("copies")).select("node", "copies", "first.*"), "sets")
    sets = distinct.select("node", "no_key", "key", "text_hash", "copies")
    met = stored(meetings(distinct), "meetings")

    def connect(cell: pa.Table) -> pa.RecordBatch | None:
        nodes = cell.column("node").to_numpy()
        signatures = np.frombuffer(b"".join(cell.column("signature").to_pylist()), np.uint16).reshape(len(nodes), -1)
        root = surviving_roots(signatures, threshold)
        leaf = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[leaf]), pa.array(nodes[root[leaf]])], ["a", "b"]) if len(leaf) else None

    candidates = cells(met, "band", "node", 4 * BLOCK, distinct.select("node", "signature"))
    labels = stored(components(stored(candidates.mapInArrow(lambda b: each_cell(b, connect), "a long, b long"), "candidates")), "clusters")

    def verify(cell: pa.Table) -> pa.RecordBatch | None:
        shingler = Shingler(size)
        found = [shingler.shingles(t) for t in cell.column("text").to_pylist()]
        nodes = cell.column("node").to_numpy()
        # Another text may have the same hash.
        real = np.array([len(s) > 0 and set_id(s) == n for s, n in zip(found, nodes)])
        if not real.any():
            return None
        cell, nodes = cell.filter(pa.array(real)), nodes[real]
        linked = similar([s for s, r in zip(found, real) if r], threshold) & across(cell.column("second"))
        links = linked @ cell.column("copies").to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[roots(linked)]), pa.array(links)], ["a", "b", "links"])

    # The row that stands for a set brings the text; copies of it are left out before texts move on.
    wanted = labels.join(sets, "node").select("node", F.xxhash64("key").alias("key_hash"), "text_hash")
    texts = own.select(F.xxhash64("key").alias("key_hash"), "text_hash", "text").join(wanted, ["key_hash", "text_hash"]).distinct()
    clustered = labels.join(sets, "node").select("component", "node", "copies")
    compared = cells(clustered, "component", "node", BLOCK, texts.select("node", "text"))
    found = stored(compared.mapInArrow(lambda b: each_cell(b, verify), "a long, b long, links long"), "links")

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    per_set = sets.join(links, "node", "left").join(components(found.select("a", "b")), "node", "left").select(
        "node",
        F.struct("no_key", "key", "text_hash").alias("own"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    smallest = per_set.groupBy("component").agg(F.min("own").alias("first"))
    per_set = per_set.join(smallest, "component").select("node", "n_links", "first")
    is_first = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("text_hash") == F.col("first.text_hash"))
    return signed.select("key", "text_hash", "node").join(per_set, "node", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("first.key", "key").alias("class_id"),
        "text_hash",
        (F.col("first").isNull() | is_first).alias("is_first"),
    )
