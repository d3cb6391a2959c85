"""Bounded memory and disk for jobs over texts: batches cut by size, words encoded once each, shuffle files removed early."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.session import work_path

MEMO_WORDS = 150_000  # words kept between batches


SLICE_BYTES = 1 << 20


def light_slices(batches: Iterable[pa.RecordBatch], text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose column number ``text`` has about ``limit`` bytes, or in single rows.

    What a task used is given back to the system at its end, as Spark keeps the process for later tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes + 64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    del batches
    pa.default_memory_pool().release_unused()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder and read back.

    The shuffle files behind them are removed as soon as the table is written,
    not when the garbage collector gets to it, so that steps don't add up on disk.
    """
    spark, setting = rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = work_path(spark, name), spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordMemo:
    """Encodes texts given how to split one and how to encode a list of new words."""

    def __init__(self, split: Callable[[str | None], list[str]], ids_of: Callable[[list[str]], Iterable[list[int]]], limit: int = MEMO_WORDS):
        self.split, self.ids_of, self.limit = split, ids_of, limit
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.ends = _Numbers(), array("i"), array("q", [0])

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the cuts between the texts: text ``i`` has ``cuts[i]:cuts[i + 1]``."""
        if len(self.numbers) > self.limit:
            self._forget()
        known, found, cuts = len(self.numbers), array("q"), [0]
        for text in texts:
            found.extend(map(self.numbers.__getitem__, self.split(text)))
            cuts.append(len(found))
        if len(self.numbers) > known:
            for ids in self.ids_of(list(self.numbers)[known:]):
                self.ids.extend(ids)
                self.ends.append(len(self.ids))
        if not found:
            return np.empty(0, np.int32), np.array(cuts)
        words, ends, ids = np.frombuffer(found, np.int64), np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.int32)
        sizes = ends[words + 1] - ends[words]
        until = np.concatenate([[0], np.cumsum(sizes)])
        flat = ids[np.repeat(ends[words] - until[:-1], sizes) + np.arange(until[-1])]
        return flat, until[np.array(cuts)]
