"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into pieces. What remains is bin
packing, and only the number of pieces of each length matters for it: a table
of at most ``capacity`` rows, however large the corpus. :func:`plan` solves it
by bin completion. The longest piece left opens a sequence, the fillings of the
remaining space, of any number of pieces, that no other filling dominates are tried in order of waste,
and a chosen filling is used as often as the counts allow. Branches that cannot
beat the best plan so far are pruned by their waste; best-fit decreasing gives
the first plan to beat.

The plan is a list of (piece lengths, number of sequences). Pieces of one
length are interchangeable, so each piece finds its sequence by its rank among
the pieces of its length.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import byte_symbols, shared_file
from quarry.llm.memo import light_slices
from quarry.session import ship_package, work_path

SEARCH_STEPS = 20_000
Plan = list[tuple[tuple[int, ...], int]]

# How byte-level BPE splits a text into words. No part gives back what it took, so long runs of one kind are no burden.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def text_encoder(vocab_path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary file whose ids follow its merge order.

    Special tokens written out in a text become those tokens.
    """
    with open(vocab_path, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in specials}
    return tiktoken.Encoding(os.path.basename(vocab_path), pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=specials)


def pieces(docs: DataFrame, vocab_path: str, capacity: int, end_id: int, keep_ids: bool = True) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, ids``: the token pieces of every document.

    Each document's ids are followed by ``end_id``, so an empty or null text
    has one token. Only documents of more than ``capacity`` tokens are cut;
    their first piece takes what the full ones leave over. ``keep_ids=False``
    leaves the ids out.
    """
    ship_package(docs.sparkSession)
    vocab_file = shared_file(docs.sparkSession, vocab_path)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(SparkFiles.get(vocab_file))
        for batch in light_slices(batches, 1):
            rows, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for k, (start, end) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, k, start, end - start, crc32(own[start:end].tobytes())))
                    ids.append(own[start:end].astype(np.int32))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            if keep_ids:
                ends = np.cumsum([0, *map(len, ids)])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))))
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over lengths with counts: each piece goes where it leaves the least room."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=None)
            if room is None:
                fits = capacity // length
                full, rest = divmod(left, fits)
                if full:
                    open_bins[capacity - fits * length].append(((length,) * fits, full))
                if rest:
                    open_bins[capacity - rest * length].append(((length,) * rest, 1))
                break
            held, times = open_bins[room].pop()
            used = min(times, left)
            if times > used:
                open_bins[room].append((held, times - used))
            open_bins[room - length].append(((*held, length), used))
            left -= used
    return [b for bins in open_bins.values() for b in bins]


def dominated(filling: tuple[int, ...], room: int, have: dict[int, int]) -> bool:
    """Whether a piece left over could take the place of some pieces of ``filling``, or of none, and fill no less."""
    some, several = 0, 0  # bit s: whether one or more, or two or more, of the pieces add up to s
    for n in filling:
        several |= (several | some) << n
        some |= some << n | 1 << n
    better, waste = several, room - sum(filling)
    if waste:
        # Sums that are larger by 1 to ``waste``.
        larger, width = (some | 1) << 1, 1
        while width < waste:
            step = min(width, waste - width)
            larger, width = larger | larger << step, width + step
        better |= larger
    return any(better >> n & 1 for n, left in have.items() if left > filling.count(n))


def fillings(have: dict[int, int], room: int) -> Iterator[tuple[int, ...]]:
    """Sets of pieces that fit into ``room``, least waste first; an empty one for each dominated set.

    ``have[n]`` is the number of pieces of length ``n``. A set is dominated if
    its pieces fit into the places of another's. The first set never is. Of
    equal waste, sets come first whose shortest piece is long: short pieces
    are of most use later.
    """
    sizes = sorted((n for n, left in have.items() if left and n <= room), reverse=True)
    reach = [1]  # bit s of reach[i]: whether pieces of the i longest lengths add up to s
    for n in sizes:
        sums, left, part = reach[-1], min(have[n], room // n), 1
        while left:
            part = min(part, left)
            sums |= sums << part * n
            left, part = left - part, 2 * part
        reach.append(sums & (1 << room + 1) - 1)

    def exact(space: int, kinds: int) -> Iterator[tuple[int, ...]]:
        if not space:
            yield ()
        for i in range(kinds if space else 0):
            n = sizes[i]
            for copies in range(1, min(have[n], space // n) + 1):
                if reach[i] >> space - copies * n & 1:
                    for rest in exact(space - copies * n, i):
                        yield (n,) * copies + rest

    first = True
    for space in range(room, 0, -1):
        if reach[-1] >> space & 1:
            for filling in exact(space, len(sizes)):
                yield filling if first or not dominated(filling, room, have) else ()
                first = False


def plan(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> Plan:
    """Sequences for ``counts[length]`` pieces of each length: (piece lengths, number of such sequences).

    Stops at the first plan with as few sequences as the total length and the
    pieces over half a sequence require, or after ``steps`` choices.
    """
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    total = sum(length * n for length, n in counts.items())
    least = max(-(-total // capacity), sum(n for length, n in counts.items() if 2 * length > capacity))
    have = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        have[length] = n

    def choices() -> Iterator[tuple[int, ...]]:
        longest = int(np.flatnonzero(have)[-1])
        left_over = {n: int(have[n]) - (n == longest) for n in np.flatnonzero(have).tolist()}
        if not any(n <= capacity - longest for n, left in left_over.items() if left):
            return iter([(longest,)])
        return ((longest, *f) if f else () for f in fillings(left_over, capacity - longest))

    path: list[tuple[tuple[int, ...], int]] = []
    open_choices = [choices()] if total else []
    used, left = 0, total
    while open_choices and fewest > least and steps:
        steps -= 1
        chosen = next(open_choices[-1], None) if used + -(-left // capacity) < fewest else None
        if chosen is None:
            open_choices.pop()
            if path:
                held, times = path.pop()
                for length in held:
                    have[length] += times
                used, left = used - times, left + times * sum(held)
            continue
        if not chosen:
            continue
        times = min(int(have[length]) // chosen.count(length) for length in set(chosen))
        for length in chosen:
            have[length] -= times
        path.append((chosen, times))
        used, left = used + times, left - times * sum(chosen)
        if left:
            open_choices.append(choices())
        else:
            if used < fewest:
                best, fewest = list(path), used
            open_choices.append(iter(()))
    return best


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """``cut`` (with a column ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset`` of every piece.

    Pieces are ranked among those of equal length by adding up counts per
    stored partition, so no task ever gets all pieces of a common length.
    """
    spark = cut.sparkSession
    path = work_path(spark, "pieces")
    cut.drop("sequence_id", "offset").withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).write.parquet(path)
    stored = spark.read.parquet(path)
    per_part = stored.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    # Each place in the plan takes a run of ranks of its length.
    runs, taken, first = [], defaultdict(int), 0
    for held, times in plan(counts, capacity):
        at = 0
        for length in held:
            runs.append((length, taken[length], taken[length] + times, first - taken[length], at))
            taken[length] += times
            at += length
        first += times
    places = spark.createDataFrame(runs, "length long, _from long, _to long, _shift long, offset long")

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_part", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", "length").orderBy("_row")
    ranked = stored.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["_part", "length"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan has a few runs for each of at most ``capacity`` lengths.
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(places.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & inside)
    return placed.select(
        *[c for c in cut.columns if c not in ("sequence_id", "offset")],
        (F.col("_rank") + F.col("_shift")).alias("sequence_id"),
        "offset",
    )
