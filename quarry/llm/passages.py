"""Removal of byte passages that occur earlier in the corpus, found on a Burrows-Wheeler transform.

Every byte is removed that lies in a string of ``length`` bytes which also
starts earlier: in a document with a smaller id, or further ahead in the same
one. Only strings that have a chance of recurring are sorted:

1. Each window of ``length`` bytes is named after the smallest hash among its
   short grams, so equal windows get equal names wherever they stand, and
   neighbouring windows mostly share one. Runs of windows whose name occurs
   once in the corpus can't recur and are left alone.
2. Runs of equal bytes are told by a digest. All but the first occurrence of
   each are removed whole. If different runs share a name, their first
   occurrences may still have windows in common.
3. For these segments, many names at a time, a Burrows-Wheeler transform is
   built. Breadth-first backward extension of its intervals settles common
   prefixes by increasing length and stops at ``length``: what is still joined
   then are the windows that recur, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.memo import light_slices, stored
from quarry.session import ship_package

GRAM = 16  # bytes in the grams that name a window
CHUNK_BYTES = 1 << 17  # segments transformed together, few enough for their arrays to stay in a processor's cache
SORTED = 32  # prefix length that sorting settles; extension goes on from there
CACHED_BYTES = 1 << 17  # text named at once; arrays eight times as large stay in a processor's cache
BASE = 0x9E3779B97F4A7C15
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number."""
    return np.ndarray((max(0, len(data) - 7),), ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    span = 1
    while span < width and len(values):
        shift = min(span, width - span)
        values = pick(values[:-shift], values[shift:])
        span += shift
    return values


def name_runs(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name in texts laid end to end.

    Gives each run's text, start in it, number of windows, name and a digest of
    its bytes, and whether its gram may occur twice inside the run, as in
    periodic text.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5 + (np.empty(0, bool),)
    eight = _words(data)
    grams = len(data) - GRAM + 1
    name = eight[:grams] * _ODD[0] + eight[8 : 8 + grams] * _ODD[1]
    name = (name ^ (name >> np.uint64(29))) * _ODD[0]
    name ^= name >> np.uint64(32)
    gram, width = name, length - GRAM + 1
    name = _sliding(np.minimum, gram, width)
    # Grams that name a window: the largest name among the windows around them is their own hash.
    margin = np.zeros(width - 1, np.uint64)
    hashes = gram[_sliding(np.maximum, np.concatenate([margin, name, margin]), width) == gram]
    twice = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    inside = text[: len(name)] == text[length - 1 :]
    new = np.concatenate([[True], name[1:] != name[:-1]])
    begins = inside & (new | ~np.concatenate([[False], inside[:-1]]))
    ends = inside & (np.concatenate([new[1:], [True]]) | ~np.concatenate([inside[1:], [False]]))
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    own = text[first]
    # Digests are differences of one running sum over all texts, shifted back to the run's start.
    up = np.multiply.accumulate(np.full(len(eight) + 1, BASE, np.uint64))
    down = np.multiply.accumulate(np.full(len(eight) + 1, pow(BASE, -1, 1 << 64), np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum((eight ^ (eight >> np.uint64(31))) * _ODD[1] * up[:-1])])
    digest = (total[last + length - 7] - total[first]) * down[first]
    starts = first - (np.cumsum(sizes) - sizes)[own]
    return own.astype(np.int64), starts, last - first + 1, name[first].astype(np.int64), digest.astype(np.int64), np.isin(name[first], twice)


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column without nulls, and the size of each row."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, np.diff(ends)


def sort_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` ordered by at least the ``length`` bytes that follow, and each one's rank by ``SORTED`` bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key, depth = _words(padded)[: len(data)], 8
    while True:
        order = np.argsort(key, kind="stable")
        if depth >= length:
            return order, settled
        ranked = key[order]
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if depth == SORTED:
            settled = rank
        later = np.zeros(len(data), np.int64)
        later[: max(0, len(data) - depth)] = rank[depth:]
        key, depth = (rank << 32) | later, 2 * depth


def joined_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted windows, and for each whether it shares its first ``length`` bytes with the one before."""
    n = len(data)
    order, rank = sort_windows(data, length)
    before = data[order - 1]  # the transform: the byte ahead of each window; the text is taken as a ring
    # Where a window lands when it is extended by the byte ahead of it.
    by_byte = np.argsort(before, kind="stable")
    lands = np.empty(n, np.int64)
    lands[by_byte] = np.arange(n)

    settled = np.ones(n + 1, bool)  # whether a common prefix shorter than the current depth ends here
    settled[1:n] = rank[order[1:]] != rank[order[:-1]]
    edges = np.flatnonzero(settled)
    low, high = edges[:-1], edges[1:]
    for _ in range(SORTED, length):
        if not len(low):
            break
        # The distinct bytes ahead of each interval give the extended intervals.
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        place = np.arange(sizes.sum()) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        to, byte = lands[place], before[place].astype(np.int64)
        if len(low) < len(place):
            sort = np.argsort(owner * 256 + byte, kind="stable")
            to, key = to[sort], (owner * 256 + byte)[sort]
            cut = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            low, high = to[cut], to[np.concatenate([cut[1:], [len(key)]]) - 1] + 1
        else:
            low, high = to, to + 1
        fresh = ~settled[high]
        low, high = low[fresh], high[fresh]
        settled[high] = True
    return order, ~settled[:n]


def recurring(segments: list[bytes], rank: np.ndarray, start: np.ndarray, length: int) -> list[np.ndarray]:
    """Per segment, the offsets of windows that also start earlier: in a lower ``rank``, or there at a lower start."""
    sizes = np.array([len(s) for s in segments])
    # Bytes move up by one, which UTF-8 leaves room for, so that zero is free to end a segment.
    data = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8) + np.uint8(1)
    data[np.cumsum(sizes + 1) - 1] = 0
    owner = np.repeat(np.arange(len(segments)), sizes + 1)
    offset = np.arange(len(data)) - (np.cumsum(sizes + 1) - sizes - 1)[owner]
    order, same = joined_windows(data, length)
    whole = (offset + length <= sizes[owner])[order]
    group = np.cumsum(~same)[whole]
    order = order[whole]
    first = np.lexsort((start[owner[order]] + offset[order], rank[owner[order]], group))
    order, group = order[first], group[first]
    place = np.stack([rank[owner[order]], start[owner[order]] + offset[order]])
    # Two segments may cover the same place of one document; that is no second occurrence.
    head = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.empty(0, np.int64)
    leader = np.repeat(head, np.diff(np.append(head, len(group))))
    again = np.sort(order[(place != place[:, leader]).any(0)])
    return np.split(offset[again], np.searchsorted(owner[again], np.arange(1, len(segments))))


def spans_of(offsets: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Bytes covered by windows at sorted offsets, as maximal ``(from, to)`` spans."""
    if not len(offsets):
        return []
    gap = np.flatnonzero(np.diff(offsets) > length)
    return list(zip(offsets[np.append(0, gap + 1)].tolist(), (offsets[np.append(gap, len(offsets) - 1)] + length).tolist()))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def cut_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``removed`` (spans of bytes) and ``kept``, the remaining bytes of ``text`` put together.

    Null texts count as empty. Documents without a key come last. Rows with
    equal keys are ordered by a hash of their texts; if those are equal too,
    they are one document and all keep what one of them would. Columns already
    named ``removed`` or ``kept`` are replaced.
    """
    if length <= SORTED:
        raise ValueError(f"length must be over {SORTED}")
    spark = docs.sparkSession
    ship_package(spark)
    value = F.coalesce(F.col(text), F.lit(""))
    doc = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("doc")
    own = docs.select(doc, F.hash(value).alias("tag"), value.cast("binary").alias("text"))

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches, 2, CACHED_BYTES):
            row, start, windows, name, digest, twice = name_runs(*_text_bytes(batch.column(2)), length)
            # One number for the last three columns keeps the shuffled rows short.
            columns = [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), *map(pa.array, (name, digest, start << 32 | windows << 1 | twice))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "tag", "name", "digest", "run"])

    # Runs whose name occurs once stand alone among the rows sorted by name.
    named = own.mapInArrow(runs, "doc long, tag int, name long, digest long, run long")
    by_name = Window.partitionBy("name").orderBy("name")
    twice = F.col("run").bitwiseAND(1) == 1
    beside = F.coalesce(F.lag("name").over(by_name), F.lead("name").over(by_name))
    suspects = named.withColumn("beside", beside).where(twice | F.col("beside").isNotNull()).select(
        "doc", "tag", F.shiftright("run", 32).alias("start"), F.shiftright(F.col("run").bitwiseAND(0xFFFFFFFF), 1).alias("windows"), "name", "digest", twice.alias("twice")
    )
    suspects = stored(suspects, "runs")

    # Where each distinct segment occurs first. Those that share their name with others are to be compared.
    place = F.struct("doc", "tag", "start", "windows")
    distinct = suspects.groupBy("name", "digest").agg(F.min(place).alias("first"), F.max("twice").alias("twice"))
    distinct = stored(distinct.select("name", "first.*", "twice"), "segments")
    contested = distinct.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("any")).where("n > 1 or any").select("name")
    wanted = distinct.join(contested, "name", "left_semi").groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "windows", "name")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
        for batch in light_slices(batches, 2):
            rows = []
            for d, tag, data, found in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(r["name"], data[r["start"] : r["start"] + r["windows"] + length - 1], d, tag, r["start"]) for r in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["name", "segment", "doc", "tag", "start"])

    # Repeated rows of a document hold the same text.
    texts = own.join(wanted, ["doc", "tag"]).dropDuplicates(["doc", "tag"]).select("doc", "tag", "text", "runs")
    segments = texts.mapInArrow(cut, "name long, segment binary, doc long, tag int, start long")

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))

        def results(held: pa.Table) -> pa.RecordBatch:
            rows = {c: held.column(c).to_numpy() for c in ("doc", "tag", "start")}
            rank = np.unique(np.stack([rows["doc"], rows["tag"]]), axis=1, return_inverse=True)[1].ravel()
            again = recurring(held.column("segment").to_pylist(), rank, rows["start"], length)
            spans = [[{"from": s + a, "to": s + b} for a, b in spans_of(o, length)] for s, o in zip(rows["start"].tolist(), again)]
            return pa.RecordBatch.from_arrays([*map(pa.array, rows.values()), pa.array(spans, kind)], [*rows, "spans"])

        held: list[pa.RecordBatch] = []
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            if sum(b.nbytes for b in held) >= CHUNK_BYTES:
                # Segments of one name stay together: cut where the name changes.
                names = batch.column(0).to_numpy()
                same = int(np.argmax(np.append(names != held[-1].column(0)[-1].as_py(), True)))
                held.append(batch.slice(0, same))
                if same == len(batch):
                    continue
                yield results(pa.Table.from_batches(held))
                held, batch = [], batch.slice(same)
            held.append(batch)
        if held:
            yield results(pa.Table.from_batches(held))

    judged = segments.repartition("name").sortWithinPartitions("name").mapInArrow(
        judge, "doc long, tag int, start long, spans array<struct<from:long,to:long>>"
    )
    judged = stored(judged, "judged")
    # A run that is no segment's first occurrence is removed whole.
    run = ["doc", "tag", "start"]
    first = distinct.select(*run).join(judged, run, "left").select(*run, F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"))
    whole = F.array(F.struct(F.col("start").alias("from"), (F.col("start") + F.col("windows") + length - 1).alias("to")))
    spans = suspects.select(*run, "windows").join(first, run, "left").select("doc", "tag", F.coalesce("spans", whole).alias("spans"))
    spans = spans.where(F.size("spans") > 0).groupBy("doc", "tag").agg(F.flatten(F.collect_list("spans")).alias("_spans"))

    kept = docs.drop("removed", "kept")
    source = kept.withColumns({"_doc": doc, "_tag": F.hash(value)})
    spans = spans.withColumnsRenamed({"doc": "_doc", "tag": "_tag"})
    joined = source.join(spans, ["_doc", "_tag"], "left").select(*kept.columns, "_spans")
    names, at = [*kept.columns, "removed", "kept"], kept.columns.index(text)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        for batch in light_slices(batches, at):
            removed, left = [], []
            for data, found in zip(batch.column(at).cast(pa.binary()).to_pylist(), batch.columns[-1].to_pylist()):
                gone = merge_spans([(s["from"], s["to"]) for s in found or ()])
                removed.append([{"from": a, "to": b} for a, b in gone])
                edges = [0, *(e for span in gone for e in span), len(data or b"")]
                left.append(b"".join((data or b"")[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(removed, kind), pa.array(left, pa.binary())], names)

    added = {"removed": F.lit(None).cast("array<struct<from:long,to:long>>"), "kept": F.lit(None).cast("binary")}
    return joined.mapInArrow(finish, kept.withColumns(added).schema)
