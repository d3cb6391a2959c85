"""Finding faults in chat transcripts and repairing them with the cheapest edits.

A sound transcript is an optional system turn followed by pairs of a user and an
assistant turn. Repairing one is a shortest path: after every turn it matters
only which of four states the repaired transcript is in, so the cheapest way to
finish from each state makes a vector of four costs. Less their minimum, very
few different vectors exist. For each of them, and for every possible block of
four turns behind which it stands, a table holds the vector before the block and
the cost added. Transcripts are read from their end, one lookup per block. The
blocks are then expanded one by one from the vectors behind them to choose the
edits; states that the same edits can lead to are followed together, so ties
are settled by the edits alone.

Turns are grouped by conversation and streamed in order. Of a conversation only
a byte per turn is held, as its list of edits is one value; texts pass one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.session import ship_package

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1  # costs; keeping is free, leaving a truncated turn in is not
BLOCK = 4
# A turn's class is 0 for the system, 1 for the user, 2 for the assistant and 3 for any other role.
SOUND, CUT_SHORT, BLANK, REPEATED = range(4)  # faults
START, SYSTEM, USER, ASSISTANT = range(4)  # states: what the repaired transcript ends with
_NEXT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
_BATCH = 4096
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _moves(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of a turn. Symbol 0 must go; others are 1 + 2 * class + truncated."""
    yield "D", DELETE, state
    if symbol:
        own, late = divmod(symbol - 1, 2)
        for role in (0, 1, 2):
            after = _NEXT.get((state, role))
            if after is not None and role == own:
                yield "K", late * TRUNCATED, after
            if after is not None and role:
                yield "R", REROLE + late * TRUNCATED, after


def _inserts(state: int) -> Iterator[int]:
    return (_NEXT[state, role] for role in (1, 2) if (state, role) in _NEXT)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs to finish once turns may be inserted first."""
    for _ in range(2):
        costs = [min([costs[s], *(INSERT + costs[t] for t in _inserts(s))]) for s in range(4)]
    return tuple(costs)


class Tables:
    """Cost vectors by number, with the transitions of single turns and of whole blocks."""

    def __init__(self) -> None:
        end = _with_inserts([0, 99, 99, 0])
        self.vectors, numbers = [end], {end: 0}
        before, added = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(9):
                costs = _with_inserts([min(c + vector[t] for _, c, t in _moves(s, symbol)) for s in range(4)])
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in numbers:
                    numbers[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append((numbers[costs], least))
            before.append([v for v, _ in row])
            added.append([c for _, c in row])
        self.before, self.added = np.array(before), np.array(added)
        # Entry [v, i] is for block i, whose turns are the digits of i to base 9, standing before vector v.
        self.block_before, self.block_added = np.arange(len(before))[:, None], np.zeros((len(before), 1), int)
        for _ in range(BLOCK):
            behind = self.block_before
            self.block_before = self.before[behind].transpose(0, 2, 1).reshape(len(before), -1)
            self.block_added = (self.block_added[:, None] + self.added[behind].transpose(0, 2, 1)).reshape(len(before), -1)
        self.steps: dict[tuple[int, int, frozenset[int]], tuple[str, frozenset[int]]] = {}

    def step(self, behind: int, symbol: int, states: frozenset[int]) -> tuple[str, frozenset[int]]:
        """The least letters by which cheapest repairs take a turn, and the states they lead to.

        ``behind`` is the vector after the turn; a symbol of -1 stands for the end of the transcript.
        """
        known = (behind, symbol, states)
        if known in self.steps:
            return self.steps[known]
        after = self.vectors[behind]
        now = after if symbol < 0 else [c + self.added[behind, symbol] for c in self.vectors[self.before[behind, symbol]]]
        letters = ""
        while True:
            found = {("I", t) for s in states for t in _inserts(s) if now[s] == INSERT + now[t]}
            if symbol < 0:
                found |= {("", s) for s in states if now[s] == 0}
            else:
                found |= {(letter, t) for s in states for letter, c, t in _moves(s, symbol) if now[s] == c + after[t]}
            letter = min(found)[0]
            letters, states = letters + letter, frozenset(t for own, t in found if own == letter)
            if letter != "I":
                self.steps[known] = letters, states
                return letters, states


@lru_cache(1)
def tables() -> Tables:
    return Tables()


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair, of several the one first in ASCII order."""
    known = tables()
    first = len(symbols) % BLOCK  # turns before the first whole block
    blocks = np.frombuffer(symbols, np.uint8)[first:].reshape(-1, BLOCK) @ 9 ** np.arange(BLOCK)[::-1]
    vector, cost, behind = 0, 0, []
    for block in blocks[::-1].tolist():
        behind.append(vector)
        cost += int(known.block_added[vector, block])
        vector = int(known.block_before[vector, block])
    behind.append(vector)
    for symbol in symbols[:first][::-1]:
        cost += int(known.added[vector, symbol])
        vector = int(known.before[vector, symbol])
    cost += known.vectors[vector][START]

    states, letters, start = frozenset([START]), [], 0
    for end in range(first, len(symbols) + 1, BLOCK):
        block = symbols[start:end]
        inner = [behind.pop()]
        for symbol in block[:0:-1]:
            inner.append(int(known.before[inner[-1], symbol]))
        for vector, symbol in zip(inner[::-1], block):
            more, states = known.step(vector, symbol, states)
            letters.append(more)
        start = end
    letters.append(known.step(0, -1, states)[0])
    return cost, "".join(letters)


@lru_cache(100_000)
def _short_edits(symbols: bytes) -> tuple[int, str]:
    return cheapest_edits(symbols)


_SYMBOLS = bytes(0 if c % 4 in (BLANK, REPEATED) else 1 + 2 * (c // 4) + (c % 4 == CUT_SHORT) for c in range(16)).ljust(256, b"\0")


def _illegal(codes: bytes) -> int:
    own = np.frombuffer(codes, np.uint8) // 4
    pairs = own[:-1] * 4 + own[1:]
    return int((~np.isin(pairs, [1, 6, 9])).sum())  # su, ua, au


def _prepared(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    return rows.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")
    ).withColumn("digest", F.xxhash64("text"))


def _fault(text: Column, copy: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    return F.when(last == "", BLANK).when(copy > 1, REPEATED).when(last.isin(".", "!", "?"), SOUND).otherwise(CUT_SHORT)


def _by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of each conversation, which arrive one after the other."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, itemgetter(0))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= _BATCH or size > 1 << 23:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def audit(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``key``, the numbers named in ``COUNTS``, and ``audit``, its edits' initials in order.

    Turns count in the order of ``turn``, nulls first, then role and text hash; a
    null role or text is a single space. ``gaps`` are turn numbers missing between
    the least and the greatest. Each turn has one fault at most: ``blank``, else
    ``duplicate`` (role and text occurred before), else ``truncated`` (no end mark).
    ``illegal`` counts neighbours whose roles may not follow each other.
    """
    ship_package(rows.sparkSession)
    copy = F.row_number().over(Window.partitionBy("key", "role", "digest").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    coded = (
        _prepared(rows, key, turn, role, text)
        .repartition("key")
        .select("key", "turn", "role", "digest", (kind * 4 + _fault(F.col("text"), copy)).alias("code"))
        .sortWithinPartitions("key", "turn", "role", "digest")
        .select("key", "turn", "code")
    )
    out = coded.select("key", *[F.lit(0).cast("long").alias(c) for c in COUNTS], F.lit("").alias("audit"))
    schema = to_arrow_schema(out.schema)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for own, turns in _by_key(batches):
            codes, low, last, distinct = bytearray(), None, None, 0
            for _, number, code in turns:
                codes.append(code)
                if number is not None and number != last:
                    low, last, distinct = number if low is None else low, number, distinct + 1
            codes = bytes(codes)
            cost, letters = (_short_edits if len(codes) < 20 else cheapest_edits)(codes.translate(_SYMBOLS))
            faults = codes.translate(bytes(c % 4 for c in range(256)))
            yield (
                own, last - low + 1 - distinct if distinct else 0, faults.count(BLANK), faults.count(REPEATED), faults.count(CUT_SHORT),
                _illegal(codes), cost, letters,
            )

    return coded.mapInArrow(lambda batches: _in_batches(judge(batches), schema), out.schema).withColumnRenamed("key", key)


def repair(rows: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns: ``key, position, turn, role, text, edit``, where ``audits`` come from :func:`audit` of ``rows``.

    Inserted turns have an empty text and no turn number. Each conversation's
    turns lie in one partition, one after the other in order.
    """
    ship_package(rows.sparkSession)
    turns = _prepared(rows, key, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select(F.col(key).alias("key"), "audit")
    # A conversation's edits come before its turns.
    merged = edits.withColumn("is_turn", F.lit(0)).unionByName(turns.withColumn("is_turn", F.lit(1)), allowMissingColumns=True)
    merged = merged.repartition("key").sortWithinPartitions("key", "is_turn", "turn", "role", "digest").select("key", "turn", "role", "text", "audit")
    out = merged.select("key", F.lit(0).cast("long").alias("position"), "turn", "role", "text", F.col("audit").alias("edit"))
    schema = to_arrow_schema(out.schema)

    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for own, parts in _by_key(batches):
            letters = next(parts)[4]
            shift = (len(letters) - letters.count("D")) % 2  # an odd number of turns starts with the system's
            at = 0
            for letter in letters:
                _, number, spoken_by, said, _ = (own, None, None, "", None) if letter == "I" else next(parts)
                if letter != "D":
                    yield own, at, number, spoken_by if letter == "K" else ("user", "assistant")[(at - shift) % 2], said, letter
                    at += 1

    return merged.mapInArrow(lambda batches: _in_batches(rebuild(batches), schema), out.schema).withColumnRenamed("key", key)


def fingerprints(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, sha256``: digest of each conversation's turns as ``role:text`` lines, for turns as :func:`repair` returns them."""
    turns = repaired.select(F.col(key).alias("key"), F.concat("role", F.lit(":"), "text").alias("line"))
    out = turns.select("key", F.lit("").alias("sha256"))
    schema = to_arrow_schema(out.schema)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for own, lines in _by_key(batches):
            found, before = hashlib.sha256(), b""
            for _, line in lines:
                found.update(before + line.encode())
                before = b"\n"
            yield own, found.hexdigest()

    return turns.mapInArrow(lambda batches: _in_batches(digest(batches), schema), out.schema).withColumnRenamed("key", key)
