"""Transcript faults and repairs against a plain search; all chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from quarry.llm import conversations as cv

SPACE = " \t\n\x0b\f\r"
ALLOWED = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}


def cheapest(turns):
    """Cost, edits and repaired lines: the least (cost, edits) for every state, turn by turn."""
    best = {"": (0, "", [])}

    def with_inserts():
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    if (state, role[0]) in ALLOWED:
                        offer(best, role[0], cost + 2, edits + "I", [*lines, f"{role}:"])

    def offer(into, state, cost, edits, lines):
        if state not in into or (cost, edits) < into[state][:2]:
            into[state] = cost, edits, lines

    for role, text, fault in turns:
        with_inserts()
        after = {}
        for state, (cost, edits, lines) in best.items():
            offer(after, state, cost + 3, edits + "D", lines)
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                if (state, role[:1]) in ALLOWED:
                    offer(after, role[:1], cost + late, edits + "K", [*lines, f"{role}:{text}"])
                for other in ("user", "assistant"):
                    if (state, other[0]) in ALLOWED:
                        offer(after, other[0], cost + 2 + late, edits + "R", [*lines, f"{other}:{text}"])
        best = after
    with_inserts()
    return min(v for k, v in best.items() if k in ("", "a"))


def expected(rows):
    """Result per conversation from its rows ``(turn, role, text)``."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0]))
    seen, judged, count = set(), [], defaultdict(int)
    for _, role, text in rows:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        count[fault] += 1
        judged.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, lines = cheapest(judged)
    return gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed):
    rng = random.Random(seed)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Hi.", "Yes!", "no end", "", None, "\n ", "Été?", "a\nb."]
    rows = []
    for conv in [None, *range(150)]:
        number = rng.choice([-1, 0, 3])
        for _ in range(rng.choice([1, 2, 3, 5, 8, 13])):
            number += rng.choice([1, 1, 1, 2, 5])
            rows.append((conv, None if rng.random() < 0.02 else number, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}."))
    # Nulls tie, so a conversation keeps one at most.
    return [r for i, r in enumerate(rows) if r[1] is not None or not any(o[0] == r[0] and o[1] is None for o in rows[:i])]


def result(spark, rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = cv.audit(frame.repartition(5))
    digests = {r.conv_id: r.sha256 for r in cv.fingerprints(cv.repair(frame, audits)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (*[r[c] for c in cv.COUNTS], r.audit, digests.get(r.conv_id, nothing)) for r in audits.collect()}


def test_repairs_equal_a_plain_search(spark):
    rows = made_up(1)
    by_conv = defaultdict(list)
    for conv, *rest in rows:
        by_conv[conv].append(rest)
    assert result(spark, rows) == {conv: expected(own) for conv, own in by_conv.items()}


def test_block_lookups_equal_a_plain_search():
    rng = random.Random(4)
    kinds = [("x", "duplicate")] + [(role, fault) for role in ("system", "user", "assistant", "tool") for fault in ("", "truncated")]
    for _ in range(4000):
        symbols = bytes(rng.choices(range(9), k=rng.randrange(14)))
        assert cv.cheapest_edits(symbols) == cheapest([(kinds[s][0], "", kinds[s][1]) for s in symbols])[:2]


def test_long_conversations_repeated_rows_and_empty_tables(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_000)] + [(2, 0, "user", "Same.")] * 3
    got = result(spark, rows)
    assert got[1][:7] == (0, 0, 0, 0, 0, 0, "K" * 20_000)
    assert got[2][:7] == (0, 0, 2, 0, 2, 8, "KDDI")
    assert result(spark, []) == {}


def test_repaired_turns_keep_their_texts(spark):
    rows = spark.createDataFrame([(1, 4, "assistant", "b" * 100_000 + "."), (1, 2, "system", "Be kind."), (1, 3, "assistant", "Hello.")], "conv_id long, turn long, role string, text string")
    got = [tuple(r) for r in cv.repair(rows, cv.audit(rows)).orderBy("position").collect()]
    assert got == [(1, 0, 2, "system", "Be kind.", "K"), (1, 1, 3, "user", "Hello.", "R"), (1, 2, 4, "assistant", "b" * 100_000 + ".", "K")]
