"""Comparison with all possible answers on inputs small enough to list them; numbers are random."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np

from quarry.llm.packing import plan
from quarry.llm.toxicity import Crf


def test_tag_probabilities_equal_sums_over_all_taggings():
    rng = np.random.default_rng(4)
    model = Crf()
    model.step = rng.normal(size=(2, 2))
    emission, size = rng.normal(0, 2, (5, 7)), np.array([1, 2, 4, 7, 7])
    got, pairs = model.marginals(np.where(np.arange(7) < size[:, None], emission, 0), size)
    want_pairs = np.zeros((2, 2))
    for row, n in enumerate(size):
        total, ones, both = 0.0, np.zeros(n), np.zeros((2, 2))
        for tags in product((0, 1), repeat=int(n)):
            weight = np.exp(np.dot(tags, emission[row, :n]) + sum(model.step[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            ones += weight * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                both[a, b] += weight
        np.testing.assert_allclose(got[row, :n], ones / total, atol=1e-9)
        want_pairs += both / total
    np.testing.assert_allclose(pairs, want_pairs, atol=1e-9)


def _fewest(lengths: list[int], capacity: int) -> int:
    """Fewest sequences for ``lengths``: for every subset, the least (sequences, room used in the last) over its last piece."""
    best = [(0, capacity)]
    for chosen in range(1, 1 << len(lengths)):
        ways = []
        for i, n in enumerate(lengths):
            if chosen >> i & 1:
                count, used = best[chosen ^ 1 << i]
                ways.append((count, used + n) if used + n <= capacity else (count + 1, n))
        best.append(min(ways))
    return best[-1][0]


def test_small_sets_are_packed_into_the_fewest_sequences():
    rng = np.random.default_rng(5)
    for _ in range(60):
        lengths = rng.integers(1, 41, 9).tolist()
        made = plan(Counter(lengths), 50)
        sequences = [filling for filling, times in made for _ in range(times)]
        assert Counter(n for filling in sequences for n in filling) == Counter(lengths)
        assert max(map(sum, sequences)) <= 50
        assert len(sequences) == _fewest(lengths, 50), lengths
