"""Toxic spans and document scores from a linear-chain conditional random field.

The model tags every word of a text as toxic or not. Its features are the word
and its opening letters, so that inflected or compounded forms of a known word
are recognised, and its transitions let neighbouring tags support each other.

Only whole documents carry labels. The tagged words to learn from are derived
from them (:func:`tag_words`): words and word openings that occur in toxic
documents but next to never in clean ones. Scoring runs forward-backward over
chains of consecutive words; a document's score is the highest marginal among
its words, so it does not rise with mere length, and the words more likely
toxic than not are returned with their character offsets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import nsmallest
from itertools import chain, compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.memo import light_slices
from quarry.session import ship_package

SAMPLE_DOCS = 1500  # labelled documents of each kind to learn from, at most
CHAIN = 64  # consecutive words tagged together
FIT_CHAINS = 2500  # chains of each kind to fit the weights on, at most
MEMO_WORDS = 150_000
_WORD = re.compile(r"\w+")
SPANS = "array<struct<start:int,end:int,probability:float>>"


@lru_cache(50_000)
def features(word: str) -> tuple[str, str, str]:
    """The lower-cased word, and its first four and five letters or, if it has no more, empty texts."""
    word = word.lower()
    return "=" + word, word[:4] if len(word) > 4 else "", word[:5] if len(word) > 5 else ""


def without_copies(docs: list[list[str]]) -> list[int]:
    """Positions of the documents that are no near copies of earlier ones.

    Copies of one document would make each of its words look telling. A
    document counts as a copy if earlier ones had at least half of its eight
    three-word runs with the smallest hashes.
    """
    seen: set[int] = set()
    kept = []
    for i, words in enumerate(docs):
        runs = nsmallest(8, {crc32(" ".join(run).encode()) for run in zip(words, words[1:], words[2:])})
        if not runs or 2 * sum(r in seen for r in runs) < len(runs):
            kept.append(i)
        seen.update(runs)
    return kept


def tag_words(docs: list[list[str]], toxic: list[int]) -> list[np.ndarray]:
    """Per document, which of its words to learn as toxic.

    A feature is telling if so many toxic documents hold it, and so few clean
    ones, that chance does not explain it. A toxic document without a telling
    feature lends its most one-sided word.
    """
    n = [max(1, len(toxic) - sum(toxic)), max(1, sum(toxic))]
    seen = [Counter(), Counter()]
    for words, label in zip(docs, toxic):
        seen[label].update({f for w in set(words) for f in features(w) if f})

    def odds(feature: str) -> float:
        return math.log((seen[1][feature] + 0.5) / n[1]) - math.log((seen[0][feature] + 0.5) / n[0])

    share = math.log(n[1] / (n[0] + n[1]))
    # An opening must be telling without its commonest word, or it would mark whatever else begins like that word.
    top: dict[str, int] = {}
    for word, k in seen[1].items():
        if word[0] == "=":
            for opening in features(word[1:])[1:]:
                top[opening] = max(k, top.get(opening, 0))
    telling = {f for f, k in seen[1].items() if (k - top.get(f, 0)) * share < -14 and odds(f) > 3}
    tags = []
    for words, label in zip(docs, toxic):
        own = np.zeros(len(words), bool)
        if label and words:
            own[:] = [not telling.isdisjoint(features(w)) for w in words]
            if not own.any():
                own[max(range(len(words)), key=lambda i: odds("=" + words[i].lower()))] = True
        tags.append(own)
    return tags


class Crf:
    """Two tags, 0 for other words and 1 for toxic ones.

    ``weights`` maps features to how much they favour tag 1, with a bias under
    the empty text; ``step[a, b]`` is the weight of tag b after tag a.
    """

    def __init__(self) -> None:
        self.weights = {"": -10.0}
        self.step = np.zeros((2, 2))

    def emission(self, word: str) -> float:
        return self.weights[""] + sum(self.weights.get(f, 0.0) for f in features(word) if f)

    def marginals(self, emission: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag-1 probability of each word in each row of ``emission``, and summed pair probabilities.

        Row ``i`` is a chain of ``size[i]`` words. Forward and backward messages
        are kept as the share of tag 1, which cannot under- or overflow.
        """
        rows, width = emission.shape
        move = np.exp(self.step)
        lift = np.exp(np.clip(emission, -30, 30))
        forward, backward = np.empty((width, rows)), np.full((width, rows), 0.5)
        into = np.full(rows, 0.5)
        for t in range(width):
            one = into * lift[:, t]
            forward[t] = one / (one + 1 - into)
            to = [(1 - forward[t]) * move[0, b] + forward[t] * move[1, b] for b in (0, 1)]
            into = to[1] / (to[0] + to[1])
        pairs = np.zeros((2, 2))
        for t in range(width - 2, -1, -1):
            one, zero = backward[t + 1] * lift[:, t + 1], 1 - backward[t + 1]
            linked = t + 1 < size
            back = [zero * move[a, 0] + one * move[a, 1] for a in (0, 1)]
            backward[t] = np.where(linked, back[1] / (back[0] + back[1]), 0.5)
            here = [1 - forward[t], forward[t]]
            joint = [[here[a] * move[a, b] * (zero, one)[b] for b in (0, 1)] for a in (0, 1)]
            total = joint[0][0] + joint[0][1] + joint[1][0] + joint[1][1]
            pairs += [[(j / total)[linked].sum() for j in row] for row in joint]
        one = forward * backward
        return (one / (one + (1 - forward) * (1 - backward))).T, pairs

    def fit(self, docs: list[list[str]], tags: list[np.ndarray], passes: int = 60, rate: float = 0.3) -> Crf:
        """Maximise the likelihood of the tags by gradient steps with momentum (Adam).

        Learns from up to ``FIT_CHAINS`` chains with a toxic word and as many others.
        """
        cuts = [(w[i : i + CHAIN], t[i : i + CHAIN]) for w, t in zip(docs, tags) for i in range(0, len(w), CHAIN)]
        marked = [c for c in cuts if c[1].any()]
        plain = [c for c in cuts if not c[1].any()]
        if not marked:
            return self
        cuts = [c for kind in (marked, plain) for c in kind[:: -(-len(kind) // FIT_CHAINS) or 1]]
        size = np.array([len(w) for w, _ in cuts])
        # An opening that only one to three toxic words have would mark whatever else begins like them.
        words_of = Counter(f for w in {w.lower() for words, own in cuts for w in compress(words, own)} for f in features(w)[1:])
        slots: dict[str, int] = {"": 0} | {f: 0 for f, n in words_of.items() if n < 4}
        used = np.zeros((len(cuts), CHAIN, 4), np.int64)
        gold = np.zeros((len(cuts), CHAIN))
        for i, (words, own) in enumerate(cuts):
            used[i, : len(words), 1:] = [[slots.setdefault(f, len(slots)) for f in features(w)] for w in words]
            gold[i, : len(words)] = own
        inside = np.arange(CHAIN) < size[:, None]
        linked = inside[:, 1:]
        a, b = gold[:, :-1][linked].astype(int), gold[:, 1:][linked].astype(int)
        wanted = np.bincount(2 * a + b, minlength=4).reshape(2, 2)
        absent = used == 0
        absent[..., 0] = False
        n_slots = max(slots.values()) + 1
        point = np.zeros(n_slots + 4)
        mean, square = np.zeros_like(point), np.zeros_like(point)
        for k in range(1, passes + 1):
            self.step = point[-4:].reshape(2, 2)
            marginal, pairs = self.marginals(np.where(absent, 0, point[used]).sum(2), size)
            error = np.where(inside, gold - marginal, 0)
            up = np.bincount(used.ravel(), np.where(absent, 0, error[..., None]).ravel(), n_slots)
            up = np.concatenate([up, (wanted - pairs).ravel()]) - 0.01 * point
            mean, square = 0.9 * mean + 0.1 * up, 0.95 * square + 0.05 * up**2
            point = point + rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.95**k)) + 1e-6)
        self.weights = {f: float(point[i]) for f, i in slots.items() if f == "" or i and abs(point[i]) > 0.01}
        self.step = point[-4:].reshape(2, 2)
        return self


class _Emissions(dict):
    """Scores of words, computed once each."""

    def __init__(self, model: Crf):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        self[word] = score = self.model.emission(word)
        return score


def tag_texts(model: Crf, texts: list[str | None], memo: dict[str, float]) -> tuple[list[float], list[list[dict]]]:
    """Score and toxic spans of each text. A text without words scores 0."""
    words = [_WORD.findall(t) if t else [] for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    scores = np.fromiter(map(memo.__getitem__, chain.from_iterable(words)), np.float64, counts.sum())
    chains = -(-counts // CHAIN)
    first = np.cumsum(chains) - chains
    begin = np.cumsum(counts) - counts
    place = np.arange(len(scores)) - np.repeat(begin - first * CHAIN, counts)
    grid = np.zeros(int(chains.sum()) * CHAIN)
    grid[place] = scores
    size = np.bincount(place // CHAIN, minlength=int(chains.sum()))
    toxic = model.marginals(grid.reshape(-1, CHAIN), size)[0].ravel()[place] if len(scores) else scores
    doc = np.repeat(np.arange(len(texts)), counts)
    most = np.zeros(len(texts))
    np.maximum.at(most, doc, toxic)
    spans: list[list[dict]] = [[] for _ in texts]
    flagged = np.flatnonzero(toxic >= 0.5)
    for d in np.unique(doc[flagged]):
        own = {int(i - begin[d]): float(toxic[i]) for i in flagged[doc[flagged] == d]}
        spans[d] = [
            {"start": m.start(), "end": m.end(), "probability": own[i]} for i, m in enumerate(_WORD.finditer(texts[d])) if i in own
        ]
    return most.tolist(), spans


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> Crf:
    """Fit the tagger on at most ``sample_docs`` toxic and as many clean documents, picked by a hash of their text.

    Rows with a null text or label teach nothing. Without toxic documents the
    model finds every text clean.
    """
    known = labelled.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), (F.col(label) > 0).cast("int").alias("label"))
    rows = [
        r
        for kind in (1, 0)
        for r in known.where(F.col("label") == kind).orderBy(F.xxhash64("text")).limit(sample_docs).toLocalIterator()
    ]
    docs = [_WORD.findall(r.text) for r in rows]
    own = without_copies(docs)
    docs = [docs[i] for i in own]
    return Crf().fit(docs, tag_words(docs, [rows[i].label for i in own]))


def score(docs: DataFrame, model: Crf, text: str = "text", score_name: str = "score", spans_name: str = "toxic_spans") -> DataFrame:
    """``docs`` with a score from 0 to 1 and the toxic words' offsets, probabilities included.

    Null and empty texts score 0. Columns that already have these names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(score_name, spans_name)
    at = kept.columns.index(text)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Emissions(model)
        for part in light_slices(batches, at):
            if len(memo) > MEMO_WORDS:
                memo.clear()
            scores, spans = tag_texts(model, part.column(at).to_pylist(), memo)
            added = [pa.array(scores, pa.float64()), pa.array(spans, span_type)]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, score_name, spans_name])

    schema = kept.withColumns({score_name: F.lit(None).cast("double"), spans_name: F.lit(None).cast(SPANS)}).schema
    return kept.mapInArrow(run, schema)
