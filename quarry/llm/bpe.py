"""BPE encoding with a memory-mapped lexicon of the corpus's frequent words.

A BPE vocabulary file in the ``tokenizers`` JSON format (byte-level symbols, an
end-of-word suffix, text normalised by NFC and lower-casing) fixes the ids.
Most running text consists of few distinct words, so the words are counted over
the whole corpus and the frequent ones are compiled, with the ids they encode
to, into a minimal acyclic transducer:

* words that share a prefix share the path from the start, words that share a
  suffix share states towards the end (equal states are merged as the sorted
  words are added, so the automaton is minimal);
* every arc carries a number, and the sum of the numbers along a word's path is
  the word's row in a table of ids.

The automaton is written to one file that every Python worker maps into memory.
Words outside it are merged pair by pair in merge order, so the ids never
depend on what the lexicon holds.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.memo import MEMO_WORDS, WordMemo
from quarry.session import ship_package

LEXICON_WORDS = 1 << 18
_END = 255  # ends a word in the automaton; never a byte of UTF-8

# Letters and numbers below U+0250, where most text lives; `re` scans such text much faster than `regex`.
_LATIN_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_LATIN_NUMBERS = "0-9²³¹¼-¾"
_BEYOND_LATIN = re.compile(r"[^\x00-ɏ]")
_LATIN_SPACE = r"\t-\r \x85\xa0"
_LATIN_WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN_LETTERS}]+|[{_LATIN_NUMBERS}]|[^{_LATIN_SPACE}{_LATIN_LETTERS}{_LATIN_NUMBERS}]+"
)
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks and special tokens of a BPE file, and the exact merging of single words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        ids = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*ids.values(), *self.specials.values()]))
        for token, i in chain(ids.items(), self.specials.items()):
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = [ids[c] for c in symbols]
        self.last = [ids[c + suffix] for c in symbols]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None

    def words(self, text: str | None) -> list[str]:
        """The words and special tokens of a text, in order; a null text has none."""
        if not text:
            return []
        if self._special and "<" in text and (parts := self._special.split(text))[1:]:
            return [w for p in parts for w in ([p] if p in self.specials else self.words(p))]
        if not _BEYOND_LATIN.search(text):
            return _LATIN_WORDS.findall(text.lower())
        # Lower-casing letter by letter: a sigma that ends a word stays a plain one.
        return _WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, word: str) -> list[int]:
        """Ids of one word: adjacent symbols are joined in merge order, leftmost first."""
        if word in self.specials:
            return [self.specials[word]]
        raw = word.encode("utf-8", "replace")
        ids = [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]]
        known, none = self.merges.get, (1 << 30, -1)
        ranks = [known(p, none) for p in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            ids[i : i + 2] = [best[1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = known((ids[i], ids[i + 1]), none)
            if i:
                ranks[i - 1] = known((ids[i - 1], ids[i]), none)
        return ids


def compile_lexicon(entries: dict[str, list[int]], path: str) -> None:
    """Write the minimal transducer from words to their ids as one flat file of 32-bit integers."""
    words = sorted((w.encode() + bytes([_END]), ids) for w, ids in entries.items())
    states: dict[tuple, int] = {(): 0}

    def close(open_states: list[list], depth: int) -> None:
        while len(open_states) > depth:
            state = tuple(map(tuple, open_states.pop()))
            open_states[-1][-1][1] = states.setdefault(state, len(states))

    open_states: list[list] = [[]]
    before = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([before, word]))
        close(open_states, shared + 1)
        for b in word[shared:]:
            open_states[-1].append([b, 0])
            open_states.append([])
        before = word
    close(open_states, 1)
    start = len(states)
    states[(("start",), *map(tuple, open_states[0]))] = start

    below = [1] + [0] * start
    keys, targets, outputs = [], [], []
    for arcs, s in states.items():
        passed = 0
        for b, target in (a for a in arcs if a != ("start",)):
            keys.append(s * 256 + b)
            targets.append(target)
            outputs.append(passed)
            passed += below[target]
        below[s] = passed if s else 1
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    ends = np.cumsum([0, *(len(ids) for _, ids in words)])
    flat = [i for _, ids in words for i in ids]
    with open(path, "wb") as f:
        np.array([start, len(keys), len(words), len(flat)], "<i4").tofile(f)
        for part in (np.array(keys)[order], np.array(targets)[order], np.array(outputs)[order], ends, np.array(flat)):
            part.astype("<i4").tofile(f)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i4", "r"))
        self.start, arcs, words, ids = map(int, data[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, words + 1, ids])
        self.keys, self.targets, self.outputs, self.ends, self.ids = (data[a:b] for a, b in zip(cuts, cuts[1:]))

    def rows(self, words: list[str]) -> np.ndarray:
        """The row of each word in the id table, -1 for words that the lexicon lacks.

        All words walk the automaton side by side, one byte per step.
        """
        found = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return found
        raw = [w.encode("utf-8", "replace") + bytes([_END]) for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        begins = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(raw), np.uint8)
        live = np.arange(len(words))
        state, row = np.full(len(words), self.start, np.int64), np.zeros(len(words), np.int64)
        step = 0
        while len(live):
            key = state * 256 + text[begins[live] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[arc] == key
            live, arc, row = live[ok], arc[ok], row[ok]
            row = row + self.outputs[arc]
            state = self.targets[arc].astype(np.int64)
            step += 1
            done = sizes[live] == step
            found[live[done]] = row[done]
            live, state, row = live[~done], state[~done], row[~done]
        return found


def encoder(vocabulary: Vocabulary, lexicon: Lexicon) -> WordMemo:
    """Encodes batches of texts through the lexicon, merging the words it lacks."""

    def ids_of(words: list[str]) -> Iterator[list[int]]:
        rows = lexicon.rows(words)
        begins, ends = (lexicon.ends[np.maximum(rows + i, 0)].tolist() for i in (0, 1))
        for word, row, a, b in zip(words, rows.tolist(), begins, ends):
            yield lexicon.ids[a:b].tolist() if row >= 0 else vocabulary.merge(word)

    return WordMemo(vocabulary.words, ids_of, 2 * MEMO_WORDS)


def frequent_words(docs: DataFrame, vocab_path: str, text: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``words``.

    Tasks count their own words and hand on those they met at least twice.
    """
    ship_package(docs.sparkSession)
    vocab_file = shared_file(docs.sparkSession, vocab_path)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seen = Vocabulary(SparkFiles.get(vocab_file)), Counter()

        def rows():
            often = [(w, n) for w, n in seen.items() if n > 1 and w not in vocabulary.specials]
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in often], pa.string()), "n": pa.array([n for _, n in often], pa.int64())})

        for batch in batches:
            seen.update(chain.from_iterable(map(vocabulary.words, batch.column(0).to_pylist())))
            if len(seen) > 4 * MEMO_WORDS:
                yield rows()
                seen = Counter()
        yield rows()

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(words).collect()]


def shared_file(spark, path: str) -> str:
    """Make a local file of the driver available to every executor; returns the name for ``SparkFiles.get``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(
    docs: DataFrame, vocab_path: str, text: str = "text", ids: str = "ids", lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """``docs`` with a column ``ids`` of the token ids of ``text``; null and empty texts have no ids.

    A special token's own string in a text becomes that token. All other
    columns are kept; a column already named ``ids`` is replaced.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(vocab_path)
    lexicon_path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}.bin")
    compile_lexicon({w: vocabulary.merge(w) for w in frequent_words(docs, vocab_path, text, lexicon_words)}, lexicon_path)
    vocab_file, lexicon_file = shared_file(spark, vocab_path), shared_file(spark, lexicon_path)
    kept = docs.drop(ids)
    at = kept.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_batch = encoder(Vocabulary(SparkFiles.get(vocab_file)), Lexicon(SparkFiles.get(lexicon_file))).encode
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                flat, cuts = encode_batch(part.column(at).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, ids])

    return kept.mapInArrow(run, kept.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(tokens: DataFrame, vocab_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with a column ``text``: the vocabulary's strings of the ids, joined by single spaces.

    That is how a vocabulary file without a decoder is read back. Ids that the
    vocabulary lacks are left out; null ids give an empty text.
    """
    vocab_file = shared_file(tokens.sparkSession, vocab_path)
    ship_package(tokens.sparkSession)
    kept = tokens.drop(text)
    at = kept.columns.index(ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array([t or None for t in Vocabulary(SparkFiles.get(vocab_file)).tokens])
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                lists = pc.fill_null(part.column(at), pa.scalar([], part.column(at).type)) if part.column(at).null_count else part.column(at)
                flat = lists.flatten()
                known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(strings)))
                found = strings.take(pc.if_else(known, flat, None))
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                if found.null_count:
                    kept = pc.is_valid(found).to_numpy(zero_copy_only=False)
                    ends, found = np.concatenate([[0], np.cumsum(kept)])[ends], found.drop_null()
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), " ")
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text])

    return kept.mapInArrow(run, kept.withColumn(text, F.lit(None).cast("string")).schema)
