"""Finding passages of test sets in training documents, and removing them or the documents.

Texts are compared by words: runs of letters and digits, with A to Z in lower
case. Every ten consecutive words of a test item make a window; an item with
fewer words is one window. The windows' hashes form a small set that is
broadcast, every document is scanned once against it where it lies, and only the
places found go on to be compared word by word.

Everything is built from Spark SQL functions, so texts stay in the JVM.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
KEYS_PER_SCAN = 4_000_000  # window hashes broadcast at once (about 100 MB); more take further scans
_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, f"[{_GAP}]+"), "")


def _keys(hashes: Column, length: int) -> Column:
    """One hash per window of ``length`` words, from the words' hashes."""
    starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(1), F.size(hashes) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, length)))


def windows(items: DataFrame, item_id: str = "item_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """``key, window, items``: each distinct window, its hash, and the ids of the items that hold it."""
    split = items.select(F.col(item_id).alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    width = F.least(F.lit(length), F.size("words"))
    each = F.transform(F.sequence(F.lit(1), F.size("words") - width + 1), lambda i: F.slice("words", i, width))
    distinct = split.select("item", F.explode(each).alias("window")).groupBy("window").agg(F.collect_set("item").alias("items"))
    return distinct.select(F.xxhash64(F.transform("window", lambda w: F.xxhash64(w))).alias("key"), "window", "items")


def find(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", length: int = WINDOW
) -> DataFrame:
    """``doc_id, text_hash, n_words, spans, items``: where each document holds windows of which items.

    ``spans`` are runs of words that windows cover, as ``from`` and ``to`` (exclusive)
    counted from 0. Null and empty texts have no words and no spans. Repeated rows each
    give a row. Items without an id still count as found but are in no list.
    """
    tests = windows(items, item_id, item_text, length).cache()
    # At most ``length`` different window lengths.
    lengths = sorted(r[0] for r in tests.select(F.size("window")).distinct().collect())
    scans = max(1, -(-tests.count() // KEYS_PER_SCAN))

    split = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"), words(F.col(text)).alias("words"))
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # A key of 0 in a list of its own stands for the document, so that those without a finding stay.
    itself = F.struct(F.lit(0).alias("length"), F.array(F.lit(0).cast("long")).alias("keys"))
    lists = F.array(itself, *[F.struct(F.lit(n).alias("length"), _keys(F.col("hashes"), n).alias("keys")) for n in lengths])
    scanned = hashed.select("doc", "text_hash", "words", F.explode(lists).alias("list"))
    scanned = scanned.select("doc", "text_hash", "words", "list.length", F.posexplode("list.keys").alias("at", "key"))

    def scan(part: int) -> DataFrame:
        keys = tests.where(F.pmod("key", F.lit(scans)) == part).select("key")
        if part == 0:
            keys = keys.unionAll(docs.sparkSession.range(1).select(F.col("id").alias("key")))
        return scanned.join(F.broadcast(keys.distinct()), "key", "left_semi")

    met = reduce(DataFrame.unionAll, map(scan, range(scans))).select(
        "doc", "text_hash", "length", "at", "key", F.size("words").alias("n_words"), F.slice("words", F.col("at") + 1, F.col("length")).alias("own")
    )
    same = (met["key"] == tests["key"]) & (met["own"] == tests["window"])
    place = F.when(F.col("items").isNotNull(), F.struct("at", "length"))
    found = met.join(tests, same, "left").groupBy("doc", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(F.col("length") == 0).alias("copies"),
        F.collect_set(place).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1))))
    first = F.array_sort(F.array_except("covered", F.transform("covered", lambda i: i + 1)))
    last = F.array_sort(F.array_except("covered", F.transform("covered", lambda i: i - 1)))
    spans = F.zip_with(first, last, lambda a, b: F.named_struct(F.lit("from"), a, F.lit("to"), b + 1))
    return found.withColumn("covered", covered).select(
        F.col("doc").alias(doc_id), "text_hash", "n_words", spans.alias("spans"), "items", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")
    ).drop("_copy")


def _found_in(docs: DataFrame, found: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, Column]:
    """The findings of contaminated documents, once each, and how ``docs`` meets them."""
    hit = found.where(F.size("spans") > 0).select(F.col(doc_id).alias("_hit_doc"), F.col("text_hash").alias("_hit_text"), F.col("spans").alias("_hit_spans"))
    hit = hit.dropDuplicates(["_hit_doc", "_hit_text"])
    return hit, docs[doc_id].eqNullSafe(hit["_hit_doc"]) & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == hit["_hit_text"])


def drop_documents(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those in which :func:`find` found anything."""
    hit, same = _found_in(docs, found, doc_id, text)
    return docs.join(hit, same, "left_anti")


def cut_spans(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the words that :func:`find` found taken out of their texts, each with what stands before it."""
    hit, same = _found_in(docs, found, doc_id, text)
    parts = F.regexp_extract_all(text, F.lit(f"[{_GAP}]*[^{_GAP}]+"), F.lit(0))
    kept = F.filter(parts, lambda _, i: ~F.exists("_hit_spans", lambda s: (s["from"] <= i) & (i < s["to"])))
    rest = F.regexp_extract(text, rf"[{_GAP}]*\z", 0)
    cut = F.when(F.col("_hit_spans").isNotNull(), F.concat(F.array_join(kept, ""), rest)).otherwise(F.col(text))
    return docs.join(hit, same, "left").withColumn(text, cut).select(*docs.columns)
