"""Corpus jobs bound to a folder of tables: each takes ``(spark, base_dir)`` and returns one row per input row."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, licences, ngram_join, packing, passages, quality, sharding, toxicity, vectors, warc
from quarry.session import work_path
from quarry.sources.tables import read_table


def encode_documents(spark: SparkSession, base_dir: str, vocab_path: str | None = None) -> DataFrame:
    """Token count of every document, with SHA-256 digests of its ids and of the text decoded from them."""
    path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), path)
    decoded = bpe.decode(encoded.drop("text"), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out() -> F.Column:
    """Whether a document's label is kept for testing: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _toxicity_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> toxicity.Crf:
    labels = read_table(spark, base_dir, "labels").where(~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The labelled documents to learn from are chosen by id, so that only their texts are gathered.
    by_hash = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("toxic") == kind).orderBy(by_hash, "doc_id").limit(toxicity.SAMPLE_DOCS) for kind in (0, 1)]
    return toxicity.learn(docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending spans of every document, learnt from the labels not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, _toxicity_model(spark, base_dir, docs))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "toxic_spans",
    )


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read every record back by its place in the index."""
    root = work_path(spark, "warc")
    index = warc.write(read_table(spark, base_dir, "pages"), root)
    return warc.read(index, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


TRUSTED_DOCS = 100_000  # documents labelled as good to learn from, at most; their ids take some 2 MB


def _quality_ratios(spark: SparkSession, base_dir: str, docs: DataFrame) -> np.ndarray:
    """N-gram ratios of up to ``TRUSTED_DOCS`` documents labelled as good, picked by a hash of their ids, to all documents."""
    good = read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCS).withColumn("good", F.lit(True))
    return quality.fit(docs.select("text", "doc_id").join(F.broadcast(good), "doc_id", "left"), F.col("good"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, log-likelihood ratio and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, _quality_ratios(spark, base_dir, docs))
    passed = ~quality.base_failed() & (F.col("llr") >= quality.THRESHOLD)
    return scored.select("doc_id", *quality.STATS, quality.base_failed().alias("base_failed"), passed.alias("kept"), "llr")


def pack_documents(spark: SparkSession, base_dir: str, vocab_path: str | None = None) -> DataFrame:
    """Place the tokens of all documents into sequences of 1,024, cutting only longer documents."""
    path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = packing.pieces(read_table(spark, base_dir, "documents"), path, 1024, end_id=2, keep_ids=False)
    return packing.pack(cut, 1024)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 24 contiguous shards of nearly equal size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", F.octet_length(text).alias("text_bytes"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.balanced_shards(docs, F.col("text_bytes") + 8, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of at least 0.98."""
    return vectors.near_duplicates(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", "label")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document, by five-word shingles at a similarity of 0.8."""
    return ngram_join.join(read_table(spark, base_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes removed from every document because a passage of 100 bytes occurs earlier, and a digest of the rest."""
    cut = passages.cut_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["to"] - span["from"])
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def scan_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence families found in every document, with the lines that name them; only notices with an ``overlap`` are confirmed by a template."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = licences.find(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("families"),
        F.array_sort(F.collect_list(F.struct("line", "family", "probability", "overlap"))).alias("notices"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").withColumn("n_notices", F.coalesce(F.size("notices"), F.lit(0)))


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and a digest of those items' ids."""
    found = decontamination.find(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["to"] - span["from"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity tagger, learnt from the stored labels, scores below 0.7."""
    scored = toxicity.score(docs, _toxicity_model(spark, base_dir, docs), score_name="_toxicity", spans_name="_toxic_spans")
    return scored.where("_toxicity < 0.7").select(*docs.columns)


def _own_names(docs: DataFrame) -> tuple[DataFrame, list[F.Column]]:
    """``docs`` with prefixed column names, which no result column can clash with, and the way back."""
    return docs.toDF(*[f"_own_{c}" for c in docs.columns]), [F.col(f"_own_{c}").alias(c) for c in docs.columns]


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and resemble those labelled as good."""
    own, back = _own_names(docs)
    scored = quality.score(own, _quality_ratios(spark, base_dir, docs), text="_own_text")
    return scored.where(~quality.base_failed() & (F.col("llr") >= quality.THRESHOLD)).select(*back)


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    own, back = _own_names(docs)
    own = own.withColumns({"key_hash": F.xxhash64("_own_doc_id"), "text_hash": F.xxhash64("_own_text")})
    first = ngram_join.classes(docs).where("is_first").select(F.xxhash64("doc_id").alias("key_hash"), "text_hash")
    # Joined by plain columns, repeated rows lie together already, so that texts move once.
    kept = own.join(first, ["key_hash", "text_hash"], "left_semi")
    return kept.dropDuplicates(["key_hash", "text_hash", "_own_doc_id", "_own_text"]).select(*back)


def _whole_characters(piece: F.Column) -> F.Column:
    """UTF-8 bytes as text, without the parts of characters cut at either end."""
    cut = r"^[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    return F.encode(F.regexp_replace(F.decode(piece, "ISO-8859-1"), cut, ""), "ISO-8859-1").cast("string")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents without passages of 100 bytes or more that occur earlier; halves of cut characters go too."""
    own, back = _own_names(docs)
    cut = passages.cut_repeats(own, key="_own_doc_id", text="_own_text").withColumn("text", F.col("_own_text"))
    data = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.to"))
    ends = F.concat(F.col("removed.from"), F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: _whole_characters(F.substring(data, (a + 1).cast("int"), (b - a).cast("int"))))
    text = F.when(F.size("removed") > 0, F.array_join(pieces, "")).otherwise(F.coalesce("text", F.lit("")))
    cut = cut.withColumn("_own_text", text)
    counted = cut.withColumn("_own_n_chars", F.length("_own_text").cast("long")) if "n_chars" in docs.columns else cut
    return counted.select(*back)


def pack_for_training(spark: SparkSession, docs: DataFrame, base_dir: str, vocab_path: str | None = None) -> DataFrame:
    """Token ids of all documents, placed into sequences of 1,024."""
    path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.pieces(docs, path, 1024, end_id=2), 1024)
