"""Per-document encryption of JSON tables, with a key store keyed by document id.

Keys are issued once per document, written to the key store and read back
before any use, so a retried job finds the stored key instead of drawing a new
one (a recomputed random column would re-key documents and lose data). Tokens
are built and checked with :mod:`quarry.functions.fernet`. Document and key
tables meet in one join on ``doc_id``; every per-document outcome is a status
column, so failures are rows, not exceptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import fernet
from quarry.functions.json_text import parse_json_text
from quarry.sources.releases import Release, published
from quarry.sources.tables import read_if_exists

STATUSES = ["no_key", "no_document", "bad_token", "bad_signature", "bad_json", "ok"]


def issue_keys(doc_ids: DataFrame, stored_keys: DataFrame, new_keys_path: str) -> DataFrame:
    """Issue a key for every id in ``doc_ids`` without one, store it, and return their new keys as stored.

    ``stored_keys`` is the key store before the job; keys already appended to
    ``new_keys_path`` by an earlier attempt count as stored too, so running the
    job again issues nothing for those documents. New keys are appended in one
    write (files appear only when the write commits) and then read back. Keys
    that ``stored_keys`` has taken over since, and those of documents that are
    gone, stay in the folder but are not returned.
    """
    spark = doc_ids.sparkSession
    earlier = read_if_exists(spark, new_keys_path, "doc_id string, key binary")
    known = stored_keys.select("doc_id").unionByName(earlier.select("doc_id"))
    wanted = doc_ids.select("doc_id").distinct()
    missing = wanted.join(known, "doc_id", "left_anti")
    fresh = missing.select("doc_id", fernet.new_key(F.col("doc_id")).alias("key"))
    fresh.write.mode("append").parquet(new_keys_path)
    issued = spark.read.parquet(new_keys_path)
    return issued.join(stored_keys.select("doc_id"), "doc_id", "left_anti").join(wanted, "doc_id", "left_semi")


def key_store_after_issue(stored_keys: DataFrame, new_keys: DataFrame) -> DataFrame:
    """``doc_id, key, is_new``: the stored keys unchanged plus the newly issued ones."""
    return stored_keys.select("doc_id", "key", F.lit(False).alias("is_new")).unionByName(
        new_keys.select("doc_id", "key", F.lit(True).alias("is_new"))
    )


def encrypt_documents(docs: DataFrame, keys: DataFrame, content_col: str = "content") -> DataFrame:
    """``doc_id, key, token``: each document's JSON text encrypted under its stored key.

    ``keys`` must hold one key per document (as issued by :func:`issue_keys`).
    Each token gets a fresh random IV and the current time.
    """
    joined = docs.select("doc_id", content_col).join(keys.select("doc_id", "key"), "doc_id", "inner")
    with_iv = joined.withColumn("__quarry_iv", fernet.random_bytes(16, F.col("doc_id")))
    token = fernet.encrypt(
        F.col(content_col).cast("binary"),
        F.col("key"),
        F.col("__quarry_iv"),
        F.unix_seconds(F.current_timestamp()),
    )
    return with_iv.select("doc_id", "key", token.alias("token"))


def open_documents(docs: DataFrame, keys: DataFrame, token_col: str = "content") -> DataFrame:
    """``doc_id, status, content, key`` for every id in either table.

    status is the first that applies: ``no_key``, ``no_document``,
    ``bad_token`` (not base64, wrong version or length), ``bad_signature``
    (no key of the id authenticates the token), ``bad_json`` (plaintext not
    UTF-8 JSON) or ``ok``. ``content`` is the plaintext as text, bytes unchanged, and ``key``
    the stored key that authenticated the token; both are null where none did.
    """
    d = docs.select("doc_id", F.col(token_col).alias("__quarry_token"))
    k = keys.select("doc_id", "key")
    pairs = d.join(k, "doc_id", "full_outer")
    raw = fernet.token_bytes(F.col("__quarry_token"))
    pairs = pairs.select(
        "doc_id",
        "key",
        F.col("__quarry_token").isNotNull().alias("has_doc"),
        F.col("key").isNotNull().alias("has_key"),
        raw.alias("raw"),
    )
    checked = pairs.select(
        "doc_id",
        "key",
        "has_doc",
        "has_key",
        F.col("raw").isNotNull().alias("token_ok"),
        fernet.signature_ok(F.col("raw"), F.col("key")).alias("sig_ok"),
        F.col("raw"),
    )
    plain = F.when(F.col("sig_ok"), fernet.decrypt(F.col("raw"), F.col("key")))
    text = plain.cast("string")
    json_ok = F.coalesce(F.is_valid_utf8(text) & parse_json_text(text).isNotNull(), F.lit(False))
    checked = checked.select(
        "doc_id",
        "has_doc",
        "has_key",
        "token_ok",
        "sig_ok",
        F.when(F.col("sig_ok"), F.struct(json_ok.alias("json_ok"), text.alias("content"), F.col("key").alias("key"))).alias(
            "valid"
        ),
    )
    per_id = checked.groupBy("doc_id").agg(
        F.max("has_doc").alias("has_doc"),
        F.max("has_key").alias("has_key"),
        F.max("token_ok").alias("token_ok"),
        F.max("sig_ok").alias("sig_ok"),
        F.max("valid").alias("valid"),
    )
    status = (
        F.when(~F.col("has_key"), F.lit("no_key"))
        .when(~F.col("has_doc"), F.lit("no_document"))
        .when(~F.col("token_ok"), F.lit("bad_token"))
        .when(~F.col("sig_ok"), F.lit("bad_signature"))
        .when(~F.col("valid.json_ok"), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    return per_id.select("doc_id", status.alias("status"), F.col("valid.content").alias("content"), F.col("valid.key").alias("key"))


def decrypt_documents(docs: DataFrame, keys: DataFrame, token_col: str = "content") -> DataFrame:
    """:func:`open_documents` with ``content`` and ``key`` for ok rows only."""
    return open_documents(docs, keys, token_col).select(
        "doc_id",
        "status",
        F.when(F.col("status") == "ok", F.col("content")).alias("content"),
        F.when(F.col("status") == "ok", F.col("key")).alias("key"),
    )


READABLE = ["ok", "bad_json"]  # statuses of documents that their key opens


def rotate_keys(docs: DataFrame, keys: DataFrame, root: str) -> DataFrame:
    """Give every readable document a new key: ``doc_id, status, key, token`` per document.

    ``status`` is that of the stored document. Unreadable ones keep their token
    and have no key. The new keys are stored first, below ``root``, then the new
    tokens; these are opened with the new keys and compared with the old
    plaintexts, and only then published. A run that stops before can be repeated:
    it finds its keys again, and until it is through :func:`current_vault`
    gives the old documents and keys, which are never changed. A finished
    rotation is not repeated; the next one needs another ``root``.
    """
    spark = docs.sparkSession
    done = published(spark, root)
    if done:
        return spark.read.parquet(done["documents"])
    stored = docs.select("doc_id", F.col("content").alias("old_token"))
    opened = open_documents(docs, keys).select("doc_id", "status", "content")
    readable = opened.where(F.col("status").isin(READABLE))
    new_keys = issue_keys(readable, spark.createDataFrame([], "doc_id string, key binary"), f"{root}/keys")

    release = Release(spark, root)
    fresh = encrypt_documents(readable, new_keys).withColumn("token", F.col("token").cast("binary"))
    rotated = stored.join(opened.select("doc_id", "status"), "doc_id").join(fresh, "doc_id", "left")
    rotated.select("doc_id", "status", "key", F.coalesce("token", "old_token").alias("token")).write.parquet(release.path("documents"))

    written = spark.read.parquet(release.outputs["documents"]).where("key IS NOT NULL")
    reopened = open_documents(written.select("doc_id", F.col("token").alias("content")), written).select("doc_id", F.col("content").alias("again"))
    lost = readable.join(reopened, "doc_id", "left").where(~F.col("content").eqNullSafe(F.col("again")))
    if not lost.isEmpty():
        raise RuntimeError("new tokens do not open to the old documents; nothing was published")
    release.publish()
    return spark.read.parquet(release.outputs["documents"])


def current_vault(docs: DataFrame, keys: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Documents (``doc_id, content``) and keys to read now: the rotated ones once :func:`rotate_keys` is through."""
    done = published(docs.sparkSession, root)
    if not done:
        return docs.select("doc_id", "content"), keys.select("doc_id", "key")
    rotated = docs.sparkSession.read.parquet(done["documents"])
    return rotated.select("doc_id", F.col("token").alias("content")), rotated.where("key IS NOT NULL").select("doc_id", "key")


def key_audit(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``doc_id, issue``: documents without keys, keys without documents, ids with several keys."""
    doc_ids = docs.select("doc_id").distinct()
    key_counts = keys.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    no_key = doc_ids.join(key_counts, "doc_id", "left_anti").select("doc_id", F.lit("no_key").alias("issue"))
    no_doc = key_counts.join(doc_ids, "doc_id", "left_anti").select("doc_id", F.lit("no_document").alias("issue"))
    dup = key_counts.where(F.col("n") > 1).select("doc_id", F.lit("duplicate_key").alias("issue"))
    return no_key.unionByName(no_doc).unionByName(dup)


def key_lookup(keys: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Every stored key row whose ``doc_id`` is in ``doc_ids``, compared exactly."""
    return keys.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")


def export_keys(decrypted: DataFrame, allow_secret_export: bool = False) -> DataFrame:
    """``doc_id, key`` (as text) of successfully decrypted documents.

    This copies secrets, so it runs only when ``allow_secret_export`` is set.
    """
    if not allow_secret_export:
        raise PermissionError("exporting keys copies secrets; pass allow_secret_export=True to run it")
    ok = decrypted.where(F.col("status") == "ok")
    return ok.select("doc_id", F.col("key").cast("string").alias("key"))


def same_json(a: str, b: str) -> F.Column:
    """Whether two JSON texts are equal as values (object key order ignored)."""
    return F.coalesce(
        F.to_json(F.try_parse_json(F.col(a))) == F.to_json(F.try_parse_json(F.col(b))), F.lit(False)
    )
