"""Encrypted-document jobs over ``vault_docs`` and ``vault_keys``, and over documents built from MEDLINE records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import vault
from quarry.plans.literature import parsed_records
from quarry.session import lasting_path, work_path
from quarry.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "vault_docs"), read_table(spark, base_dir, "vault_keys")


def vault_issue_keys(spark: SparkSession, base_dir: str, new_keys_path: str | None = None) -> DataFrame:
    """Issue and store a new key for every stored document without one; return the key store.

    New keys are kept in ``new_keys_path``, where the next run finds them.
    """
    docs, keys = _inputs(spark, base_dir)
    new_keys = vault.issue_keys(docs, keys, new_keys_path or lasting_path(spark, base_dir, "vault_new_keys"))
    return vault.key_store_after_issue(keys, new_keys)


def record_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, content``: one JSON document ``{"title", "body"}`` per MEDLINE record with a PMID."""
    records = parsed_records(spark, base_dir).where(F.col("pmid").isNotNull())
    doc = F.to_json(F.struct(F.col("title"), F.col("abstract").alias("body")), {"ignoreNullFields": "false"})
    return records.select(F.concat(F.lit("rec_"), F.col("record_id").cast("string")).alias("doc_id"), doc.alias("content"))


def _encrypt_records(spark: SparkSession, base_dir: str, keys_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    docs = record_documents(spark, base_dir)
    no_keys = spark.createDataFrame([], "doc_id string, key binary")
    keys = vault.issue_keys(docs, no_keys, keys_path or lasting_path(spark, base_dir, "record_keys"))
    tokens_path = work_path(spark, "record_tokens")
    vault.encrypt_documents(docs, keys).write.mode("errorifexists").parquet(tokens_path)
    return docs, spark.read.parquet(tokens_path)


def vault_encrypt_documents(spark: SparkSession, base_dir: str, keys_path: str | None = None) -> DataFrame:
    """Encrypt each record document under its own key: keys are stored first, then the tokens.

    Keys are kept in ``keys_path``, and the next run uses them again.
    """
    _, tokens = _encrypt_records(spark, base_dir, keys_path)
    return tokens


def vault_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored keys of the stored documents' ids."""
    docs, keys = _inputs(spark, base_dir)
    return vault.key_lookup(keys, docs)


VAULT_KEY_LOOKUP_SQL = "SELECT doc_id, key FROM vault_keys WHERE doc_id IN (SELECT doc_id FROM vault_docs)"


def _decrypted(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, keys = _inputs(spark, base_dir)
    return vault.decrypt_documents(docs, keys)


def vault_decrypt_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authenticate, decrypt and parse every stored document; ok rows and rejects are stored apart."""
    path = work_path(spark, "vault_decrypt_status")
    _decrypted(spark, base_dir).write.mode("errorifexists").parquet(path)
    result = spark.read.parquet(path)
    ok = result.where(F.col("status") == "ok").select("doc_id", F.col("content"))
    ok.write.mode("errorifexists").parquet(work_path(spark, "documents_decrypt"))
    result.where(F.col("status") != "ok").select("doc_id", "status").write.mode("errorifexists").parquet(
        work_path(spark, "documents_decrypt_rejects")
    )
    return result.select("doc_id", "status", "content")


def vault_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without keys, keys without documents and ids with several keys."""
    return vault.key_audit(*_inputs(spark, base_dir))


VAULT_KEY_AUDIT_SQL = """
SELECT doc_id, 'no_key' AS issue FROM (SELECT DISTINCT doc_id FROM vault_docs) WHERE doc_id NOT IN (SELECT doc_id FROM vault_keys)
UNION ALL SELECT doc_id, 'no_document' FROM (SELECT DISTINCT doc_id FROM vault_keys) WHERE doc_id NOT IN (SELECT doc_id FROM vault_docs)
UNION ALL SELECT doc_id, 'duplicate_key' FROM vault_keys GROUP BY doc_id HAVING count(*) > 1
"""


def vault_key_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of successfully decrypted documents as text; an explicit opt-in, as it copies secrets."""
    exported = vault.export_keys(_decrypted(spark, base_dir), allow_secret_export=True)
    path = work_path(spark, "key_store_decrypt")
    exported.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def vault_key_rotation(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Re-encrypt every readable document under a new key; unreadable ones stay as they are.

    Pass the same ``root`` again to resume a rotation that was stopped.
    """
    return vault.rotate_keys(*_inputs(spark, base_dir), root or work_path(spark, "vault_rotation"))


def vault_roundtrip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encrypt every record document under a new key, decrypt it again and compare the JSON."""
    docs, tokens = _encrypt_records(spark, base_dir, work_path(spark, "roundtrip_keys"))
    decrypted = vault.decrypt_documents(
        tokens.select("doc_id", F.col("token").alias("content")), tokens.select("doc_id", "key")
    )
    joined = decrypted.join(docs.select("doc_id", F.col("content").alias("original")), "doc_id", "full_outer")
    return joined.select("doc_id", "status", vault.same_json("content", "original").alias("same"))
