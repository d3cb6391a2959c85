"""Encrypted documents: the token format, round trips, tampering and key-store rules."""

from __future__ import annotations

import base64
import json

import pytest
from pyspark.sql import functions as F

from quarry.functions import fernet
from quarry.operators import vault
from quarry.plans import vault as plans
from tests.conftest import duck_connection, multiset

# The published example of the token specification (a test vector, not a secret).
SPEC_KEY = b"cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = (
    b"gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="
)


def test_spec_vector_decrypts_and_encrypts(spark):
    df = spark.createDataFrame([(SPEC_KEY, SPEC_TOKEN)], "key binary, token binary")
    raw = fernet.token_bytes(F.col("token"))
    row = df.select(
        fernet.signature_ok(raw, F.col("key")).alias("ok"), fernet.decrypt(raw, F.col("key")).cast("string").alias("pt")
    ).first()
    assert row.ok and row.pt == "hello"
    iv = F.unhex(F.lit("000102030405060708090a0b0c0d0e0f"))
    token = df.select(fernet.encrypt(F.lit(b"hello"), F.col("key"), iv, F.lit(499162800)).alias("t")).first().t
    assert bytes(token) == SPEC_TOKEN


def _docs(spark):
    # Invented documents, including non-ASCII text and a null field.
    rows = [
        ("doc_1", json.dumps({"title": "Sensitive Document", "body": "This is a secure document."})),
        ("doc_2", json.dumps({"title": "Königsberg", "body": "sieben Brücken ✓", "tags": ["a", "b"]}, ensure_ascii=False)),
        ("doc_3", json.dumps({"title": "t", "meta": {"x": None}})),
    ]
    return spark.createDataFrame(rows, "doc_id string, content string")


def test_round_trip_and_key_reuse(spark, tmp_path):
    docs = _docs(spark)
    empty = spark.createDataFrame([], "doc_id string, key binary")
    store = str(tmp_path / "keys")
    keys = vault.issue_keys(docs, empty, store)
    assert keys.count() == 3
    assert all(len(bytes(r.key)) == 44 for r in keys.collect())
    assert len({bytes(r.key) for r in keys.collect()}) == 3
    # Running again issues nothing new: the stored keys are found.
    again = vault.issue_keys(docs, empty, store)
    assert multiset(again.collect()) == multiset(keys.collect())

    tokens = vault.encrypt_documents(docs, keys).cache()
    dec = vault.decrypt_documents(tokens.select("doc_id", F.col("token").alias("content")), keys)
    got = {r.doc_id: (r.status, r.content) for r in dec.collect()}
    want = {r.doc_id: r.content for r in docs.collect()}
    assert {k: v[0] for k, v in got.items()} == {k: "ok" for k in want}
    for k, text in want.items():
        assert json.loads(got[k][1]) == json.loads(text)


def _flip(token: bytes, pos: int) -> bytes:
    alphabet = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
    c = token[pos]
    repl = alphabet[(alphabet.index(c) + 1) % 64] if c in alphabet else ord("A")
    return token[:pos] + bytes([repl]) + token[pos + 1 :]


def test_every_single_character_change_is_rejected(spark):
    n = len(SPEC_TOKEN) - 2  # the two padding characters stay
    rows = [(f"d{i}", _flip(SPEC_TOKEN, i)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, content binary")
    keys = spark.createDataFrame([(f"d{i}", SPEC_KEY) for i in range(n)], "doc_id string, key binary")
    statuses = {r.status for r in vault.decrypt_documents(docs, keys).collect()}
    assert statuses <= {"bad_signature", "bad_token"}


def test_statuses(spark):
    key2 = base64.urlsafe_b64encode(bytes(range(32)))
    docs = spark.createDataFrame(
        [
            ("ok", SPEC_TOKEN),
            ("wrong_key", SPEC_TOKEN),
            ("two_keys", SPEC_TOKEN),
            ("not_a_token", b"hello world"),
            ("truncated", SPEC_TOKEN[:60]),
            ("keyless", SPEC_TOKEN),
        ],
        "doc_id string, content binary",
    )
    keys = spark.createDataFrame(
        [("ok", SPEC_KEY), ("wrong_key", key2), ("two_keys", key2), ("two_keys", SPEC_KEY),
         ("not_a_token", SPEC_KEY), ("truncated", SPEC_KEY), ("orphan", SPEC_KEY)],
        "doc_id string, key binary",
    )
    got = {r.doc_id: r.status for r in vault.decrypt_documents(docs, keys).collect()}
    # "hello" is not JSON, so authenticated documents of the vector report bad_json.
    assert got == {
        "ok": "bad_json",
        "wrong_key": "bad_signature",
        "two_keys": "bad_json",
        "not_a_token": "bad_token",
        "truncated": "bad_token",
        "keyless": "no_key",
        "orphan": "no_document",
    }


def test_export_needs_opt_in(spark):
    df = spark.createDataFrame([("a", "ok", "{}", SPEC_KEY)], "doc_id string, status string, content string, key binary")
    with pytest.raises(PermissionError):
        vault.export_keys(df)
    assert vault.export_keys(df, allow_secret_export=True).first().key == SPEC_KEY.decode()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = duck_connection(base)
    assert multiset(plans.vault_key_audit(spark, base).collect()) == multiset(con.execute(plans.VAULT_KEY_AUDIT_SQL).fetchall())
    assert multiset(plans.vault_key_lookup(spark, base).collect()) == multiset(con.execute(plans.VAULT_KEY_LOOKUP_SQL).fetchall())
    status = plans.vault_decrypt_documents(spark, base)
    ids = {r[0] for r in con.execute("SELECT doc_id FROM vault_docs UNION SELECT doc_id FROM vault_keys").fetchall()}
    rows = status.collect()
    assert {r.doc_id for r in rows} == ids and len(rows) == len(ids)
    for r in rows:
        assert (r.content is not None) == (r.status == "ok")
        if r.status == "ok":
            json.loads(r.content)
    store = plans.vault_issue_keys(spark, base).collect()
    new = [r for r in store if r.is_new]
    missing = {r[0] for r in con.execute(
        "SELECT DISTINCT doc_id FROM vault_docs WHERE doc_id NOT IN (SELECT doc_id FROM vault_keys)").fetchall()}
    assert {r.doc_id for r in new} == missing and len(new) == len(missing)


def test_round_trip_on_records(spark, data_root):
    rows = plans.vault_roundtrip_check(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r.status == "ok" and r.same for r in rows)


def test_keys_taken_over_by_the_store_are_not_new(spark, tmp_path):
    docs = spark.createDataFrame([("a",), ("b",), ("c",)], "doc_id string")
    none, path = spark.createDataFrame([], "doc_id string, key binary"), str(tmp_path / "new")
    first = vault.issue_keys(docs, none, path).collect()
    store = spark.createDataFrame([r for r in first if r.doc_id == "a"], "doc_id string, key binary")
    later = vault.issue_keys(docs.where("doc_id != 'c'"), store, path)
    assert multiset(later.collect()) == multiset([r for r in first if r.doc_id == "b"])
    assert vault.key_store_after_issue(store, later).count() == 2


def test_second_run_issues_no_new_keys(spark, odd_dir, tmp_path):
    store = str(tmp_path / "keys")
    first, second = (plans.vault_issue_keys(spark, odd_dir, store).collect() for _ in range(2))
    assert any(r.is_new for r in first) and multiset(first) == multiset(second)
    keys = [{r.doc_id: bytes(r.key) for r in plans.vault_encrypt_documents(spark, odd_dir).collect()} for _ in range(2)]
    assert keys[0] and keys[0] == keys[1]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rotation_keeps_every_plaintext(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    docs, keys = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("vault_docs", "vault_keys"))
    old = {r.doc_id: r for r in vault.open_documents(docs, keys).where("status != 'no_document'").collect()}
    rows = {r.doc_id: r for r in plans.vault_key_rotation(spark, base).collect()}
    stored = {r.doc_id: bytes(r.content) for r in docs.collect()}
    assert {i: r.status for i, r in rows.items()} == {i: r.status for i, r in old.items()}
    fresh = [bytes(r.key) for r in rows.values() if r.key]
    assert len(set(fresh)) == len(fresh) and not set(fresh) & {bytes(r.key) for r in keys.collect()}
    new_docs = spark.createDataFrame([(i, r.token) for i, r in rows.items()], "doc_id string, content binary")
    new_keys = spark.createDataFrame([(i, r.key) for i, r in rows.items() if r.key], "doc_id string, key binary")
    again = {r.doc_id: r for r in vault.open_documents(new_docs, new_keys).collect()}
    for i, r in rows.items():
        readable = r.status in vault.READABLE
        assert readable == (r.key is not None)
        if readable:
            assert (again[i].status, again[i].content) == (old[i].status, old[i].content)
        else:
            assert bytes(r.token) == stored[i]


def test_rotation_can_stop_after_any_step(spark, odd_dir, tmp_path, monkeypatch):
    docs, keys = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("vault_docs", "vault_keys"))
    root = str(tmp_path / "rotation")

    def readable():
        opened = vault.open_documents(*vault.current_vault(docs, keys, root))
        return {r.doc_id: r.content for r in opened.where(F.col("status").isin(vault.READABLE)).collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    before, new_keys = readable(), None
    for step in ("encrypt_documents", "Release.path", "Release.publish"):  # after the keys, before the tokens, before publishing
        with monkeypatch.context() as patch:
            patch.setattr(f"quarry.operators.vault.{step}", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                vault.rotate_keys(docs, keys, root)
        stored = multiset(spark.read.parquet(f"{root}/keys").collect())
        assert readable() == before and stored == (new_keys or stored)
        new_keys = stored
    done = multiset(vault.rotate_keys(docs, keys, root).collect())
    assert readable() == before
    assert multiset(spark.read.parquet(f"{root}/keys").collect()) == new_keys
    assert multiset(vault.rotate_keys(docs, keys, root).collect()) == done
