"""Authenticated encryption tokens (the Fernet format) from Spark SQL built-ins.

A key is 44 ASCII bytes: URL-safe base64, with padding, of 32 random bytes;
bytes 1-16 sign and bytes 17-32 encrypt. A token is URL-safe base64 of

    0x80 | 8-byte big-endian seconds | 16-byte IV | AES-128-CBC ciphertext | HMAC-SHA256

where the HMAC, keyed with the signing half, covers everything before it and
the ciphertext carries PKCS#7 padding. Every step is a JVM expression
(``sha2``, ``aes_encrypt``, ``try_aes_decrypt``, base64 and hex codecs), so
tokens are built and checked inside whole-stage code generation. The only
Python is :func:`random_bytes`, which draws keys and IVs from the operating
system's secure generator.
"""

from __future__ import annotations

import base64
import os

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package

VERSION = 0x80
HEADER_BYTES = 1 + 8 + 16  # version, time, IV
MAC_BYTES = 32
BLOCK = 16

# Strict URL-safe base64 with padding: whole quads, then an optional padded tail.
_URLSAFE_B64 = r"^(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?$"


def _random_bytes_udf(n: int, urlsafe_text: bool):
    ship_package()

    @F.pandas_udf(T.BinaryType())
    def draw(anchor: pd.Series) -> pd.Series:
        if urlsafe_text:
            return pd.Series([base64.urlsafe_b64encode(os.urandom(n)) for _ in range(len(anchor))])
        return pd.Series([os.urandom(n) for _ in range(len(anchor))])

    return draw.asNondeterministic()


def random_bytes(n: int, anchor: Column) -> Column:
    """``n`` bytes from the operating system's secure random source, one draw per row.

    ``anchor`` is any column of the rows; it only sizes the batch. The
    expression is non-deterministic, so Spark evaluates it once per row and
    never duplicates it.
    """
    return _random_bytes_udf(n, False)(anchor)


def new_key(anchor: Column) -> Column:
    """A fresh key per row: the 44 ASCII bytes of URL-safe base64 of 32 random bytes."""
    return _random_bytes_udf(32, True)(anchor)


def urlsafe_b64decode(text: Column) -> Column:
    """Bytes of strict, padded, canonical URL-safe base64 text; null for anything else.

    Canonical means the unused low bits of the last character are zero, so
    re-encoding gives the same text back; otherwise two different texts would
    decode to the same bytes and a changed character could go unnoticed.
    """
    ok = F.coalesce(text.rlike(_URLSAFE_B64), F.lit(False))
    std = F.translate(text, "-_", "+/")
    decoded = F.when(ok, F.try_to_binary(std, F.lit("base64")))
    return F.when(urlsafe_b64encode(decoded) == text, decoded)


def urlsafe_b64encode(data: Column) -> Column:
    """Padded URL-safe base64 text of ``data`` on one line."""
    return F.translate(F.regexp_replace(F.base64(data), r"[\r\n]", ""), "+/", "-_")


def _xor_16(key16: Column, byte: int) -> Column:
    """The 16 bytes of ``key16`` each XOR-ed with ``byte``, computed on two 64-bit halves."""
    mask = int.from_bytes(bytes([byte]) * 8, "big", signed=True)
    h = F.hex(key16)
    halves = []
    for start in (1, 17):
        word = F.conv(F.substring(h, start, 16), 16, -10).cast("long")
        halves.append(F.lpad(F.hex(word.bitwiseXOR(F.lit(mask))), 16, "0"))
    return F.unhex(F.concat(*halves))


def hmac_sha256(key16: Column, message: Column) -> Column:
    """HMAC-SHA256 of ``message`` under a 16-byte key (RFC 2104, 64-byte blocks)."""
    ipad = F.concat(_xor_16(key16, 0x36), F.unhex(F.lit("36" * 48)))
    opad = F.concat(_xor_16(key16, 0x5C), F.unhex(F.lit("5c" * 48)))
    inner = F.unhex(F.sha2(F.concat(ipad, message), 256))
    return F.unhex(F.sha2(F.concat(opad, inner), 256))


def key_halves(key: Column) -> tuple[Column, Column]:
    """``(signing, encryption)`` 16-byte halves of a stored key; both null when it is malformed."""
    raw = urlsafe_b64decode(key.cast("string"))
    raw = F.when(F.length(raw) == 32, raw)
    return F.substring(raw, 1, 16), F.substring(raw, 17, 16)


def encrypt(plaintext: Column, key: Column, iv: Column, seconds: Column) -> Column:
    """The token, as ASCII bytes, for ``plaintext`` bytes under ``key`` with a 16-byte ``iv``.

    ``aes_encrypt`` with an explicit IV returns ``IV | ciphertext``, which is
    exactly the middle of the token.
    """
    sign, enc = key_halves(key)
    time8 = F.unhex(F.lpad(F.hex(seconds.cast("long")), 16, "0"))
    body = F.concat(F.unhex(F.lit("80")), time8, F.aes_encrypt(plaintext, enc, F.lit("CBC"), F.lit("PKCS"), iv))
    return F.encode(urlsafe_b64encode(F.concat(body, hmac_sha256(sign, body))), "US-ASCII")


def token_bytes(token: Column) -> Column:
    """Decoded token bytes when ``token`` has the token's shape, else null.

    Shape: strict base64, version byte 0x80, and a ciphertext that is a positive
    multiple of the block size.
    """
    raw = urlsafe_b64decode(token.cast("string"))
    n = F.length(raw)
    ct_len = n - F.lit(HEADER_BYTES + MAC_BYTES)
    well_formed = (
        (ct_len >= BLOCK)
        & (ct_len % BLOCK == 0)
        & (F.hex(F.substring(raw, 1, 1)) == F.lit("80"))
    )
    return F.when(F.coalesce(well_formed, F.lit(False)), raw)


def signature_ok(raw: Column, key: Column) -> Column:
    """Whether decoded token bytes ``raw`` carry a valid HMAC under ``key``."""
    sign, _ = key_halves(key)
    n = F.length(raw)
    body = F.substring(raw, 1, n - MAC_BYTES)
    mac = F.substring(raw, n - MAC_BYTES + 1, MAC_BYTES)
    return F.coalesce(hmac_sha256(sign, body) == mac, F.lit(False))


def decrypt(raw: Column, key: Column) -> Column:
    """Plaintext bytes of decoded token bytes ``raw`` under ``key`` (null when decryption fails).

    Check :func:`signature_ok` first: the plaintext is only meaningful for an
    authenticated token.
    """
    _, enc = key_halves(key)
    n = F.length(raw)
    iv_and_ct = F.substring(raw, 10, n - 9 - MAC_BYTES)
    return F.try_aes_decrypt(iv_and_ct, enc, F.lit("CBC"), F.lit("PKCS"))
