"""Files that each hold one JSON array of records, split into their elements.

Spark's JSON reader takes such a file as a whole: one element that repeats a key
spoils the file, and places in the array are lost. Here the elements are read
one after the other, so each is accepted or rejected on its own. A file is read
by one task and has to fit in its memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.arrow import record_batches
from quarry.session import ship_package

_SPACE = re.compile(r"[ \t\r\n]*")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, content`` for every file at ``path``, and a column for each ``name=value`` folder."""
    files = spark.read.text(path, wholetext=True)
    return files.withColumnRenamed("value", "content").withColumn("file", F.col("_metadata.file_path"))


def _refuse(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def elements(text: str) -> Iterator[tuple[object, str, bool]]:
    """Each element's value and JSON text, and whether an object in it repeats a key.

    Numbers are decimals, so that they keep their digits. Raises TypeError if
    ``text`` is JSON but no array, and ValueError if it is not exactly one JSON value.
    """
    repeats: list[bool] = []

    def members(pairs: list[tuple[str, object]]) -> dict:
        found = dict(pairs)
        if len(found) < len(pairs):
            repeats.append(True)
        return found

    read = json.JSONDecoder(object_pairs_hook=members, parse_int=Decimal, parse_float=Decimal, parse_constant=_refuse).raw_decode

    def skip(at: int) -> int:
        return _SPACE.match(text, at).end()

    at = skip(0)
    if text[at : at + 1] != "[":
        if skip(read(text, at)[1]) < len(text):
            raise ValueError("text after the value")
        raise TypeError("not an array")
    at = skip(at + 1)
    more = text[at : at + 1] != "]"
    while more:
        repeats.clear()
        value, end = read(text, at)
        yield value, text[at:end], bool(repeats)
        at = skip(end)
        more = text[at : at + 1] == ","
        if more:
            at = skip(at + 1)
    if text[at : at + 1] != "]" or skip(at + 1) < len(text):
        raise ValueError("no single array")


def digits(number: Decimal) -> str:
    """A number in plain notation without needless zeros; very large and small ones keep their exponent."""
    if not -40 < number.adjusted() < 40:
        return str(number)
    text = format(number, "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return digits(value) if isinstance(value, Decimal) else json.dumps(value, ensure_ascii=False, default=float)


def _sound(text: str | None) -> str | None:
    """Text that UTF-8 can hold: half surrogate pairs become question marks."""
    return text if text is None or text.isascii() else text.encode("utf-8", "replace").decode()


def keyword_record(value: object, repeats: bool) -> tuple[str | None, list[str | None] | None, str | None]:
    """``pmid, ot, reason`` of one element; ``reason`` tells why it is rejected."""
    if not isinstance(value, dict):
        return None, None, "not_object"
    if repeats:
        return None, None, "repeated_key"
    pmid, ot = value.get("PMID"), value.get("OT")
    pmid = digits(pmid) if isinstance(pmid, Decimal) else pmid.strip(" \t\r\n") if isinstance(pmid, str) else None
    if not pmid:
        return None, None, "missing_pmid"
    each = ot if isinstance(ot, list) else [] if ot is None else [ot]
    return _sound(pmid), [_sound(_text(v)) for v in each], None


def keyword_records(files: DataFrame, key: str = "file", content: str = "content") -> DataFrame:
    """``key, position, pmid, ot, reason, json`` for every element of every file.

    ``position`` counts all elements from 0. PMID is trimmed, or a number's
    digits. OT is kept as an array, a single value becomes an array of one, and a
    missing or null one an empty array. Rejected elements have a ``reason``
    (``not_object``, ``repeated_key`` or ``missing_pmid``) and their JSON text. A file that is not
    exactly one array gives one row without a position: ``invalid_json`` or ``not_array``.
    """
    spark = files.sparkSession
    ship_package(spark)
    source = files.select(F.col(key).alias("key"), F.col(content).alias("content"))
    schema = StructType([source.schema["key"], *spark.createDataFrame([], "position int, pmid string, ot array<string>, reason string, json string").schema])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = []
                try:
                    for position, (value, own, repeats) in enumerate(elements(text.as_py() or "")):
                        pmid, ot, reason = keyword_record(value, repeats)
                        found.append((name, position, pmid, ot, reason, _sound(own) if reason else None))
                except TypeError:
                    found = [(name, None, None, None, "not_array", None)]
                except (ValueError, RecursionError):
                    found = [(name, None, None, None, "invalid_json", None)]
                yield from found

    return source.mapInArrow(lambda batches: record_batches(rows(batches), schema), schema).withColumnRenamed("key", key)
