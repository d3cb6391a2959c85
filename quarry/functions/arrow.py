"""Helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 4096
BATCH_CHARACTERS = 1 << 23


def record_batches(rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of limited length and text size."""
    arrow = to_arrow_schema(schema)
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= BATCH_ROWS or size > BATCH_CHARACTERS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()
