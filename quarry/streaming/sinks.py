"""``foreachBatch`` sinks that stay correct when a micro-batch is retried.

Structured Streaming re-runs a micro-batch with the same id and the same input
after a failure or restart. These sinks therefore write everything a batch
produces under that batch's id, overwriting any earlier attempt, and record
the id in a commit log only once the write has finished. Readers only see
committed batches.

* :class:`AppendSink` writes each batch's rows to ``<root>/b=<id>``; the table
  is the union of the committed batch folders, so no row is lost or repeated.
* :class:`KeyedUpsertSink` keeps a keyed table current by merge-on-read: a
  batch appends only the rows it changes, and :func:`read_latest` takes, per
  key, the row of the newest committed batch on top of the last compacted
  base. A micro-batch writes as much as it changed, not the whole table;
  :func:`compact` folds the batches into a new base when reads grow slow.

Rows whose ``__quarry_deleted`` flag is set hide their key from readers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import read_if_exists

_COMMITS = "_commits"
_ROLLUPS = "_commit_rollup"
_BASES = "_base"
DELETED = "__quarry_deleted"
BATCH = "b"


def _commit(spark: SparkSession, root: str, batch_id: int) -> None:
    marker = spark.createDataFrame([(batch_id,)], "batch_id long")
    marker.write.mode("overwrite").parquet(f"{root}/{_COMMITS}/{BATCH}={batch_id}")


def _rolled_up(spark: SparkSession, root: str) -> tuple[int | None, DataFrame]:
    """The newest roll-up of the commit log: the last id it covers and its ids."""
    rollups = read_if_exists(spark, f"{root}/{_ROLLUPS}", "batch_id long, v long")
    upto = rollups.agg(F.max("v")).first()[0]
    if upto is None:
        return None, spark.createDataFrame([], "batch_id long")
    return upto, rollups.where(F.col("v") == upto).select("batch_id")


def committed(spark: SparkSession, root: str) -> DataFrame:
    """Committed batch ids of ``root``, one row each.

    Each commit is a marker folder ``b=<id>``; ids covered by the newest
    roll-up come from that one file, and only newer markers are opened.
    """
    upto, rolled = _rolled_up(spark, root)
    markers = read_if_exists(spark, f"{root}/{_COMMITS}", f"batch_id long, {BATCH} long")
    if upto is not None:
        markers = markers.where(F.col(BATCH) > upto)
    return rolled.unionByName(markers.select("batch_id")).distinct()


def roll_up_commits(spark: SparkSession, root: str) -> int | None:
    """Write the committed ids of ``root`` as one roll-up file; returns the last id covered."""
    ids = committed(spark, root)
    upto = ids.agg(F.max("batch_id")).first()[0]
    if upto is not None:
        ids.coalesce(1).write.mode("overwrite").parquet(f"{root}/{_ROLLUPS}/v={upto}")
    return upto


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The largest committed batch id (below ``before`` when given), or None."""
    log = committed(spark, root)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    return log.agg(F.max("batch_id")).first()[0]


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id}"


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType([*schema.fields, *fields])


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of a table kept by :class:`AppendSink`, from committed batches only."""
    batches = committed(spark, root).select(F.col("batch_id").alias(BATCH))
    rows = read_if_exists(spark, root, _with(schema, T.StructField(BATCH, T.LongType())))
    return rows.join(batches, BATCH, "left_semi").drop(BATCH)


class AppendSink:
    """Append each micro-batch's rows, transformed by ``fn``, to tables under ``roots``.

    ``fn`` maps a batch to one DataFrame per root (same order as ``roots``).
    """

    def __init__(self, roots: Sequence[str], fn: Callable[[DataFrame], Sequence[DataFrame]]):
        self.roots = list(roots)
        self.fn = fn

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        outputs = self.fn(batch)
        for root, out in zip(self.roots, outputs, strict=True):
            out.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")
        for root in self.roots:
            _commit(batch.sparkSession, root, batch_id)


class KeyedUpsertSink:
    """Keep a table keyed by ``keys`` current from micro-batches of changed rows.

    Each batch holds at most one row per key (as an aggregation in update mode
    emits); a boolean ``__quarry_deleted`` column, when present, marks keys to
    remove. The batch's rows are appended under its id, then committed.
    """

    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch if DELETED in batch.columns else batch.withColumn(DELETED, F.lit(False))
        rows.write.mode("overwrite").parquet(f"{self.root}/{BATCH}={batch_id}")
        _commit(batch.sparkSession, self.root, batch_id)


def _resolve(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], upto: int | None) -> DataFrame:
    """Current rows from the last compacted base plus committed batches after it (up to ``upto``)."""
    keys = list(keys)
    values = [f.name for f in schema.fields if f.name not in keys]
    full = _with(schema, T.StructField(DELETED, T.BooleanType()))
    base_id = last_committed(spark, f"{root}/{_BASES}")
    base = (
        spark.read.schema(full).parquet(version_path(f"{root}/{_BASES}", base_id))
        if base_id is not None
        else spark.createDataFrame([], full)
    )
    batches = committed(spark, root).select(F.col("batch_id").alias(BATCH))
    if base_id is not None:
        batches = batches.where(F.col(BATCH) > base_id)
    if upto is not None:
        batches = batches.where(F.col(BATCH) <= upto)
    rows = read_if_exists(spark, root, _with(full, T.StructField(BATCH, T.LongType()))).join(batches, BATCH, "left_semi")
    stacked = base.withColumn(BATCH, F.lit(-1).cast("long")).unionByName(rows)
    latest = stacked.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in [*values, DELETED]]), F.col(BATCH)).alias("__quarry_row")
    )
    alive = latest.where(~F.coalesce(F.col(f"__quarry_row.{DELETED}"), F.lit(False)))
    return alive.select(*keys, *[F.col(f"__quarry_row.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current rows of a table kept by :class:`KeyedUpsertSink`.

    Per key, the row of the newest committed batch after the last compaction,
    else the compacted base row; keys whose newest row is a deletion are gone.
    The newest row is a ``max_by`` aggregate, so it combines map-side.
    """
    return _resolve(spark, root, schema, keys, None)


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> int | None:
    """Fold the committed batches of ``root`` into a new base; returns the last batch id it covers.

    Safe while the stream keeps appending: batches committed after the covered
    id stay visible on top of the new base.
    """
    upto = last_committed(spark, root)
    if upto is None:
        return None
    folded = _resolve(spark, root, schema, keys, upto).withColumn(DELETED, F.lit(False))
    folded.write.mode("overwrite").parquet(version_path(f"{root}/{_BASES}", upto))
    _commit(spark, f"{root}/{_BASES}", upto)
    roll_up_commits(spark, root)
    return upto
