"""Structured Streaming jobs: running word counts, a live weight summary, change-feed
upserts, hourly change counts under a watermark, and continuous MEDLINE ingest.

Each job takes a streaming DataFrame (any source: files landing in a folder,
Kafka, ...), a table root and a checkpoint folder, and returns the started
query. Progress and operator state live in the checkpoint, so a stopped job
restarted with the same checkpoint resumes where it left off; the sinks in
:mod:`quarry.streaming.sinks` make a re-run micro-batch overwrite its own
earlier attempt, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import split_spaces
from quarry.operators import changes as ch
from quarry.operators.measurements import BODY_WEIGHT, concept_ids
from quarry.sources.medline import parse_records
from quarry.sources.tables import read_if_exists
from quarry.streaming.sinks import (
    DELETED,
    AppendSink,
    KeyedUpsertSink,
    _commit,
    compact,
    last_committed,
    read_latest,
    version_path,
)


def _start(df: DataFrame, sink, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def word_count_stream(lines: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running ``word, count`` over a stream of lines, kept in a table keyed by word.

    The counts live in the aggregation's state store (one entry per distinct
    word); each micro-batch emits only the words it changed.
    """
    words = lines.select(F.explode(split_spaces("line")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, KeyedUpsertSink(table_root, ["word"]), checkpoint, "update", available_now)


def weight_summary_stream(
    facts: DataFrame, concepts: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-person body-weight summary kept current from a stream of measurement facts.

    Facts are filtered to body-weight readings with a value (a join with the
    small static set of concept ids), then repeated deliveries are dropped by
    ``measurement_id`` before aggregating, so a reading delivered twice, or
    late, counts once. The id state has no watermark on purpose: a late first
    delivery must still count.
    """
    ids = concept_ids(concepts, BODY_WEIGHT)
    readings = facts.where(F.col("value_as_number").isNotNull()).join(
        ids, facts["measurement_concept_id"] == ids["concept_id"], "left_semi"
    )
    unique = readings.dropDuplicates(["measurement_id"])
    summary = unique.groupBy("person_id").agg(
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("value_as_number").alias("min_weight"),
        F.max("value_as_number").alias("max_weight"),
    )
    return _start(summary, KeyedUpsertSink(table_root, ["person_id"]), checkpoint, "update", available_now)


def hourly_change_counts(
    feed: DataFrame, table_root: str, checkpoint: str, delay: str = "1 day", available_now: bool = True
) -> StreamingQuery:
    """``window_start, op, n_changes``: distinct changes per event-time hour and lower-cased op.

    The watermark trails the latest event time by ``delay``; changes older than
    it are dropped as too late. The watermark reads ``least(changed_at,
    ingested_at)``, so a change stamped with a future event time cannot drag
    it ahead of the feed and make punctual changes look late; the counts still
    fall into the hour of ``changed_at``. Redeliveries repeat ``change_id`` and
    are dropped however late they come: a change stamped far ahead may arrive
    again long after the watermark has passed its first delivery, so the state
    keeps every id. The hourly counts are one small state row per hour and op.
    """
    ntz = feed.schema["changed_at"].dataType.typeName() == "timestamp_ntz"

    def instant(c: str):
        # Watermarks need time-zone-aware timestamps: read wall-clock times as UTC,
        # whatever the session time zone, so no local clock change can shift them.
        if not ntz:
            return F.col(c)
        col = F.col(c)
        return F.make_timestamp(
            F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
            F.date_part(F.lit("SECOND"), col), F.lit("UTC"),
        )

    timed = (
        feed.where(F.col("changed_at").isNotNull())
        .withColumn("watermark_time", F.least(instant("changed_at"), instant("ingested_at")))
        .withWatermark("watermark_time", delay)
    )
    unique = timed.dropDuplicates(["change_id"])
    c = F.col("changed_at")
    hour = (
        F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
        if ntz
        else F.window("changed_at", "1 hour").getField("start")
    )
    out = unique.groupBy(hour.alias("window_start"), F.lower("op").alias("op")).agg(F.count(F.lit(1)).alias("n_changes"))
    return _start(out, KeyedUpsertSink(table_root, ["window_start", "op"]), checkpoint, "update", available_now)


def medline_ingest_stream(
    records: DataFrame, keywords_root: str, rejects_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append ``record_id, pmid, ot`` for each arriving MEDLINE record; records without a PMID go to rejects."""

    def split(batch: DataFrame):
        parsed = parse_records(batch.select("record_id", "fetched_at", "medline"), "medline", ["record_id", "fetched_at"])
        good = parsed.where(F.col("pmid").isNotNull()).select("record_id", "pmid", F.col("keywords").alias("ot"))
        bad = parsed.where(F.col("pmid").isNull()).select("record_id", "fetched_at")
        return [good, bad]

    return _start(records, AppendSink([keywords_root, rejects_root], split), checkpoint, "append", available_now)


class ChangeFeedMerger:
    """``foreachBatch`` function applying change-feed micro-batches to the orders table.

    Every batch's usable deliveries are appended to a change log under
    ``<root>/changes``. The orders the batch touches are recomputed from their
    base rows and their whole logged history, so a late change still takes
    effect by ``changed_at`` and a redelivered one (same ``change_id``)
    applies once, as first delivered. An order that an earlier delivery of one of
    the batch's changes named counts as touched too. Only those orders are written: their new rows, and a
    deletion marker for orders that no longer exist, are appended to the table
    under ``<root>/table`` (merge-on-read, see
    :class:`quarry.streaming.sinks.KeyedUpsertSink`), so a micro-batch writes
    in proportion to the orders it touched.
    """

    def __init__(self, base: DataFrame, root: str):
        self.base = base
        self.log_root = f"{root}/changes"
        self.table = KeyedUpsertSink(f"{root}/table", ["order_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ch.usable_deliveries(batch).write.mode("overwrite").parquet(f"{self.log_root}/b={batch_id}")
        log_schema = (
            "change_id long, ingested_at timestamp_ntz, changed_at timestamp_ntz, order_id long, op string, status string, "
            "amount_cents int, b long"
        )
        log = read_if_exists(spark, self.log_root, log_schema).where(F.col("b") <= batch_id)
        arrived = log.where(F.col("b") == batch_id).select("change_id").distinct()
        touched = log.join(arrived, "change_id", "left_semi").select("order_id").distinct().cache()
        involved = log.join(touched, "order_id", "left_semi").select("change_id").distinct()
        history = ch.valid_changes(log.join(involved, "change_id", "left_semi")).join(touched, "order_id", "left_semi")
        fresh = ch.apply_changes(self.base.join(touched, "order_id", "left_semi"), history)
        gone = touched.join(fresh.select("order_id"), "order_id", "left_anti")
        marked = fresh.withColumn(DELETED, F.lit(False)).unionByName(
            gone.withColumn(DELETED, F.lit(True)), allowMissingColumns=True
        )
        self.table(marked, batch_id)
        touched.unpersist()


def order_changes_stream(
    orders: DataFrame, feed: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply a change-feed stream to the orders table under ``root``.

    The resolved base rows are stored once (kept across restarts) as both the
    starting table and the rows touched orders are recomputed from. Read the
    table with :func:`orders_table`.
    """
    spark = orders.sparkSession
    base_root = f"{root}/table/_base"
    if last_committed(spark, base_root) is None:
        start = ch.resolve_base(orders).withColumn("last_change_id", F.lit(None).cast("long"))
        start.withColumn(DELETED, F.lit(False)).write.mode("overwrite").parquet(version_path(base_root, -1))
        _commit(spark, base_root, -1)
    base = spark.read.parquet(version_path(base_root, -1)).drop("last_change_id", DELETED)
    return _start(feed, ChangeFeedMerger(base, root), checkpoint, "append", available_now)


MERGED_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("amount_cents", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("last_change_id", T.LongType()),
    ]
)


def orders_table(spark, root: str) -> DataFrame:
    """The current orders table kept by :func:`order_changes_stream` under ``root``."""
    return read_latest(spark, f"{root}/table", MERGED_ORDERS, ["order_id"])


def compact_orders_table(spark, root: str) -> int | None:
    """Fold the committed micro-batches of the orders table under ``root`` into a new base.

    Reads stay correct while the stream runs; the rows that touched orders are
    recomputed from are kept separately, so compaction never changes a merge.
    """
    return compact(spark, f"{root}/table", MERGED_ORDERS, ["order_id"])
