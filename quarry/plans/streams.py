"""Streaming jobs run over the stored tables: each table is read as a stream and the job
runs until it has consumed everything present, then its result table is read back.

``root`` is the folder of a job's table and checkpoint. The next run with the same
one resumes there; without it, every run starts afresh in a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import work_path
from quarry.sources.tables import read_table, stream_table
from quarry.streaming import jobs
from quarry.streaming.sinks import read_appended, read_latest

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
KEYWORD_ROWS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("pmid", T.StringType()),
        T.StructField("ot", T.ArrayType(T.StringType())),
    ]
)
HOURLY_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("n_changes", T.LongType()),
    ]
)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def word_count_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running word counts over ``text_lines`` read as a stream."""
    root = root or work_path(spark, "word_counts")
    _run(jobs.word_count_stream(stream_table(spark, base_dir, "text_lines"), f"{root}/table", f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/table", WORD_COUNTS, ["word"])


def person_weight_summary_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The per-person body-weight summary kept current from ``measurement_facts`` read as a stream."""
    root = root or work_path(spark, "weight_summary")
    concepts = read_table(spark, base_dir, "concepts")
    facts = stream_table(spark, base_dir, "measurement_facts")
    _run(jobs.weight_summary_stream(facts, concepts, f"{root}/table", f"{root}/checkpoint"))
    schema = read_table(spark, base_dir, "measurement_facts").schema
    out = T.StructType(
        [
            T.StructField("person_id", T.LongType()),
            T.StructField("first_date", T.DateType()),
            T.StructField("last_date", T.DateType()),
            T.StructField("n_readings", T.LongType()),
            T.StructField("min_weight", schema["value_as_number"].dataType),
            T.StructField("max_weight", schema["value_as_number"].dataType),
        ]
    )
    return read_latest(spark, f"{root}/table", out, ["person_id"])


def order_changes_stream_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The orders table kept current from ``order_changes`` read as a stream."""
    root = root or work_path(spark, "orders_live")
    orders = read_table(spark, base_dir, "shop_orders")
    _run(jobs.order_changes_stream(orders, stream_table(spark, base_dir, "order_changes"), f"{root}/orders", f"{root}/checkpoint"))
    return jobs.orders_table(spark, f"{root}/orders")


def hourly_change_counts_watermark(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Distinct changes per event-time hour and op from ``order_changes`` read as a stream."""
    root = root or work_path(spark, "hourly_changes")
    _run(jobs.hourly_change_counts(stream_table(spark, base_dir, "order_changes"), f"{root}/table", f"{root}/checkpoint"))
    return read_latest(spark, f"{root}/table", HOURLY_COUNTS, ["window_start", "op"])


def medline_stream_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keyword rows appended from ``medline_records`` read as a stream."""
    root = root or work_path(spark, "medline_stream")
    records = stream_table(spark, base_dir, "medline_records")
    _run(jobs.medline_ingest_stream(records, f"{root}/keywords", f"{root}/rejects", f"{root}/checkpoint"))
    return read_appended(spark, f"{root}/keywords", KEYWORD_ROWS)
