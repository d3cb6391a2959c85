"""Streaming jobs: stopped midway and restarted from their checkpoint, they end equal to the batch jobs."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import changes, keyed, measurements
from quarry.plans import literature, streams
from quarry.streaming import jobs
from quarry.streaming.sinks import KeyedUpsertSink, compact, read_appended, read_latest
from tests.conftest import multiset

CHUNKS = 4


def stage(table_path: str, landing: str, order_col: str, first: int, last: int) -> None:
    """Write chunks ``first .. last-1`` of the table, in ``order_col`` order, as files with rising mtimes."""
    os.makedirs(landing, exist_ok=True)
    t = pq.read_table(table_path)
    t = t.take(pc.sort_indices(t, sort_keys=[(order_col, "ascending")]))
    size = -(-t.num_rows // CHUNKS)
    now = time.time()
    for i in range(first, last):
        path = f"{landing}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * size, size), path)
        os.utime(path, (now + i, now + i))


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def stream_of(spark, table_path: str, landing: str):
    schema = spark.read.parquet(table_path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(landing)


@pytest.fixture
def dirs(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint")


def test_word_counts_survive_restart(spark, data_root, dirs):
    landing, out, ckpt = dirs
    table = f"{data_root}/sf0.01/text_lines.parquet"
    stage(table, landing, "line_id", 0, 2)
    run(jobs.word_count_stream(stream_of(spark, table, landing), out, ckpt))
    stage(table, landing, "line_id", 2, CHUNKS)
    run(jobs.word_count_stream(stream_of(spark, table, landing), out, ckpt))
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    got = read_latest(spark, out, schema, ["word"]).collect()
    want = keyed.word_counts(spark.read.parquet(table)).collect()
    assert multiset(got) == multiset(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_weight_summary_survives_restart(spark, data_root, dirs, folder):
    landing, out, ckpt = dirs
    table = f"{data_root}/{folder}/measurement_facts.parquet"
    concepts = spark.read.parquet(f"{data_root}/{folder}/concepts.parquet")
    stage(table, landing, "recorded_at", 0, 1)
    run(jobs.weight_summary_stream(stream_of(spark, table, landing), concepts, out, ckpt))
    stage(table, landing, "recorded_at", 1, CHUNKS)
    run(jobs.weight_summary_stream(stream_of(spark, table, landing), concepts, out, ckpt))
    want = measurements.weight_summary(spark.read.parquet(table), concepts)
    got = read_latest(spark, out, want.schema, ["person_id"])
    assert multiset(got.collect()) == multiset(want.collect())


def test_order_changes_survive_restart(spark, data_root, dirs):
    landing, out, ckpt = dirs
    base = f"{data_root}/sf0.01"
    table = f"{base}/order_changes.parquet"
    orders = spark.read.parquet(f"{base}/shop_orders.parquet")
    stage(table, landing, "ingested_at", 0, 2)
    run(jobs.order_changes_stream(orders, stream_of(spark, table, landing), out, ckpt))
    assert jobs.compact_orders_table(spark, out) is not None
    stage(table, landing, "ingested_at", 2, CHUNKS)
    run(jobs.order_changes_stream(orders, stream_of(spark, table, landing), out, ckpt))
    got = jobs.orders_table(spark, out)
    want = changes.merge_changes(orders, spark.read.parquet(table))
    assert multiset(got.collect()) == multiset(want.collect())


def test_hourly_counts_within_bounds(spark, data_root, dirs):
    landing, out, ckpt = dirs
    table = f"{data_root}/sf0.01/order_changes.parquet"
    stage(table, landing, "ingested_at", 0, CHUNKS)
    run(jobs.hourly_change_counts(stream_of(spark, table, landing), out, ckpt))
    schema = T.StructType(
        [T.StructField("window_start", T.TimestampNTZType()), T.StructField("op", T.StringType()), T.StructField("n_changes", T.LongType())]
    )
    got = {(r.window_start, r.op): r.n_changes for r in read_latest(spark, out, schema, ["window_start", "op"]).collect()}
    feed = spark.read.parquet(table).where("changed_at IS NOT NULL")
    first_seen = feed.groupBy("change_id", "changed_at", F.lower("op").alias("op")).agg(F.min("ingested_at").alias("first"))
    bounds = first_seen.groupBy(F.date_trunc("hour", "changed_at").alias("w"), "op").agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("first") <= F.col("changed_at") + F.expr("INTERVAL 1 DAY")).alias("on_time"),
    )
    for r in bounds.collect():
        n = got.get((r.w, r.op), 0)
        assert r.on_time <= n <= r["all"]


def test_medline_ingest_survives_restart(spark, data_root, dirs):
    landing, out, ckpt = dirs
    base = f"{data_root}/sf0.01"
    table = f"{base}/medline_records.parquet"
    stage(table, landing, "fetched_at", 0, 3)
    run(jobs.medline_ingest_stream(stream_of(spark, table, landing), f"{out}/kw", f"{out}/rej", ckpt))
    stage(table, landing, "fetched_at", 3, CHUNKS)
    run(jobs.medline_ingest_stream(stream_of(spark, table, landing), f"{out}/kw", f"{out}/rej", ckpt))
    schema = literature.medline_keywords(spark, base).schema
    got = read_appended(spark, f"{out}/kw", schema)
    want = literature.medline_keywords(spark, base)
    assert multiset(got.collect()) == multiset(want.collect())


def test_upsert_sink_retry_deletes_and_compaction(spark, tmp_path):
    root = str(tmp_path / "t")
    sink = KeyedUpsertSink(root, ["k"])
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    first = spark.createDataFrame([("a", 1), ("b", 2), ("d", 4)], schema)
    second = spark.createDataFrame([("b", 5), ("c", 3)], schema)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)  # the same batch delivered again after a failure
    assert multiset(read_latest(spark, root, schema, ["k"]).collect()) == multiset([("a", 1), ("b", 5), ("c", 3), ("d", 4)])
    assert compact(spark, root, schema, ["k"]) == 1
    gone = spark.createDataFrame([("d", None, True), ("a", 9, False)], "k string, v long, __quarry_deleted boolean")
    sink(gone, 2)
    assert multiset(read_latest(spark, root, schema, ["k"]).collect()) == multiset([("a", 9), ("b", 5), ("c", 3)])


@pytest.mark.parametrize("job", [streams.word_count_stream, streams.order_changes_stream_upsert, streams.hourly_change_counts_watermark])
def test_second_run_resumes(spark, odd_dir, tmp_path, job):
    root = str(tmp_path / "kept")
    first = multiset(job(spark, odd_dir, root).collect())
    batches = os.listdir(f"{root}/checkpoint/commits")
    assert first and multiset(job(spark, odd_dir, root).collect()) == first
    assert set(batches) <= set(os.listdir(f"{root}/checkpoint/commits"))


def test_change_stamped_ahead_counts_once(spark, dirs):
    landing, out, ckpt = dirs
    feed = spark.sql("""
        SELECT * FROM VALUES
          (1L, 'update', timestamp_ntz'2024-06-01 00:30:00', timestamp_ntz'2024-01-01 00:00:00'),
          (2L, 'update', timestamp_ntz'2024-03-01 00:30:00', timestamp_ntz'2024-03-01 01:00:00'),
          (3L, 'update', timestamp_ntz'2024-03-05 00:30:00', timestamp_ntz'2024-03-05 01:00:00'),
          (1L, 'update', timestamp_ntz'2024-06-01 00:30:00', timestamp_ntz'2024-04-01 00:00:00')
          AS t(change_id, op, changed_at, ingested_at)""")
    os.makedirs(landing)
    now = time.time()
    rows = feed.toArrow()
    for i in range(4):
        pq.write_table(rows.slice(i, 1), f"{landing}/{i}.parquet")
        os.utime(f"{landing}/{i}.parquet", (now + i, now + i))
    source = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", "1").parquet(landing)
    run(jobs.hourly_change_counts(source, out, ckpt))
    assert [r.n_changes for r in read_latest(spark, out, streams.HOURLY_COUNTS, ["window_start", "op"]).collect()] == [1, 1, 1]
