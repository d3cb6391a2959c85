"""Physical plans: filters reach the scan, columns are pruned, hot groups are limited before the shuffle,
and the SQL-function jobs run without Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from quarry.operators.changes import merge_changes
from quarry.plans import literature, measurements, orders, vault, words
from tests.conftest import multiset


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_lookups_push_filters_and_prune_columns(spark, base):
    text = plan_text(orders.order_point_lookup(spark, base))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,12345)]" in text
    text = plan_text(orders.customer_date_range_totals(spark, base))
    assert "EqualTo(customer_id,42)" in text and "GreaterThanOrEqual(order_date,2024-03-01)" in text
    assert "ReadSchema: struct<customer_id:bigint,order_date:date,amount_cents:int>" in text
    text = plan_text(orders.order_id_range_scan(spark, base))
    assert "ReadSchema: struct<order_id:bigint,amount_cents:int>" in text


def test_per_customer_top_n_is_limited_before_the_shuffle(spark, base):
    text = plan_text(orders.top_orders_per_customer(spark, base))
    head = text.split("\n\n")[0]
    # A partial limit sits below the exchange on customer_id, and the final one above it.
    assert head.count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "job",
    [
        words.word_count_ranked,
        orders.ranked_customer_totals,
        orders.order_table_audit,
        measurements.change_from_baseline,
        measurements.person_weight_summary,
        literature.medline_keywords,
        literature.keyword_etl,
        vault.vault_decrypt_documents,
    ],
)
def test_sql_function_jobs_run_without_python(spark, base, job):
    text = plan_text(job(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize(
    "job",
    [words.word_count_ranked, orders.ranked_customer_totals, orders.keyed_custom_reduce, literature.search_id_batches],
)
def test_results_do_not_depend_on_partitioning(spark, base, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(multiset(job(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_hot_persons_and_orders_are_dealt_over_salted_keys(spark, base):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders_read, feed = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("shop_orders", "order_changes"))
        for df, key in ((measurements.change_from_baseline(spark, base), "person_id"), (merge_changes(orders_read, feed), "order_id")):
            assert re.search(rf"hashpartitioning\({key}#\d+L?, salt#\d+", plan_text(df))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
