"""Keyed jobs and order-table jobs on small inline inputs and on the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import operator

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import keyed, orders, ranking, sketches
from quarry.plans import orders as order_plans
from quarry.plans import words as word_plans
from tests.conftest import duck_connection, multiset


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_word_counts_of_small_texts(spark):
    got = {r.word: r["count"] for r in keyed.word_counts(lines(spark, "cat dog cat bird", "dog cat fish", "bird fish cat")).collect()}
    assert got == {"cat": 4, "dog": 2, "bird": 2, "fish": 2}
    ranked = keyed.word_count_ranked(lines(spark, "data science is fun", "big data is big", "science uses data")).collect()
    assert [(r.word, r["count"], r["rank"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [
        ("data", 3, 1), ("big", 2, 2), ("is", 2, 3), ("science", 2, 4), ("fun", 1, 5), ("uses", 1, 6),
    ]


def test_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([(1, ""), (2, " a  b "), (3, None), (4, "tab\there")], "line_id long, line string")
    got = [(r.line_id, r.position, r.token) for r in keyed.tokens(df).collect()]
    assert sorted(got) == [(1, 0, ""), (2, 0, ""), (2, 1, "a"), (2, 2, ""), (2, 3, "b"), (2, 4, ""), (4, 0, "tab\there")]


def test_sums_counts_means(spark):
    scores = spark.createDataFrame(
        [("Alice", 85), ("Bob", 90), ("Alice", 95), ("Charlie", 91), ("Bob", 88), ("Alice", 78)], "student string, score long"
    )
    got = {r.student: (r.total, r.n, r.mean) for r in keyed.key_sum_count_mean(scores, "student", "score").collect()}
    assert got == {"Alice": (258, 3, 86.0), "Bob": (178, 2, 89.0), "Charlie": (91, 1, 91.0)}
    purchases = spark.createDataFrame([("Pen", 2), ("Notebook", 3), ("Pen", 4), ("Pencil", 5), ("Notebook", 2)], "product string, quantity long")
    ranked = keyed.ranked_totals(purchases, "product", "quantity").orderBy("rank").collect()
    assert [(r.product, r.total, r["rank"]) for r in ranked] == [("Pen", 6, 1), ("Notebook", 5, 2), ("Pencil", 5, 3)]


def test_custom_fold_handles_null_keys_and_values(spark):
    df = spark.createDataFrame([("a", 3), ("a", 5), (None, 2), (None, 7), ("b", None)], "k string, v long")
    got = {r.k: r.folded for r in keyed.fold_by_key(df, "k", "v", max, T.LongType()).collect()}
    assert got == {"a": 5, None: 7, "b": None}
    total = {r.k: r.folded for r in keyed.fold_by_key(df, "k", "v", operator.add, T.LongType()).collect()}
    assert total == {"a": 8, None: 9, "b": None}
    big = spark.createDataFrame([("x", 2**62), ("x", 3), ("x", None)], "k string, v long")
    assert keyed.fold_by_key(big, "k", "v", operator.add, T.LongType()).first().folded == 2**62 + 3
    # A map-side table of one key hands on a partial result for every row.
    tiny = {r.k: r.folded for r in keyed.fold_by_key(df.repartition(1), "k", "v", operator.add, T.LongType(), max_keys=1).collect()}
    assert tiny == {"a": 8, None: 9, "b": None}


def test_global_positions_are_contiguous_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"), (F.col("id") % 3).alias("g"))
    out = ranking.with_global_position(df, [F.col("x").desc()], "p", num_partitions=7).collect()
    assert sorted(r.p for r in out) == list(range(5000))
    assert all(r.p == 4999 - r.x for r in out)
    grouped = ranking.with_group_position(df, ["g"], [F.col("x")], "k", num_partitions=5).collect()
    for g in range(3):
        xs = sorted((r.x, r.k) for r in grouped if r.g == g)
        assert [k for _, k in xs] == list(range(len(xs)))


def test_generated_orders_match_known_totals(spark):
    gen = orders.generate_orders(spark, 100_000)
    assert gen.agg(F.sum("amount_cents")).first()[0] == 2_509_950_000
    r = orders.customer_date_range_totals(gen, 42, dt.date(2024, 3, 1), dt.date(2024, 6, 30)).first()
    assert (r.cnt, r.sum_amount) == (7, 91_319)
    assert orders.range_scan(gen, "order_id", 1, 50_000).agg(F.sum("amount_cents")).first()[0] == 1_254_975_000
    row = orders.point_lookup(gen, "order_id", 12345).first()
    assert tuple(row) == (12345, 2345, dt.date(2024, 10, 26), 6828, "new", "row 12344")
    row = orders.point_lookup(gen, "order_id", 10).first()
    assert tuple(row) == (10, 10, dt.date(2024, 1, 10), 433, "paid", "row 9")
    big = orders.generate_orders(spark, 200_000)
    r = orders.customer_date_range_totals(big, 42, dt.date(2024, 3, 1), dt.date(2024, 6, 30)).first()
    assert (r.cnt, r.sum_amount) == (15, 204_255)


def test_updates_evaluate_old_rows(spark):
    gen = orders.generate_orders(spark, 1000)
    bumped = orders.increment_amount(gen, 1, 1, 500)
    assert bumped.agg(F.sum("amount_cents")).first()[0] == gen.agg(F.sum("amount_cents")).first()[0] + 500
    assert orders.point_lookup(orders.update_status(gen, 10, "closed"), "order_id", 10).first().status == "closed"
    assert orders.point_lookup(gen, "order_id", None).count() == 0
    assert orders.range_scan(gen, "order_id", 5, 4).count() == 0


def test_increment_overflow_raises(spark):
    df = spark.createDataFrame([(1, 2**31 - 1)], "order_id long, amount_cents int")
    with pytest.raises(Exception, match="int range"):
        orders.increment_amount(df, 1).collect()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_layout_round_trip_keeps_raw_status(spark, data_root, folder, tmp_path):
    src = spark.read.parquet(f"{data_root}/{folder}/shop_orders.parquet")
    path = str(tmp_path / "by_status")
    orders.write_clustered(src, path)
    back = orders.read_clustered(spark, path).select(*orders.ORDER_COLUMNS)
    assert multiset(back.collect()) == multiset(src.collect())


def test_validation_quarantines_every_bad_row(spark, data_root):
    src = spark.read.parquet(f"{data_root}/odd/shop_orders.parquet")
    loaded, quarantine = orders.validate_orders(src)
    assert loaded.count() + quarantine.count() == src.distinct().count()
    assert loaded.groupBy("order_id").count().where("count > 1").count() == 0
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "duplicate_key", "null_customer_id", "null_order_date", "null_amount_cents", "null_status",
        "status_too_long", "notes_too_long",
    }


def test_sample_is_stratified_and_repeatable(spark, data_root):
    base = f"{data_root}/sf0.1"
    a = order_plans.order_sample_by_status(spark, base, 0.05, 11)
    b = order_plans.order_sample_by_status(spark, base, 0.05, 11)
    assert multiset(a.collect()) == multiset(b.collect())
    full = {r.status: r["count"] for r in spark.read.parquet(f"{base}/shop_orders.parquet").groupBy("status").count().collect()}
    kept = {r.status: r["count"] for r in a.groupBy("status").count().collect()}
    for status, n in full.items():
        assert abs(kept.get(status, 0) - n * 0.05) <= 3 * math.sqrt(n * 0.05) + 1


def test_equal_rows_are_sampled_one_by_one(spark, tmp_path):
    row = spark.range(1000).select(F.lit(1).cast("long").alias("order_id"), F.lit("new").alias("status"))
    row.write.parquet(str(tmp_path / "shop_orders.parquet"))
    kept = [order_plans.order_sample_by_status(spark, str(tmp_path), 0.5, seed).count() for seed in range(5)]
    assert all(abs(n - 500) <= 3 * math.sqrt(500) + 1 for n in kept) and len(set(kept)) > 1


def test_approximate_aggregates_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.1"
    con = duck_connection(base)
    exact = dict(con.execute(
        "SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_id) FROM shop_orders "
        "WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.approx_customers for r in order_plans.approx_distinct_customers_per_month(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    groups: dict = {}
    for status, amount in con.execute("SELECT status, amount_cents FROM shop_orders").fetchall():
        groups.setdefault(status, []).append(amount)
    for r in order_plans.approx_amount_quantiles(spark, base).collect():
        values = sorted(groups[r.status])
        n = len(values)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.amount_cents]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_top_words_bounds(spark, data_root):
    base = f"{data_root}/sf0.1"
    exact = {r.word: r["count"] for r in keyed.word_counts(spark.read.parquet(f"{base}/text_lines.parquet")).collect()}
    n_tokens = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r.word: r.est_count for r in word_plans.approx_top_words(spark, base).collect()}
    assert len(got) <= 100
    assert all(abs(got[w] - exact[w]) <= 0.001 * n_tokens for w in got)
    assert all(w in got for w, c in exact.items() if c >= c100 + 0.002 * n_tokens)
    assert not any(exact[w] < c100 - 0.002 * n_tokens for w in got)


def test_top_words_sketch_on_many_partitions(spark):
    # Invented text where one word dominates and a long tail follows.
    rows = [("hot " * 50 + " ".join(f"w{i % 997}" for i in range(j, j + 40)),) for j in range(2000)]
    df = spark.createDataFrame(rows, "line string").repartition(16)
    exact = {r.word: r["count"] for r in keyed.word_counts(df).collect()}
    n_tokens = sum(exact.values())
    got = {r.word: r.est_count for r in sketches.approx_top_words(df, "line", 100, 0.001).collect()}
    assert "hot" in got and abs(got["hot"] - exact["hot"]) <= 0.001 * n_tokens


def test_fold_keeps_large_keys_apart_beside_a_null_key(spark):
    rows = [(2**53, 1), (2**53 + 1, 2), (None, 3), (None, 4)]
    df = spark.createDataFrame(rows, "k long, v long").coalesce(1)
    got = keyed.fold_by_key(df, "k", "v", operator.add, T.LongType(), "total").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(2**53, 1), (2**53 + 1, 2), (None, 7)], key=str)


def test_profile_counts_files_without_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).coalesce(1).write.parquet(path)
    spark.range(0).coalesce(1).write.mode("append").parquet(path)
    size = sum(f.stat().st_size for f in (tmp_path / "t").glob("part-*"))
    (row,) = orders.table_profile(spark, {"t": path}).collect()
    assert tuple(row) == ("t", 3, 2, size)


def scans(df):
    """Operators of a plan's text that read files or move rows, from the top down."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" +-:*()0123456789")[:60] for line in plan.split("== Initial Plan ==")[0].split("\n") if "Exchange" in line or "FileScan" in line]


def test_new_rows_meet_stored_keys_without_moving_the_stored_table(spark, tmp_path):
    stored = orders.store_keyed(orders.generate_orders(spark, 3000).where("order_id % 3 = 0"), "kept_orders", str(tmp_path / "kept"), buckets=16)
    new = orders.generate_orders(spark, 4000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    moved = scans(orders.judge_new_rows(new, stored))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any("FileScan" in line for line in moved)
    assert sum("Exchange" in line for line in moved) == 1  # the new rows'
    appended, refused = orders.append_keyed(new.unionAll(new.where("order_id = 4000")), "kept_orders", str(tmp_path / "first"))
    assert (appended.count(), refused.where("reason = 'key_taken'").count(), refused.where("reason = 'repeated_key'").count()) == (2999, 1000, 2)
    assert spark.table("kept_orders").count() == 3999
    again, refused = orders.append_keyed(new.where("order_id < 4000"), "kept_orders", str(tmp_path / "second"))
    assert (again.count(), refused.count()) == (0, 3999)
    spark.sql("DROP TABLE kept_orders")


def test_lookups_of_absent_ids_read_next_to_nothing(spark, tmp_path):
    rows = orders.generate_orders(spark, 200_000).where("order_id % 2 = 0").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    orders.write_clustered(rows, str(tmp_path / "t"))
    table = orders.read_clustered(spark, str(tmp_path / "t"))

    wanted = spark.createDataFrame([(2,), (50_000,), (199_999,), (None,)], "id long")
    assert {r.order_id for r in orders.many_lookup(table, "order_id", wanted).collect()} == {2, 50_000}
    found = orders.many_lookup(table, "order_id", spark.createDataFrame([(i,) for i in (1, 77_777, 199_999)], "id long"))
    assert found.collect() == []
    plan = found._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    (scan,) = [plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())]
    assert scan.metrics().apply("numOutputRows").value() < 20_000
