"""Change-feed merge and history against a plain-Python fold of the same rules."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from quarry.operators import changes
from quarry.plans import changes as plans
from tests.conftest import multiset

COLS = ["order_id", "customer_id", "order_date", "amount_cents", "status", "notes", "created_at"]


def python_base(orders):
    best = {}
    for r in {tuple(r[c] for c in COLS) for r in orders}:
        row = dict(zip(COLS, r, strict=True))
        key = (row["created_at"], row["amount_cents"])
        # Full ties prefer filled values, as Spark orders null first.
        for c in ("status", "customer_id", "order_date", "notes"):
            key += (row[c] is not None, row[c] if row[c] is not None else 0)
        cur = best.get(row["order_id"])
        if cur is None or key > cur[0]:
            best[row["order_id"]] = (key, row)
    return {k: v[1] for k, v in best.items()}


def first_deliveries(feed):
    """Per change the delivery that counts, with its op in lower case."""
    first = {}
    for c in feed:
        if c["changed_at"] is None or (c["op"] or "").lower() not in ("update", "insert", "delete"):
            continue
        values = [c[k] for k in ("ingested_at", "changed_at", "order_id", "op", "status", "amount_cents")]
        rank = [(v is not None, v) for v in values]
        if c["change_id"] not in first or rank < first[c["change_id"]][0]:
            first[c["change_id"]] = rank, dict(c, op=c["op"].lower())
    return [c for _, c in first.values()]


def python_merge(orders, feed):
    state = {k: dict(v, last_change_id=None) for k, v in python_base(orders).items()}
    for c in sorted(first_deliveries(feed), key=lambda c: (c["changed_at"], c["change_id"])):
        oid = c["order_id"]
        cur = state.get(oid)
        if c["op"] == "delete":
            state.pop(oid, None)
        elif c["op"] == "insert" and cur is None:
            state[oid] = {
                "order_id": oid, "customer_id": None, "order_date": None, "amount_cents": c["amount_cents"],
                "status": c["status"], "notes": None, "created_at": None, "last_change_id": c["change_id"],
            }
        elif cur is not None:
            if c["status"] is not None:
                cur["status"] = c["status"]
            if c["amount_cents"] is not None:
                cur["amount_cents"] = c["amount_cents"]
            cur["last_change_id"] = c["change_id"]
    return [tuple(r[c] for c in [*COLS, "last_change_id"]) for r in state.values()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merge_matches_python_fold(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    orders = pq.read_table(f"{base}/shop_orders.parquet").to_pylist()
    feed = pq.read_table(f"{base}/order_changes.parquet").to_pylist()
    got = plans.order_changes_upsert(spark, base).collect()
    assert multiset(got) == multiset(python_merge(orders, feed))


def test_merge_ignores_the_order_of_rows(spark, odd_dir):
    orders, feed = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("shop_orders", "order_changes"))
    want = python_merge(*(pq.read_table(f"{odd_dir}/{t}.parquet").to_pylist() for t in ("shop_orders", "order_changes")))
    assert multiset(changes.merge_changes(orders, feed.repartition(7).orderBy("status")).collect()) == multiset(want)


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_merge_rules_on_small_feed(spark):
    # Invented orders and changes covering each rule.
    orders = [
        (1, 10, dt.date(2024, 1, 1), 100, "new", "a", _t(1)),
        (2, 20, dt.date(2024, 1, 1), 200, "new", "b", _t(1)),
        (3, 30, dt.date(2024, 1, 1), 300, "new", "c", _t(1)),
        (3, 30, dt.date(2024, 1, 1), 300, "new", "c", _t(1)),
        (4, 40, dt.date(2024, 1, 1), 400, "paid", None, _t(1)),
        (4, 40, dt.date(2024, 1, 1), 401, "paid", None, _t(2)),
    ]
    feed = [
        (1, 1, "update", "paid", None, _t(3), _t(3)),
        (2, 1, "UPDATE", None, 150, _t(4), _t(4)),
        (3, 2, "delete", None, None, _t(3), _t(3)),
        (4, 2, "update", "lost", None, _t(4), _t(4)),
        (5, 2, "insert", "new", 5, _t(5), _t(5)),
        (6, 2, "insert", None, 7, _t(6), _t(6)),
        (7, 5, "update", "x", 1, _t(3), _t(3)),
        (8, 6, "insert", "fresh", None, _t(3), _t(3)),
        (9, 3, "merge", "odd", 1, _t(3), _t(3)),
        (10, 3, "update", "late", None, None, _t(3)),
        (1, 1, "update", "paid", None, _t(3), _t(9)),
    ]
    o = spark.createDataFrame(orders, ", ".join(f"{c} {t}" for c, t in zip(COLS, ["long", "long", "date", "int", "string", "string", "timestamp_ntz"], strict=True)))
    f = spark.createDataFrame(feed, "change_id long, order_id long, op string, status string, amount_cents int, changed_at timestamp_ntz, ingested_at timestamp_ntz")
    got = {r.order_id: r for r in changes.merge_changes(o, f).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    assert (got[1].status, got[1].amount_cents, got[1].last_change_id) == ("paid", 150, 2)
    assert (got[2].status, got[2].amount_cents, got[2].customer_id, got[2].last_change_id) == ("new", 7, None, 6)
    assert (got[3].status, got[3].last_change_id) == ("new", None)
    assert got[4].amount_cents == 401
    assert (got[6].status, got[6].amount_cents, got[6].created_at) == ("fresh", None, None)


def test_history_ends_in_merged_status(spark, data_root):
    base = f"{data_root}/sf0.01"
    hist = plans.order_status_history(spark, base)
    current = hist.where("valid_to IS NULL").select("order_id", "status", "op")
    merged = plans.order_changes_upsert(spark, base).select("order_id", "status")
    alive = {r.order_id: r.status for r in current.where("op != 'delete'").collect()}
    want = {r.order_id: r.status for r in merged.collect()}
    assert alive == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lookups_match_sql(spark, data_root, folder):
    from tests.conftest import duck_connection

    base = f"{data_root}/{folder}"
    con = duck_connection(base)
    assert multiset(plans.changed_orders_lookup(spark, base).collect()) == multiset(
        con.execute(plans.CHANGED_ORDERS_LOOKUP_SQL).fetchall()
    )
    assert multiset(plans.customer_change_activity(spark, base).collect()) == multiset(
        con.execute(plans.CUSTOMER_CHANGE_ACTIVITY_SQL).fetchall()
    )


def python_history(orders, feed):
    base = python_base(orders)
    events: dict = {}
    for oid, row in base.items():
        events.setdefault(oid, []).append((0, row["created_at"], -1, "base", row["status"]))
    for c in first_deliveries(feed):
        events.setdefault(c["order_id"], []).append((1, c["changed_at"], c["change_id"], c["op"], c["status"]))
    out = []
    for oid, evs in events.items():
        evs.sort(key=lambda e: e[:3])
        exists, status, rows = False, None, []
        for _, t, cid, op, st in evs:
            if op in ("base", "insert") and not exists:
                exists, status = True, st
            elif op in ("insert", "update") and exists:
                status = st if st is not None else status
            elif op == "delete" and exists:
                exists, status = False, None
            else:
                continue
            rows.append([oid, len(rows) + 1, status, t, None, None if cid == -1 else cid, op])
        for a, b in zip(rows, rows[1:], strict=False):
            a[4] = b[3]
        out += [tuple(r) for r in rows]
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("chunk_rows", [changes.CHUNK_ROWS, 5000, 17])
def test_history_matches_python(spark, data_root, folder, chunk_rows):
    base = f"{data_root}/{folder}"
    orders = pq.read_table(f"{base}/shop_orders.parquet").to_pylist()
    feed = pq.read_table(f"{base}/order_changes.parquet").to_pylist()
    o = spark.read.parquet(f"{base}/shop_orders.parquet")
    f = spark.read.parquet(f"{base}/order_changes.parquet")
    got = changes.status_history(o, f, chunk_rows).collect()
    assert multiset(got) == multiset(python_history(orders, feed))


def test_lag_counts_every_delivery(spark):
    feed = spark.sql("""
        SELECT * FROM VALUES
          ('Update', timestamp_ntz'2024-03-30 12:00:00', timestamp_ntz'2024-03-31 12:00:00.5'),
          ('update', timestamp_ntz'2024-03-30 12:00:00', timestamp_ntz'2024-03-30 11:59:59'),
          ('delete', NULL, timestamp_ntz'2024-03-30 11:59:59') AS t(op, changed_at, ingested_at)""")
    (row,) = changes.delivery_lag(feed).collect()
    assert (row.op, row.n_deliveries, float(row.min_seconds), float(row.max_seconds)) == ("update", 2, -1.0, 86400.5)
    assert row.mean_seconds == 43199.75


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_backlog_counts_each_order_at_the_end_of_each_day(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    want, rows = collections.Counter(), plans.order_status_history(spark, base).collect()
    days = {r.valid_from.date() for r in rows if r.valid_from}
    for r in rows:
        if r.op != "delete" and r.valid_from:
            want.update((d, r.status) for d in days if r.valid_from.date() <= d and (r.valid_to is None or d < r.valid_to.date()))
    got = {(r.day, r.status): r.n_orders for r in plans.order_backlog_by_day(spark, base).collect()}
    assert got == want
