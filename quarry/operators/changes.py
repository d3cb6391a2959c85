"""Merging an order change feed into the orders table, and the status history it implies.

A change is ``(change_id, order_id, op, status, amount_cents, changed_at)``.
Per order, changes apply in ``(changed_at, change_id)`` order: ``update``
replaces each non-null field of an existing order and is ignored for an absent
one; ``insert`` creates an absent order from its status and amount (other
columns null) and otherwise acts as an update; ``delete`` removes the order.

The sequential rule reduces to order statistics, so the merge needs no
per-order sort:

* the order survives when an insert follows its last delete, or, without
  deletes, when it had a base row or any insert;
* its state starts from the first insert after the last delete when that insert
  created it (after a delete, or with no base row), else from the base row;
* each field then takes the last non-null value written after that start.

These are ``max``/``min`` aggregates over ``struct(changed_at, change_id, ...)``
in two passes joined on ``order_id`` and a salt. Aggregates combine map-side and
the salt deals one order's changes over several tasks, so a hot order never
lands whole in one of them.

The status history needs every intermediate state, so it does sort: events
are numbered in one total order, cut into equal chunks, and the window steps
run per order and chunk (see :func:`status_history`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import number_rows

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount_cents", "status", "notes", "created_at"]
OPS = ["update", "delete", "insert"]
SALTS = 16  # join keys that one order's changes are dealt over
CHUNK_ROWS = 1_000_000  # events in a chunk of the status history


def resolve_base(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the latest ``created_at``, then larger ``amount_cents``,
    then larger ``status``.

    Rows tied on all three are told apart by customer, date and notes, a
    filled value beating a null, so the choice is repeatable. A single ``max``
    over a struct keeps this a partial aggregation.
    """
    rank = F.struct(
        "created_at", "amount_cents", "status", "customer_id", "order_date", "notes"
    )
    best = orders.groupBy("order_id").agg(F.max(F.struct(rank.alias("r"), *[F.col(c) for c in ORDER_COLUMNS if c != "order_id"])).alias("b"))
    return best.select("order_id", *[F.col(f"b.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"])


DELIVERY = ["ingested_at", "changed_at", "order_id", "op", "status", "amount_cents"]


def usable_deliveries(changes: DataFrame) -> DataFrame:
    """Deliveries with a known op and an event time, as they came."""
    known = F.col("changed_at").isNotNull() & F.lower("op").isin(*OPS)
    return changes.where(known).select("change_id", *DELIVERY)


def valid_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with a known op (lower-cased) and an event time.

    Of a change delivered several times the first arrival counts. Deliveries
    that arrived together are told apart by their values, the smallest first
    and null before all, so the choice doesn't depend on the order of rows.
    """
    first = usable_deliveries(changes).groupBy("change_id").agg(F.min(F.struct(*DELIVERY)).alias("first"))
    return first.select(
        "change_id", "first.order_id", F.lower("first.op").alias("op"), "first.status", "first.amount_cents", "first.changed_at"
    )


def _seq() -> Column:
    return F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("id"))


def change_outcomes(changes: DataFrame) -> DataFrame:
    """Per changed order: last delete, first insert after it, last non-null status and amount, last change."""
    # One order's changes are dealt over several join keys; what they add up to is then combined per order.
    c = changes.withColumns({"k": _seq(), "salt": F.pmod(F.xxhash64("change_id"), F.lit(SALTS)).cast("int")})
    writes = F.col("op").isin("update", "insert")
    first = c.groupBy("order_id").agg(F.max(F.when(F.col("op") == "delete", F.col("k"))).alias("last_del"))
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    c2 = c.join(first, ["order_id", "salt"], "inner")
    after_del = F.col("last_del").isNull() | (F.col("k") > F.col("last_del"))
    return c2.groupBy("order_id").agg(
        F.first("last_del").alias("last_del"),
        F.min(
            F.when(
                (F.col("op") == "insert") & after_del,
                F.struct(F.col("k").alias("k"), F.col("status").alias("status"), F.col("amount_cents").alias("amount_cents")),
            )
        ).alias("creation"),
        F.max(F.when(writes & F.col("status").isNotNull(), F.struct(F.col("k").alias("k"), F.col("status").alias("v")))).alias(
            "last_status"
        ),
        F.max(
            F.when(writes & F.col("amount_cents").isNotNull(), F.struct(F.col("k").alias("k"), F.col("amount_cents").alias("v")))
        ).alias("last_amount"),
        F.max("k").alias("last_k"),
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The orders after applying ``changes`` to ``base``, with ``last_change_id``.

    ``base`` holds one row per order (see :func:`resolve_base`); ``changes``
    holds valid changes, one per ``change_id`` (see :func:`valid_changes`).
    """
    outcomes = change_outcomes(changes)
    b = base.select(*ORDER_COLUMNS, F.lit(True).alias("__base"))
    j = b.join(outcomes, "order_id", "full_outer")
    has_base = F.coalesce(F.col("__base"), F.lit(False))
    created = F.col("creation").isNotNull() & (F.col("last_del").isNotNull() | ~has_base)
    exists = F.when(F.col("last_del").isNotNull(), F.col("creation").isNotNull()).otherwise(
        has_base | F.col("creation").isNotNull()
    )
    start_k = F.when(created, F.col("creation.k"))

    def field(name: str, last: str) -> Column:
        start_value = F.when(created, F.col(f"creation.{name}")).otherwise(F.col(name))
        later = F.col(last).isNotNull() & (start_k.isNull() | (F.col(f"{last}.k") > start_k))
        return F.when(later, F.col(f"{last}.v")).otherwise(start_value)

    def kept(name: str) -> Column:
        return F.when(created, F.lit(None).cast(base.schema[name].dataType)).otherwise(F.col(name))

    return j.where(exists).select(
        "order_id",
        kept("customer_id").alias("customer_id"),
        kept("order_date").alias("order_date"),
        field("amount_cents", "last_amount").cast("int").alias("amount_cents"),
        field("status", "last_status").alias("status"),
        kept("notes").alias("notes"),
        kept("created_at").alias("created_at"),
        F.col("last_k.id").alias("last_change_id"),
    )


def merge_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw orders merged with a raw change feed: :func:`resolve_base`, :func:`valid_changes`, :func:`apply_changes`."""
    return apply_changes(resolve_base(orders), valid_changes(changes))


def backlog_by_day(history: DataFrame) -> DataFrame:
    """``day, status, n_orders``: orders standing in each status at the end of each day with an event.

    ``history`` is a stored :func:`status_history`. Every row adds an order to
    its status on its first day and takes it off on the day it ends; the
    running totals are tables of days and statuses, however many orders exist.
    """
    dated = history.where(F.col("valid_from").isNotNull())
    days = dated.select(F.to_date("valid_from").alias("day")).distinct()
    begin, end = F.to_date("valid_from"), F.to_date("valid_to")
    held = dated.where((F.col("op") != "delete") & (end.isNull() | (end > begin)))
    steps = held.select("status", F.explode(F.array(
        F.struct(begin.alias("day"), F.lit(1).alias("n")), F.struct(end.alias("day"), F.lit(-1).alias("n"))
    )).alias("step")).where("step.day IS NOT NULL")
    totals = steps.groupBy("status", "step.day").agg(F.sum("step.n").alias("n"))
    by_day = Window.partitionBy("status").orderBy("day")
    until = F.coalesce(F.lead("day").over(by_day), F.date_add(days.agg(F.max("day")).scalar(), 1))
    runs = totals.select("status", "day", until.alias("until"), F.sum("n").over(by_day).alias("n_orders")).where("n_orders > 0")
    each = runs.select(F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "status", "n_orders")
    return each.join(days, "day", "left_semi")


def delivery_lag(changes: DataFrame) -> DataFrame:
    """``op, n_deliveries, min_seconds, max_seconds, mean_seconds`` from event to arrival, per lower-cased op.

    Every delivery with an event time counts, repeats included. The lag is
    negative for a change dated after its arrival.
    """
    lag = (F.col("ingested_at") - F.col("changed_at")).cast("interval second").cast("decimal(20,6)")
    rows = changes.where(F.col("changed_at").isNotNull()).select(F.lower("op").alias("op"), lag.alias("lag"))
    return rows.groupBy("op").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("lag").alias("min_seconds"),
        F.max("lag").alias("max_seconds"),
        F.avg("lag").cast("double").alias("mean_seconds"),
    )


def _history_events(orders: DataFrame, changes: DataFrame) -> DataFrame:
    base = resolve_base(orders).select(
        "order_id",
        F.lit(None).cast("long").alias("change_id"),
        F.lit("base").alias("op"),
        "status",
        F.col("created_at").alias("changed_at"),
    )
    return base.unionByName(valid_changes(changes).select(base.columns))


def _compose_carries(summaries: list) -> list[tuple]:
    """State entering each chunk of each order that spans chunks, from per-chunk summaries.

    Runs on the driver over at most about twice the number of chunks rows.
    """
    by_order: dict = {}
    for r in summaries:
        by_order.setdefault(r.order_id, []).append(r)
    out = []
    for order_id, rows in by_order.items():
        rows.sort(key=lambda r: r.chunk)
        exists, status, offset = False, None, 0
        carries = []
        for r in rows:
            carries.append((r, exists, status, offset))
            offset += r.n_fixed + (r.n_prefix if exists else 0)
            last = r.last_status
            if r.last_del is not None:
                start = r.after_del
            elif exists:
                start = None
            else:
                start = r.first_creation
            if r.last_del is not None or not exists:
                if start is None:
                    exists, status = False, None
                else:
                    exists = True
                    status = last.status if last is not None and last.pos > start.pos else start.status
            elif last is not None:
                status = last.status
        following = None
        for r, exists_in, status_in, offset_in in reversed(carries):
            out.append((order_id, r.chunk, exists_in, status_in, offset_in, following))
            first = r.first_event if exists_in else r.first_creation
            if first is not None:
                following = first.changed_at
    return out


def status_history(orders: DataFrame, changes: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``order_id, seq, status, valid_from, valid_to, change_id, op`` for every status an order held.

    The base row opens the history; every applied change adds a row with the
    status after it, and a delete closes the order with a null status (an
    update or delete of an absent order is not applied). ``valid_to`` is the
    next row's ``valid_from``, null for the current row. The base row comes
    first whatever its time, as the merge treats it as the starting state.

    An order's events form one ordered sequence, and one order may hold a large
    share of all changes. So events are numbered in one total order (range
    partitioned, see :mod:`quarry.operators.ranking`) and cut into contiguous
    chunks of ``chunk_rows`` events; the window steps run per order and chunk,
    never over a whole order. Only orders crossing a chunk boundary (at most
    one per boundary) need the state entering each chunk; it is composed on the
    driver from one summary row per such order and chunk, a table bounded by
    twice the chunk count, and joined back by broadcast.
    """
    spark = orders.sparkSession
    events = _history_events(orders, changes)
    order = [F.col("order_id"), (F.col("op") != "base"), F.col("changed_at"), F.col("change_id").asc_nulls_first()]
    numbered, _ = number_rows(events, order, "pos")
    ev = numbered.withColumn("chunk", F.floor(F.col("pos") / chunk_rows).cast("long"))

    w = Window.partitionBy("order_id", "chunk").orderBy("pos")
    marker = F.when(F.col("op").isin("base", "insert"), F.lit(1)).when(F.col("op") == "delete", F.lit(0))
    ev = ev.withColumn("m_before", F.last(marker, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    ev = ev.withColumn(
        "last_del", F.max(F.when(F.col("op") == "delete", F.col("pos"))).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )

    spans = ev.groupBy("order_id").agg(F.min("chunk").alias("lo"), F.max("chunk").alias("hi")).where(F.col("lo") < F.col("hi"))
    # At most one order crosses each chunk boundary, so this side is bounded by the chunk count.
    spanning = ev.join(F.broadcast(spans.select("order_id")), "order_id", "left_semi")
    creates = F.col("op").isin("insert", "base")
    at = F.struct(F.col("pos").alias("pos"), F.col("status").alias("status"), F.col("changed_at").alias("changed_at"))
    summaries = spanning.groupBy("order_id", "chunk").agg(
        F.max("last_del").alias("last_del"),
        F.min(F.when(creates & (F.col("last_del").isNull() | (F.col("pos") > F.col("last_del"))), at)).alias("after_del"),
        F.min(F.when(creates, at)).alias("first_creation"),
        F.max(F.when(F.col("op").isin("insert", "update", "base") & F.col("status").isNotNull(), at)).alias("last_status"),
        F.min(at).alias("first_event"),
        F.count_if(creates | (F.col("op").isin("update", "delete") & (F.col("m_before") == 1))).alias("n_fixed"),
        F.count_if(F.col("op").isin("update", "delete") & F.col("m_before").isNull()).alias("n_prefix"),
    ).collect()
    carry_schema = (
        "order_id long, chunk long, exists_in boolean, status_in string, seq_offset long, next_after timestamp_ntz"
    )
    carries = spark.createDataFrame(_compose_carries(summaries), carry_schema)
    ev = ev.join(F.broadcast(carries), ["order_id", "chunk"], "left")

    exists_before = F.when(F.col("m_before").isNotNull(), F.col("m_before") == 1).otherwise(
        F.coalesce(F.col("exists_in"), F.lit(False))
    )
    ev = ev.withColumn("exists_before", exists_before)
    applied = F.col("op").isin("base", "insert") | (F.col("exists_before") & F.col("op").isin("update", "delete"))
    ev = ev.where(applied)
    creation = (F.col("op") == "base") | ((F.col("op") == "insert") & ~F.col("exists_before"))
    starts = creation | (F.col("op") == "delete")
    ev = ev.withColumn("segment", F.sum(F.when(starts, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    seg_w = Window.partitionBy("order_id", "chunk", "segment").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(creation | F.col("status").isNotNull(), F.struct(F.col("status").alias("s"))), ignorenulls=True).over(seg_w)
    status_after = (
        F.when(F.col("op") == "delete", F.lit(None).cast("string"))
        .when(latest.isNotNull(), latest.getField("s"))
        .otherwise(F.col("status_in"))
    )
    return ev.select(
        "order_id",
        (F.coalesce(F.col("seq_offset"), F.lit(0)) + F.row_number().over(w)).cast("int").alias("seq"),
        status_after.alias("status"),
        F.col("changed_at").alias("valid_from"),
        F.coalesce(F.lead("changed_at").over(w), F.col("next_after")).alias("valid_to"),
        "change_id",
        "op",
    )
