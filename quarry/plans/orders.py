"""Jobs over the raw ``shop_orders`` table: aggregates, lookups, updates, audits and layout."""

from __future__ import annotations

import datetime as dt
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import keyed, orders, sketches
from quarry.session import work_path
from quarry.sources.releases import store_judged
from quarry.sources.tables import read_table, table_path


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders")


def ranked_customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount per customer, ranked by total (descending) then customer id."""
    df = _orders(spark, base_dir)
    return keyed.ranked_totals(df, "customer_id", "amount_cents", "total_cents", "rank")


RANKED_CUSTOMER_TOTALS_SQL = """
WITH t AS (SELECT customer_id, CAST(sum(amount_cents) AS BIGINT) AS total_cents FROM shop_orders GROUP BY customer_id)
SELECT customer_id, total_cents,
       CAST(row_number() OVER (ORDER BY total_cents DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank
FROM t
"""


def key_sum_count_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, row count and mean amount per customer."""
    df = _orders(spark, base_dir)
    return keyed.key_sum_count_mean(df, "customer_id", "amount_cents", ("total_cents", "order_rows", "mean_cents"))


KEY_SUM_COUNT_MEAN_SQL = """
SELECT customer_id, CAST(sum(amount_cents) AS BIGINT) AS total_cents, count(*) AS order_rows,
       CAST(sum(amount_cents) AS DOUBLE) / count(*) AS mean_cents
FROM shop_orders GROUP BY customer_id
"""


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw status value."""
    return keyed.count_by(_orders(spark, base_dir), "status", "n_rows")


STATUS_COUNTS_SQL = "SELECT status, count(*) AS n_rows FROM shop_orders GROUP BY status"


def global_count_and_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and total amount of all orders."""
    return keyed.count_and_sum(_orders(spark, base_dir), "amount_cents", ("n_rows", "total_cents"))


GLOBAL_COUNT_AND_SUM_SQL = "SELECT count(*) AS n_rows, CAST(sum(amount_cents) AS BIGINT) AS total_cents FROM shop_orders"


def top_orders_by_amount(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest orders by amount, ties broken by order id."""
    df = _orders(spark, base_dir)
    order = [F.col("amount_cents").desc(), F.col("order_id").asc()]
    return keyed.top_n(df, n, order, ["order_id", "amount_cents"], "rank").select(
        "order_id", "amount_cents", F.col("rank").cast("int").alias("rank")
    )


TOP_ORDERS_BY_AMOUNT_SQL = """
SELECT order_id, amount_cents, CAST(rank AS INTEGER) AS rank FROM (
  SELECT order_id, amount_cents, row_number() OVER (ORDER BY amount_cents DESC, order_id ASC) AS rank
  FROM shop_orders) WHERE rank <= 10
"""


def top_orders_per_customer(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each customer's ``n`` largest distinct order rows by amount."""
    df = _orders(spark, base_dir).distinct().where(F.col("customer_id").isNotNull())
    order = [F.col("amount_cents").desc(), F.col("order_id").asc(), F.col("created_at").asc()]
    top = keyed.top_n_per_group(df, "customer_id", n, order, "rank")
    return top.select("customer_id", F.col("rank").cast("int").alias("rank"), "order_id", "amount_cents")


TOP_ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(rank AS INTEGER) AS rank, order_id, amount_cents FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY amount_cents DESC, order_id ASC, created_at ASC) AS rank
  FROM (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL)) WHERE rank <= 3
"""


def distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw order row once."""
    return _orders(spark, base_dir).distinct()


DISTINCT_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"


def keyed_custom_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount per customer computed with a caller's fold function (here ``+``)."""
    df = _orders(spark, base_dir)
    return keyed.fold_by_key(df, "customer_id", "amount_cents", operator.add, T.LongType(), "total_cents")


KEYED_CUSTOM_REDUCE_SQL = (
    "SELECT customer_id, CAST(sum(amount_cents) AS BIGINT) AS total_cents FROM shop_orders GROUP BY customer_id"
)


def order_point_lookup(spark: SparkSession, base_dir: str, order_id: int | None = 12345) -> DataFrame:
    """Every stored row of one order id."""
    return orders.point_lookup(_orders(spark, base_dir), "order_id", order_id)


ORDER_POINT_LOOKUP_SQL = "SELECT * FROM shop_orders WHERE order_id = 12345"


def order_id_range_scan(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 50000) -> DataFrame:
    """Order ids and amounts for ``lo <= order_id <= hi``."""
    return orders.range_scan(_orders(spark, base_dir), "order_id", lo, hi, ["order_id", "amount_cents"])


ORDER_ID_RANGE_SCAN_SQL = "SELECT order_id, amount_cents FROM shop_orders WHERE order_id BETWEEN 1 AND 50000"


def customer_date_range_totals(
    spark: SparkSession,
    base_dir: str,
    customer_id: int = 42,
    d1: dt.date = dt.date(2024, 3, 1),
    d2: dt.date = dt.date(2024, 6, 30),
) -> DataFrame:
    """Count and sum of one customer's orders in an inclusive date range."""
    return orders.customer_date_range_totals(_orders(spark, base_dir), customer_id, d1, d2)


CUSTOMER_DATE_RANGE_TOTALS_SQL = """
SELECT customer_id, count(*) AS cnt, CAST(sum(amount_cents) AS BIGINT) AS sum_amount FROM shop_orders
WHERE customer_id = 42 AND order_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-30' GROUP BY customer_id
"""


def _write_version(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def order_status_update(spark: SparkSession, base_dir: str, order_id: int = 10, status: str = "closed") -> DataFrame:
    """Set a status on one order's rows and store the whole table as a new version."""
    updated = orders.update_status(_orders(spark, base_dir), order_id, status)
    return _write_version(updated, "shop_orders_status_update")


ORDER_STATUS_UPDATE_SQL = """
SELECT order_id, customer_id, order_date, amount_cents,
       CASE WHEN order_id = 10 THEN 'closed' ELSE status END AS status, notes, created_at
FROM shop_orders
"""


def order_amount_increment(
    spark: SparkSession, base_dir: str, delta: int = 1, lo: int | None = 1, hi: int | None = 50000
) -> DataFrame:
    """Add ``delta`` cents to the orders in an id range (or all) as a new table version."""
    updated = orders.increment_amount(_orders(spark, base_dir), delta, lo, hi)
    return _write_version(updated, "shop_orders_amount_increment")


ORDER_AMOUNT_INCREMENT_SQL = """
SELECT order_id, customer_id, order_date,
       CASE WHEN order_id BETWEEN 1 AND 50000 THEN amount_cents + 1 ELSE amount_cents END AS amount_cents,
       status, notes, created_at
FROM shop_orders
"""


def order_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking the orders table's key, not-null and length rules, per check and id."""
    return orders.audit_orders(_orders(spark, base_dir))


ORDER_TABLE_AUDIT_SQL = """
WITH g AS (
  SELECT order_id, count(*) AS n,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
         count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
         count(*) FILTER (WHERE amount_cents IS NULL) AS null_amount_cents,
         count(*) FILTER (WHERE status IS NULL) AS null_status,
         count(*) FILTER (WHERE length(status) > 12) AS status_too_long,
         count(*) FILTER (WHERE length(notes) > 100) AS notes_too_long
  FROM shop_orders GROUP BY order_id)
SELECT * FROM (
  SELECT 'duplicate_key' AS "check", order_id, CASE WHEN n > 1 THEN n ELSE 0 END AS bad_rows FROM g
  UNION ALL SELECT 'null_customer_id', order_id, null_customer_id FROM g
  UNION ALL SELECT 'null_order_date', order_id, null_order_date FROM g
  UNION ALL SELECT 'null_amount_cents', order_id, null_amount_cents FROM g
  UNION ALL SELECT 'null_status', order_id, null_status FROM g
  UNION ALL SELECT 'status_too_long', order_id, status_too_long FROM g
  UNION ALL SELECT 'notes_too_long', order_id, notes_too_long FROM g) WHERE bad_rows > 0
"""


def order_load_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw orders that pass the table rules; quarantine the rest with a reason."""
    loaded, _ = store_judged(orders.judge_orders(_orders(spark, base_dir)), work_path(spark, "shop_orders_judged"))
    path = work_path(spark, "shop_orders_typed")
    name = "shop_orders_typed_" + path.rsplit("-", 1)[-1]
    orders.create_orders_table(spark, name, path)
    orders.load_typed(loaded, name)
    spark.sql(f"DROP TABLE {name}")  # leaves the files, which the caller may register under a name of their own
    return spark.read.parquet(path)


def generated_orders_append(spark: SparkSession, base_dir: str, n: int = 200_000) -> DataFrame:
    """Append ``n`` generated orders to a stored copy of the orders; ids already taken are refused.

    Returns every generated order and whether it was appended.
    """
    path = work_path(spark, "shop_orders_keyed")
    name = "shop_orders_keyed_" + path.rsplit("-", 1)[-1]
    orders.store_keyed(_orders(spark, base_dir), name, path)
    new = orders.generate_orders(spark, n).withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    new = new.withColumn("customer_id", F.col("customer_id").cast("long"))
    appended, refused = orders.append_keyed(new, name, work_path(spark, "generated_orders"))
    spark.sql(f"DROP TABLE {name}")  # leaves the files
    columns = [c for c in orders.ORDER_COLUMNS if c != "created_at"]
    return appended.select(*columns, F.lit(True).alias("appended")).unionAll(refused.select(*columns, F.lit(False).alias("appended")))


GENERATED_ORDERS_APPEND_SQL = """
SELECT n + 1 AS order_id, n % 5000 + 1 AS customer_id, DATE '2024-01-01' + CAST(n % 365 AS INT) AS order_date,
       CAST((37 * n) % 50000 + 100 AS INT) AS amount_cents, ['new', 'paid', 'shipped', 'closed'][n % 4 + 1] AS status,
       'row ' || n AS notes, n + 1 NOT IN (SELECT order_id FROM shop_orders) AS appended
FROM range(200000) t(n)
"""


ORDER_LOAD_VALIDATED_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
k AS (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (order_id)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND amount_cents IS NOT NULL AND status IS NOT NULL
  AND length(status) <= 12 AND (notes IS NULL OR length(notes) <= 100)
"""


def orders_layout_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the orders partitioned by status and clustered by customer and date, and read them back."""
    path = work_path(spark, "shop_orders_by_status")
    orders.write_clustered(_orders(spark, base_dir), path)
    return orders.read_clustered(spark, path).select(*orders.ORDER_COLUMNS)


ORDERS_LAYOUT_WRITE_SQL = "SELECT * FROM shop_orders"


def order_sample_by_status(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable sample keeping the same fraction of rows from every status."""
    return orders.stratified_sample(_orders(spark, base_dir), fraction, seed, orders.FILE_PLACE)


def approx_distinct_customers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    out = sketches.approx_distinct_per_month(_orders(spark, base_dir), "order_date", "customer_id", rsd=0.01)
    return out.select("month", F.col("approx").alias("approx_customers"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per raw status."""
    return sketches.approx_quantiles(_orders(spark, base_dir), "status", "amount_cents", [0.5, 0.9, 0.99])


PROFILED_TABLES = ["shop_orders", "order_changes", "measurement_facts", "mart_measurements"]

COUNTED_TABLES = [
    "shop_orders",
    "order_changes",
    "measurement_facts",
    "mart_measurements",
    "medline_records",
    "keyword_records",
    "vault_keys",
    "vault_docs",
    "graph_edges",
    "graph_nodes",
    "text_lines",
]


def labelled_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each project table, labelled with the table name."""
    return keyed.row_counts({t: read_table(spark, base_dir, t) for t in COUNTED_TABLES}, "label", "cnt")


LABELLED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS label, count(*) AS cnt FROM {t}" for t in COUNTED_TABLES
)


def table_row_byte_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, data files and bytes on storage of the stored order and measurement tables."""
    return orders.table_profile(spark, {t: table_path(base_dir, t) for t in PROFILED_TABLES})
