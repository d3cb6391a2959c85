"""Change-feed jobs over ``shop_orders`` and ``order_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import changes
from quarry.session import work_path
from quarry.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "order_changes")


def order_changes_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed into the orders table and store the result as a new version."""
    merged = changes.merge_changes(*_inputs(spark, base_dir))
    path = work_path(spark, "shop_orders_merged")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated history of every order's status from its base row and the change feed."""
    return changes.status_history(*_inputs(spark, base_dir))


def order_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders standing in each status at the end of each day."""
    path = work_path(spark, "order_status_history")
    order_status_history(spark, base_dir).write.mode("errorifexists").parquet(path)
    return changes.backlog_by_day(spark.read.parquet(path))


def changed_orders_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored order rows, repeats kept, of every order the change feed touches.

    The feed's order ids are de-duplicated first (combined map-side), so an
    order with very many changes adds one row to the join, not all of them.
    """
    orders, feed = _inputs(spark, base_dir)
    return orders.join(feed.select("order_id").distinct(), "order_id", "left_semi")


CHANGED_ORDERS_LOOKUP_SQL = "SELECT * FROM shop_orders WHERE order_id IN (SELECT order_id FROM order_changes)"


def change_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds that order changes take from event to arrival, per operation."""
    return changes.delivery_lag(read_table(spark, base_dir, "order_changes"))


CHANGE_DELIVERY_LAG_SQL = """
WITH lags AS (
  SELECT lower(op) AS op, CAST((epoch_us(ingested_at) - epoch_us(changed_at)) / 1e6 AS DECIMAL(20, 6)) AS lag
  FROM order_changes WHERE changed_at IS NOT NULL)
SELECT op, count(*) AS n_deliveries, min(lag) AS min_seconds, max(lag) AS max_seconds, avg(lag) AS mean_seconds
FROM lags GROUP BY op
"""


def customer_change_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes and changed orders per customer.

    Each order maps to its distinct non-null customers first (a small table,
    one row per order and customer), so the join never multiplies the feed by
    repeated order rows; the hot customer is handled by map-side partial
    counts of distinct values.
    """
    orders, feed = _inputs(spark, base_dir)
    owners = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id").distinct()
    touched = feed.select("change_id", "order_id").join(owners, "order_id", "inner")
    return touched.groupBy("customer_id").agg(
        F.countDistinct("change_id").alias("n_changes"), F.countDistinct("order_id").alias("n_orders")
    )


CUSTOMER_CHANGE_ACTIVITY_SQL = """
SELECT o.customer_id, count(DISTINCT c.change_id) AS n_changes, count(DISTINCT c.order_id) AS n_orders
FROM order_changes c JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE customer_id IS NOT NULL) o
  ON c.order_id = o.order_id
GROUP BY o.customer_id
"""
