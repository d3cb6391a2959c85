"""Reading from and appending to an external relational database in parallel.

Reads split the table on a numeric key into ``num_partitions`` ranges, each
fetched by its own task, so a large table is never pulled through one
connection. Appends write each DataFrame partition over its own connection in
batches of ``batch_size`` rows; the partition count caps how many connections
the database sees at once.

Keys, documents and the rest of a job's output are checked (see
:func:`quarry.operators.orders.audit_orders` and
:func:`quarry.operators.vault.key_audit`) before appending, as the database's
own key and length constraints would otherwise reject a whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest ``key`` of ``table``, fetched by the database in one small query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """``table`` read in ``num_partitions`` parallel key ranges."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=props
    )


def append(
    df: DataFrame,
    url: str,
    table: str,
    num_connections: int,
    properties: dict[str, str] | None = None,
    batch_size: int = 1_000,
) -> None:
    """Append ``df`` to ``table`` over at most ``num_connections`` connections.

    Each task inserts its rows in one transaction per partition, in batches of
    ``batch_size``; a retried task re-inserts its partition, so give the target
    a key that rejects repeats, or append to a staging table and merge.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.repartition(num_connections).write.jdbc(url, table, mode="append", properties=props)

