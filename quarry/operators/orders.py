"""Order-table jobs: generation, lookups, range scans, bulk updates, audits and layout.

Lookups and scans filter bare columns so the predicates reach the Parquet scan
(row-group statistics skip data). Updates never modify a table in place: they
return the whole table with the change applied, for the caller to write as a
new version. Rule checks replace the key, not-null and length constraints that
a relational table would enforce on insert.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.releases import store_judged

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "amount_cents", "status", "notes", "created_at"]

# Status names of generated orders, picked by n % 4 (1-based in the generator's formula).
GENERATED_STATUSES = ["new", "paid", "shipped", "closed"]

# Declared column rules of the orders table.
NOT_NULL_COLUMNS = ["customer_id", "order_date", "amount_cents", "status"]
MAX_LENGTHS = {"status": 12, "notes": 100}

LOOKUP_KEYS = 500  # keys looked up through a filter rather than a join

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def generate_orders(spark: SparkSession, n: int, start: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """``n`` deterministic synthetic orders, generated in parallel by ``spark.range``.

    For ``i`` in ``0 .. n-1``: order_id ``i + 1``, customer ``i % 5000 + 1``,
    date ``start + i % 365`` days, amount ``(i * 37) % 50000 + 100`` cents,
    status by ``i % 4`` and notes ``'row <i>'``. Arithmetic is in 64 bits.
    """
    i = F.col("id")
    return spark.range(0, n).select(
        (i + 1).alias("order_id"),
        (i % 5000 + 1).cast("int").alias("customer_id"),
        F.date_add(F.lit(start), (i % 365).cast("int")).alias("order_date"),
        ((i * 37) % 50000 + 100).cast("int").alias("amount_cents"),
        F.elt((i % 4 + 1).cast("int"), *[F.lit(s) for s in GENERATED_STATUSES]).alias("status"),
        F.concat(F.lit("row "), i.cast("string")).alias("notes"),
    )


def point_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Every row whose ``key`` equals ``value``; a null ``value`` matches nothing."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(key) == F.lit(value))


def many_lookup(df: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """Every row whose ``key`` occurs in the first column of ``values``, as stored.

    Up to ``LOOKUP_KEYS`` distinct values become a filter that reaches the scan,
    where statistics and Bloom filters skip row groups without any of them; more
    are joined.
    """
    wanted = values.select(F.col(values.columns[0]).alias("_wanted")).where("_wanted IS NOT NULL").distinct()
    few = [r[0] for r in wanted.limit(LOOKUP_KEYS + 1).collect()]
    if len(few) <= LOOKUP_KEYS:
        return df.where(F.col(key).isin(few))
    return df.join(wanted, F.col(key) == F.col("_wanted"), "left_semi")


def range_scan(df: DataFrame, key: str, lo, hi, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``lo <= key <= hi``; ``lo > hi`` gives no rows."""
    out = df.where(F.col(key).between(F.lit(lo), F.lit(hi)))
    return out.select(*columns) if columns else out


def customer_date_range_totals(
    orders: DataFrame, customer_id: int, d1: dt.date, d2: dt.date
) -> DataFrame:
    """Count and 64-bit amount sum of one customer's orders dated ``d1 .. d2``.

    No row when nothing qualifies. With the table clustered by customer and
    date, both predicates prune row groups.
    """
    hits = orders.where((F.col("customer_id") == F.lit(customer_id)) & F.col("order_date").between(F.lit(d1), F.lit(d2)))
    return hits.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("amount_cents").cast("long")).alias("sum_amount")
    )


def set_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE df SET col = expr, ... WHERE condition`` as a new DataFrame.

    Every assignment and the condition are evaluated against the old row.
    Column order and types are kept.
    """
    cond = F.coalesce(condition, F.lit(False))
    out = []
    for field in df.schema.fields:
        if field.name in assignments:
            out.append(F.when(cond, assignments[field.name].cast(field.dataType)).otherwise(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def update_status(orders: DataFrame, order_id: int, status: str) -> DataFrame:
    """Set ``status`` on every row of ``order_id``."""
    return set_where(orders, F.col("order_id") == F.lit(order_id), {"status": F.lit(status)})


def checked_int(value: Column, what: str) -> Column:
    """``value`` as an int, failing the job instead of wrapping when out of range."""
    v = value.cast("long")
    return F.when(
        v.isNotNull() & ((v < F.lit(INT_MIN)) | (v > F.lit(INT_MAX))),
        F.raise_error(F.lit(f"{what} is out of the int range")),
    ).otherwise(v).cast("int")


def increment_amount(orders: DataFrame, delta: int, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Add ``delta`` cents to ``amount_cents`` of rows with ``lo <= order_id <= hi``.

    A missing bound leaves that side open, so without a range every row
    changes. Results outside the int range raise.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("order_id") >= lo)
    if hi is not None:
        cond = cond & (F.col("order_id") <= hi)
    new_amount = checked_int(F.col("amount_cents").cast("long") + F.lit(delta), "amount_cents")
    return set_where(orders, cond, {"amount_cents": new_amount})


def _rule_failures() -> list[tuple[str, Column]]:
    rules = [(f"null_{c}", F.col(c).isNull()) for c in NOT_NULL_COLUMNS]
    rules += [(f"{c}_too_long", F.coalesce(F.length(c) > F.lit(n), F.lit(False))) for c, n in MAX_LENGTHS.items()]
    return rules


def audit_orders(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """``check``, ``key``, ``bad_rows`` for every rule broken by at least one row of a key.

    One aggregation per key counts the failing rows of each rule; the counts are
    then unpivoted to one row per failed check. ``duplicate_key`` counts all
    rows of a key that occurs more than once, exact repeats included.
    """
    rules = _rule_failures()
    counts = orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("duplicate_key"),
        *[F.count_if(cond).alias(name) for name, cond in rules],
    )
    counts = counts.withColumn("duplicate_key", F.when(F.col("duplicate_key") > 1, F.col("duplicate_key")).otherwise(F.lit(0)))
    names = ["duplicate_key", *[name for name, _ in rules]]
    stacked = counts.select(
        key,
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("bad_rows")) for n in names])).alias("c"),
    )
    return stacked.select("c.check", key, "c.bad_rows").where(F.col("bad_rows") > 0)


def judge_orders(orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Distinct raw orders with a ``reason`` for those that break the table's rules, null for the others.

    Exact repeats count once. A key is loaded when it has exactly one distinct
    row and that row passes every rule; otherwise each of its distinct rows goes
    to the quarantine with its first failing reason, in the order
    duplicate_key, null checks, length checks.
    """
    distinct = orders.distinct()
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("__quarry_versions"))
    tagged = distinct.join(per_key, key, "inner")
    reasons = [("duplicate_key", F.col("__quarry_versions") > 1), *_rule_failures()]
    reason = F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in reasons])
    return tagged.select(*orders.columns, reason.alias("reason"))


def validate_orders(orders: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """:func:`judge_orders` as ``(loaded, quarantine)``; only the latter has the ``reason``."""
    judged = judge_orders(orders, key)
    return judged.where("reason IS NULL").drop("reason"), judged.where("reason IS NOT NULL")


# Declared column types of the orders table; Spark enforces the VARCHAR lengths on insert.
ORDERS_TABLE_COLUMNS = """
    order_id BIGINT NOT NULL,
    customer_id BIGINT NOT NULL,
    order_date DATE NOT NULL,
    amount_cents INT NOT NULL,
    status VARCHAR(12) NOT NULL,
    notes VARCHAR(100),
    created_at TIMESTAMP_NTZ
"""


def create_orders_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the typed orders table ``name`` stored as Parquet at ``path``."""
    spark.sql(f"CREATE TABLE {name} ({ORDERS_TABLE_COLUMNS}) USING parquet LOCATION '{path}'")


def load_typed(loaded: DataFrame, name: str) -> DataFrame:
    """Insert validated rows into the typed table ``name`` and return the table."""
    loaded.select(*ORDER_COLUMNS).write.insertInto(name)
    return loaded.sparkSession.table(name)


def store_keyed(rows: DataFrame, name: str, path: str, key: str = "order_id", buckets: int | None = None) -> DataFrame:
    """Store ``rows`` at ``path`` as the catalog table ``name``, bucketed and sorted by ``key``.

    Later joins and counts by ``key`` then read the table where it lies, without a shuffle.
    """
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealing the rows like the buckets gives one file for each.
    rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return spark.table(name)


def judge_new_rows(new: DataFrame, stored: DataFrame, key: str = "order_id") -> DataFrame:
    """``new`` with a ``reason`` for rows that can't be appended to ``stored``, null for the others.

    ``key_taken``: a stored row has the key. ``repeated_key``: several new rows have it.
    """
    taken = stored.groupBy(F.col(key).alias("_taken")).agg(F.count(F.lit(1)).alias("_rows"))
    copies = F.count(F.lit(1)).over(Window.partitionBy(key))
    reason = F.when(F.col("_taken").isNotNull(), "key_taken").when(copies > 1, "repeated_key")
    return new.join(taken, F.col(key) == F.col("_taken"), "left").select(*new.columns, reason.alias("reason"))


def append_keyed(new: DataFrame, name: str, path: str, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """Append rows whose key is free to the table ``name`` of :func:`store_keyed`.

    Returns the appended and the refused rows, which are stored apart at ``path``;
    refused ones have a ``reason``.
    """
    stored = new.sparkSession.table(name)
    accepted, refused = store_judged(judge_new_rows(new, stored, key), path)
    accepted.select(*stored.columns).write.insertInto(name)
    return accepted, refused


def write_clustered(
    orders: DataFrame,
    path: str,
    partition_by: str = "status",
    cluster_by: Sequence[str] = ("customer_id", "order_date"),
    bloom: Sequence[str] = ("order_id",),
    num_partitions: int | None = None,
) -> None:
    """Write ``orders`` partitioned by ``partition_by`` and sorted by ``cluster_by`` inside files.

    Rows are range-partitioned on the partition column and the cluster key, so
    each task writes a contiguous slice of the key space into few folders and
    every file covers a narrow customer and date range; min/max statistics then
    skip most files for a customer lookup or a date-range scan. The partition
    value is also kept as a data column, so values that folder names cannot
    hold exactly (null, blank, tabs) read back unchanged.
    """
    part_col = f"{partition_by}_part"
    keyed = orders.withColumn(part_col, F.col(partition_by))
    order = [part_col, *cluster_by]
    # Without a fixed count, adaptive execution sizes the ranges towards its advisory partition size.
    ranged = keyed.repartitionByRange(num_partitions, *order) if num_partitions else keyed.repartitionByRange(*order)
    laid_out = ranged.sortWithinPartitions(*order)
    # Every file spans nearly all order ids, so only Bloom filters let a lookup of ids skip it.
    writer = laid_out.write.mode("errorifexists").partitionBy(part_col)
    for column in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def read_clustered(spark: SparkSession, path: str, partition_by: str = "status") -> DataFrame:
    """Read a table written by :func:`write_clustered`, without the folder column."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.drop(f"{partition_by}_part")


# A stored row's place: its file's name and its number in there.
FILE_PLACE = ("_metadata.file_name", "_metadata.row_index")


def stratified_sample(df: DataFrame, fraction: float, seed: int, row: Sequence[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, the same in every stratum.

    The draw is a hash of the seed and of what ``row`` names, not a stream of
    random numbers, so the same seed and input keep the same rows however the
    input is split into partitions, and no shuffle is needed. Rows that agree in
    ``row`` share their draw: name a key, or for a table just read from files
    ``FILE_PLACE``, which tells repeated rows apart.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in row])
    u = h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2**63))
    return df.where(u < F.lit(fraction))


def table_profile(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table_name``, ``table_rows``, ``file_count``, ``total_bytes`` per stored table.

    Files are listed, not read, so those without rows count as well.
    """
    none = F.lit(0).cast("long")
    parts = []
    for name, path in paths.items():
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("table_rows"))
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("length")
        sizes = files.agg(F.count(F.lit(1)).alias("file_count"), F.coalesce(F.sum("length"), none).alias("total_bytes"))
        parts.append(rows.select(F.lit(name).alias("table_name"), "table_rows", none.alias("file_count"), none.alias("total_bytes")))
        parts.append(sizes.select(F.lit(name).alias("table_name"), none.alias("table_rows"), "file_count", "total_bytes"))
    measures = ["table_rows", "file_count", "total_bytes"]
    return functools.reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in measures])


ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("amount_cents", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)
