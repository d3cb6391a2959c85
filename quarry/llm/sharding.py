"""Contiguous shards of nearly equal size, cut by prefix sums of row sizes.

Rows keep the order in which they are stored. Each input partition's total size
and row count give the offsets of all partitions (one small row per partition),
and a running sum inside the partition then places each row in the whole
table. Shard ``k`` of ``n`` takes the rows whose middle byte lies in the
``k``-th ``n``-th of all bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_path


def balanced_shards(rows: DataFrame, size: Column, shards: int) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    Sizes must be positive. ``rows`` is stored once, so select only the columns
    that are needed; existing columns with these names are replaced. Shards may
    stay empty if there are few rows or single rows exceed a shard's share.
    """
    spark = rows.sparkSession
    path = work_path(spark, "shards")
    # The partition number and the place inside the partition, fixed by storing them.
    tagged = rows.drop("size", "shard", "slot").withColumns(
        {"size": size.cast("long"), "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)

    totals = stored.groupBy("_part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("bytes").over(everything).alias("_all_bytes"),
    )
    within = Window.partitionBy("_part").orderBy("_row")
    placed = stored.withColumns(
        {"_through": F.sum("size").over(within), "_index": F.row_number().over(within)}
    ).join(F.broadcast(offsets), "_part")
    middle = F.col("_bytes_before") + F.col("_through") - F.col("size") / 2
    cut = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("_all_bytes"))).cast("int"))
    cut = cut.withColumn("_index", F.col("_rows_before") + F.col("_index") - 1)
    # One row per shard.
    first = cut.groupBy("shard").agg(F.min("_index").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(
        *[c for c in rows.columns if c.lower() not in ("size", "shard", "slot")],
        "size",
        "shard",
        (F.col("_index") - F.col("_first")).alias("slot"),
    )
