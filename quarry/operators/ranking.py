"""Total-order numbering of a DataFrame without funnelling rows into one task.

A window with an ``orderBy`` and no ``partitionBy`` moves every row to a single
partition. These helpers number rows the scalable way instead:

1. range-partition the rows on the sort key (Spark samples the key to pick
   balanced bounds; adaptive execution may merge neighbouring ranges) and
   sort each partition locally;
2. tag each row with its partition index and its position inside the
   partition, then checkpoint so that both stay fixed however often the result
   is read and whichever executor recomputes it;
3. count rows per partition -- one small row per partition, a bound fixed by
   the partition count -- and add the preceding partitions' counts as offsets.

Numbers inside groups come from the same global positions minus the position
of the group's first row. The per-group minimum is a partial aggregate and the
join back is a shuffle join that adaptive execution splits when one group is
hot, so a group holding a large share of the rows is never handled by one
task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

_PID = "__quarry_pid"
_MID = "__quarry_mid"


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_global_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order``.

    ``order`` must make the order total (end it with a key) for positions to be
    repeatable; rows that tie on every sort column get adjacent positions in an
    unspecified order. The returned DataFrame reads from a checkpoint.
    """
    return number_rows(df, order, name, num_partitions)[0]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """:func:`with_global_position` and the number of rows, known from the partition counts."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = _as_columns(order)
    # Without a fixed count, adaptive execution sizes the range partitions; it only
    # merges neighbouring ranges, so partition order still follows the sort order.
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    tagged = (
        ranged.sortWithinPartitions(*cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: a bounded amount of data for the driver.
    counts = dict(tagged.groupBy(_PID).count().collect())
    n_parts = max(counts, default=-1) + 1
    sizes = [counts.get(p, 0) for p in range(n_parts)]
    offsets = [0, *accumulate(sizes)][:n_parts] or [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PID) + 1)
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's index inside its partition in the lower 33 bits.
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return tagged.withColumn(name, offset + local).drop(_PID, _MID), sum(sizes)


def with_group_position(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its ``group`` by ``order``."""
    gpos = "__quarry_gpos"
    numbered = with_global_position(df, [*group, *order], gpos, num_partitions)
    keys = {g: f"__quarry_key_{i}" for i, g in enumerate(group)}
    starts = numbered.groupBy(*[F.col(g).alias(k) for g, k in keys.items()]).agg(
        F.min(gpos).alias("__quarry_start")
    )
    joined = numbered.join(starts, [F.col(g).eqNullSafe(F.col(k)) for g, k in keys.items()], "inner")
    return joined.select(
        *[c for c in numbered.columns if c != gpos],
        (F.col(gpos) - F.col("__quarry_start")).alias(name),
    )
