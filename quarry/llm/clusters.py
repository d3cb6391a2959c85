"""Comparing the members of groups pair by pair, without pair rows and without whole groups in one task.

A group of any size is divided into blocks, and every two blocks meet in one
*cell* of bounded size. Tasks compare the rows of a cell in memory and hand on
only sums per row and a few edges that connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import component_labels

SALTS = 64  # tasks that share the rows of a large group


def cells(members: DataFrame, group: str, node: str, block: int, carried: DataFrame | None = None) -> DataFrame:
    """``members`` once per cell: adds ``cell`` and ``second``, and sorts each partition by cell.

    ``carried`` has further columns by ``node``; as they are joined last, wide ones move only once more.

    Groups of up to ``block`` rows have one cell. Of larger ones, each row
    meets every block once. ``second`` is true for the rows of the later block
    in a cell of two blocks and null in a cell of one, whose rows all meet.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    # Only larger groups need their size, and their rows are dealt over many tasks to learn it.
    large = sizes.where(F.col("_size") > block).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64(node, F.lit("salt")), F.lit(SALTS)).cast("int")
    blocks = F.coalesce(F.ceil(F.col("_size") / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(node, F.lit("block")), F.col("_blocks")).cast("int")
    met = (
        members.where(F.col(group).isNotNull())
        .withColumn("_salt", salt)
        .join(large, [group, "_salt"], "left")
        .withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    cell = F.xxhash64(F.col(group), F.least("_own", "_other"), F.greatest("_own", "_other"))
    second = F.when(F.col("_own") != F.col("_other"), F.col("_own") > F.col("_other"))
    # In the cell of a block with itself its rows appear once; in a cell of two blocks both bring theirs.
    out = met.select(cell.alias("cell"), second.alias("second"), *members.columns)
    if carried is not None:
        out = out.join(carried, node).select(*out.columns, *[c for c in carried.columns if c != node])
    return out.repartition("cell").sortWithinPartitions("cell")


def each_cell(batches: Iterable[pa.RecordBatch], work: Callable[[pa.Table], pa.RecordBatch | None]) -> Iterator[pa.RecordBatch]:
    """Call ``work`` with the rows of each cell; rows arrive sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if b == a:
                continue
            if held and held[0].column(0)[0].as_py() != keys[a]:
                if (done := work(pa.Table.from_batches(held))) is not None:
                    yield done
                held = []
            held.append(batch.slice(a, b - a))
    if held and (done := work(pa.Table.from_batches(held))) is not None:
        yield done


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest row that each row is connected to."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root, len(root)).min(1, initial=len(root))
        lower = np.minimum(root, near)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def across(second: pa.ChunkedArray) -> np.ndarray | bool:
    """Which pairs of a cell are to be compared: those between its two blocks, or all."""
    if second.null_count:
        return True
    side = second.to_numpy()
    return side[:, None] != side[None, :]


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the ``a, b`` edges; nodes without a partner may be missing."""
    labels = component_labels(edges.select(F.lit(0).alias("graph_id"), F.col("a").alias("src"), F.col("b").alias("dst")))
    return labels.select(F.col("node_id").alias("node"), "component")
