"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by three rounds of random sign flips and fast Hadamard
transforms, and hashed to the axis it then lies closest to. Two such hashes
make a bucket; several independent tables, and in each the buckets next nearest
to the vector, make it very likely that similar vectors meet. Vectors that meet
are compared exactly. Those found similar form components, and inside a
component all pairs are compared, so that link counts include pairs that met in
no bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.clusters import across, cells, components, each_cell, roots
from quarry.session import ship_package, work_path

TABLES = 8
BLOCK = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def buckets(vectors: np.ndarray, tables: int = TABLES, seed: int = 7) -> np.ndarray:
    """Bucket numbers per vector: for each table the nearest bucket and the two next nearest.

    A bucket joins two rotations' nearest axes. The others probed replace one
    of them by the runner-up, where that is closest to winning.
    """
    n, dims = vectors.shape
    width = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dims] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, width))
    found = []
    for table in range(tables):
        axes, lead = [], []
        for flips in signs[table]:
            turned = padded
            for flip in flips:
                turned = hadamard(turned * flip)
            size = np.abs(turned)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            value = np.take_along_axis(size, top, 1)
            top = np.where(value[:, :1] >= value[:, 1:], top, top[:, ::-1])
            axes.append(top * 2 + (np.take_along_axis(turned, top, 1) < 0))
            lead.append(np.abs(value[:, 0] - value[:, 1]))
        def number(i: int, j: int) -> np.ndarray:
            return (table * 2 * width + axes[0][:, i]) * 2 * width + axes[1][:, j]
        found += [number(0, 0), np.where(lead[0] <= lead[1], number(1, 0), number(0, 1))]
    return np.stack(found, 1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    flat = column.combine_chunks()
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero and without null, infinite or undefined components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(
    rows: DataFrame, key: str, vector: str, within: str, similarity: float = 0.98, tables: int = TABLES
) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    Rows are compared if they agree in ``within`` (null agrees with nothing)
    and their vectors have as many dimensions. Equal vectors are compared once
    and count as often as they occur. Rows whose vector can't be compared have
    no links and are their own component.
    """
    spark = rows.sparkSession
    ship_package(spark)
    known = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(within).alias("within"))
    known = known.withColumn("node", F.when(usable(F.col("vector")) & F.col("within").isNotNull(), F.xxhash64("within", "vector")))
    path = work_path(spark, "vectors")
    distinct = known.where("node is not null").groupBy("node", "within", "vector").agg(F.count(F.lit(1)).alias("copies"))
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                found = buckets(_matrix(pa.chunked_array([own.column(1)])), tables)
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([own.column(0), lists], ["node", "buckets"])

    places = distinct.select("node", "vector").mapInArrow(hashed, "node long, buckets array<long>")
    met = distinct.join(places, "node").select("node", "vector", F.explode("buckets").alias("bucket"), "within")
    met = met.select("node", "vector", F.xxhash64("within", F.size("vector"), "bucket").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi").select("bucket")
    members = met.join(shared, "bucket", "left_semi")

    def connect(cell: pa.Table) -> pa.RecordBatch | None:
        vectors, nodes = _matrix(cell.column("vector")), cell.column("node").to_numpy()
        root = roots((vectors @ vectors.T >= similarity) & across(cell.column("second")))
        leaf = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[leaf]), pa.array(nodes[root[leaf]])], ["a", "b"]) if len(leaf) else None

    edges = cells(members.select("bucket", "node", "vector"), "bucket", "node", BLOCK).mapInArrow(lambda b: each_cell(b, connect), "a long, b long")
    labels = components(edges)

    def count(cell: pa.Table) -> pa.RecordBatch:
        vectors, nodes = _matrix(cell.column("vector")), cell.column("node").to_numpy()
        linked = (vectors @ vectors.T >= similarity) & across(cell.column("second"))
        np.fill_diagonal(linked, False)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked @ cell.column("copies").to_numpy())], ["node", "links"])

    clustered = distinct.join(labels, "node").select("component", "node", "vector", "copies")
    links = cells(clustered, "component", "node", BLOCK).mapInArrow(lambda b: each_cell(b, count), "node long, links long")
    linked = labels.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
    per_node = distinct.select("node", "copies").join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    placed = known.select("key", "node").join(per_node, "node", "left")
    smallest = placed.where("node is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    component = F.coalesce("smallest", "key")
    return placed.join(smallest, "component", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )
