"""Whitening of embeddings: projecting them on the principal components, each scaled to variance one.

Spark counts and sums the vectors, then adds up the products of their centred
entries; what reaches the driver is one number per pair of dimensions. There a
pivoted Cholesky factorisation splits the covariance into ``factor @ factor.T``
and finds its rank on the way. One-sided Jacobi rotations make the factor's
columns orthogonal: their squared norms are then the eigenvalues and the
columns, brought to length one, the components. The covariance itself is never
rotated, so small eigenvalues keep their digits.

Only vectors of the commonest length without null, infinite or undefined
entries take part; :func:`usable` tells which.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``, one column per rank of the positive semidefinite ``matrix``.

    The largest remaining diagonal entry is the next pivot; rows stay in their
    places, so the factor is triangular up to their order. It ends where what remains is rounding error.
    """
    size = len(matrix)
    factor, left = np.zeros((size, size)), np.diag(matrix).copy()
    least = size * np.finfo(float).eps * left.max(initial=0)
    for k in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0] = 0  # rows that were pivots before
        factor[:, k] = column
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its eigenvectors as columns.

    A sweep rotates every pair of columns once, half as many pairs at a time as there are columns.
    """
    rank = factor.shape[1]
    columns = np.pad(factor, ((0, 0), (0, rank % 2)))
    order = np.arange(columns.shape[1])
    for _ in range(sweeps):
        widest = 0.0
        for _ in range(len(order) - 1):
            i, j = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            size = np.sqrt(aa * bb)
            cosine = np.divide(np.abs(ab), size, out=np.zeros_like(ab), where=size > 0)
            widest = max(widest, cosine.max(initial=0))
            turn = cosine > 1e-16
            half = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cos * (a - tangent * b), cos * (tangent * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if widest < 1e-15:
            break
    norms = np.linalg.norm(columns, axis=0)
    first = np.argsort(-norms, kind="stable")[:rank]
    return norms[first] ** 2, columns[:, first] / np.where(norms[first] > 0, norms[first], 1)


@dataclass
class Whitening:
    """What :func:`fit` learns: ``n`` vectors, their ``sums`` per dimension, and the components as columns."""

    n: int
    sums: list[int | float]
    variance: float
    eigenvalues: np.ndarray
    components: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` minus the mean. Whole numbers lose their common part exactly, before anything is rounded."""
        base = [s // self.n if isinstance(s, int) else s / self.n for s in self.sums]
        rest = [(s - self.n * b) / self.n if isinstance(s, int) else 0.0 for s, b in zip(self.sums, base)]
        return (rows - np.array(base, rows.dtype)).astype(np.float64) - np.array(rest)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scatter(rows: DataFrame, vector: str, model: Whitening, project: np.ndarray | None = None) -> np.ndarray:
    """Sums of products of the centred vectors' entries, after projection if given."""
    width = len(model.sums)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = model.centred(_matrix(batch.column(0), width))
            centred = centred if project is None else centred @ project
            total = total + centred.T @ centred
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    # One row per pair of dimensions reaches the driver, however many vectors there are.
    sums = rows.select(vector).mapInArrow(add, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    size = width if project is None else project.shape[1]
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["value"]
    return out


def fit(rows: DataFrame, vector: str, components: int | None = None) -> Whitening | None:
    """Learn from all usable vectors; None if there are none.

    Fewer than ``components`` result if the vectors vary in fewer directions, none if all are equal.
    """
    ship_package(rows.sparkSession)
    known = rows.where(usable(F.col(vector))).select(F.size(vector).alias("width"), F.posexplode(vector).alias("at", "value"))
    sums = known.groupBy("width", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")).collect()
    if not sums:
        return None
    n, width = max((r.n, r.width) for r in sums)
    own = sorted((r.at, r.total) for r in sums if r.width == width)
    model = Whitening(n, [total for _, total in own], 0.0, np.empty(0), np.empty((width, 0)))
    covariance = _scatter(fitted(rows, vector, model), vector, model) / n
    model.variance = float(np.trace(covariance))
    model.eigenvalues, model.components = (part[..., :components] for part in jacobi(cholesky(covariance)))
    return model


def fitted(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """The rows whose vectors the model can project, which are those it was fitted on."""
    return rows.where(usable(F.col(vector)) & (F.size(vector) == len(model.sums)))


def whiten(rows: DataFrame, vector: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """The rows with a usable vector, with its coordinates as ``name``. An existing column of this name is replaced."""
    ship_package(rows.sparkSession)
    kept = fitted(rows, vector, model).drop(*([name] if name != vector else []))
    at, width = kept.columns.index(vector), len(model.sums)
    scaled = model.components / np.sqrt(model.eigenvalues)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.centred(_matrix(batch.column(at), width)) @ scaled
            ends = np.arange(len(found) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], [*batch.schema.names, name]
            )

    return kept.mapInArrow(run, kept.withColumn(name, F.lit(None).cast("array<double>")).schema)


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """How far the whitened vectors' covariance, measured over all of ``rows``, is from the identity at most."""
    scaled = model.components / np.sqrt(model.eigenvalues)
    measured = _scatter(fitted(rows, vector, model), vector, model, scaled) / model.n
    return float(np.abs(measured - np.eye(len(measured))).max(initial=0))
