"""Whitening against a full eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import whitening


def test_factor_and_rotations_give_the_eigenvectors():
    rng = np.random.default_rng(1)
    for rank, size in ((7, 7), (4, 9), (1, 5), (30, 30)):
        half = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank).clip(0, 6)
        matrix = half @ half.T
        factor = whitening.cholesky(matrix)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix)
        values, vectors = whitening.jacobi(factor)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6)
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)
        assert np.allclose(matrix @ vectors, vectors * values)
    assert whitening.cholesky(np.zeros((3, 3))).shape == (3, 0)


@pytest.mark.parametrize("kind", ["double", "long"])
def test_whitened_vectors_have_unit_covariance(spark, kind):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 50 + 1e6
    data = np.floor(data).astype(int) if kind == "long" else data
    one = data[0, 0].item()
    odd = [None, [], [one, None, one, one, one, one], [one, one]] + ([[float("nan")] * 6, [float("inf")] * 6] if kind == "double" else [])
    rows = [(i, v, "mine") for i, v in enumerate([*data.tolist(), *odd])]
    frame = spark.createDataFrame(rows, f"id long, v array<{kind}>, whitened string").repartition(4)
    model = whitening.fit(frame, "v", 4)
    got = whitening.whiten(frame, "v", model).orderBy("id").collect()
    assert [r.id for r in got] == list(range(500)) and model.n == 500
    white = np.array([r.whitened for r in got])
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    want = (data - data.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-6)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-8)
    assert whitening.identity_error(frame, "v", model) < 1e-8


def test_equal_or_missing_vectors(spark):
    frame = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0]), (3, None)], "id long, v array<double>")
    assert [(r.id, r.whitened) for r in whitening.whiten(frame, "v", whitening.fit(frame, "v")).orderBy("id").collect()] == [(1, []), (2, [])]
    assert whitening.fit(frame.where("id = 3"), "v") is None
