"""Whitened embeddings against numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from varforge.llm.whitening import refine_eigenvectors, whiten


@pytest.mark.parametrize("values", [np.linspace(1, 0.1, 40), np.ones(8), np.r_[np.ones(4), np.zeros(5)], np.zeros(3), np.array([2.0]),
                                    np.r_[1, 1 + 1e-9, 1 - 1e-8, 0.5 + 1e-12 * np.arange(5), 1e-7, 0]])
def test_eigenvectors_reach_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refine_eigenvectors(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 50
    odd = [(900, None), (901, [1.0] * 5 + [None]), (902, [1.0] * 5 + [float("nan")]), (903, [float("-inf")] * 6), (904, [1.0] * 4), (905, [])]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(0, vectors[0].tolist())] + odd
    df = spark.createDataFrame(rows, "id INT, vector ARRAY<DOUBLE>").selectExpr("id", "vector", "'x' AS component", "1 AS n").repartition(5)
    found = whiten(df, 4, "id", "vector").toPandas()
    grid = np.floor(np.vstack([vectors, vectors[:1]]) * 64).astype(int) + 1_000_000
    n, sums = len(grid), grid.sum(axis=0)
    centred = grid - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert len(found) == 4 * n and set(found.vec_id) == set(range(300)) and set(found.n) == {n}
    for i in (0, 7, 299):
        own = found[found.vec_id == i].drop_duplicates("component").sort_values("component")
        assert np.allclose(np.abs(own.whitened), np.abs(expected[i]), atol=1e-9)
        assert set(own.deviation) == {int(((n * grid[i] - sums) ** 2).sum())}
        assert np.allclose(own.explained, values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-12


def test_without_variance_or_rows(spark):
    df = spark.createDataFrame([(1, [2.0, 3.0])] * 3, "vec_id INT, embedding ARRAY<DOUBLE>")
    assert {tuple(r) for r in whiten(df).collect()} == {(1, c, 3, 0, None, None, None) for c in (1, 2)}
    assert whiten(df.limit(0)).count() == 0
    assert whiten(df.selectExpr("vec_id", "CAST(NULL AS ARRAY<DOUBLE>) AS embedding")).count() == 0
