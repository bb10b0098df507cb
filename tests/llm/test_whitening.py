"""Eigenpairs and whitened vectors, against numpy's own."""

from __future__ import annotations

import math

import numpy as np
import pytest

from grantline.llm.whitening import count_below, leading_eigenpairs, whiten, whitened_vectors


def test_counts_of_smaller_eigenvalues():
    rng = np.random.default_rng(5)
    for k in range(400):
        a = rng.standard_normal((size := int(rng.integers(1, 12)), size))
        a = np.round(a + a.T) if k % 2 else a + a.T
        if k % 3 == 0:
            np.fill_diagonal(a, 0)  # only pivots of two rows can start
        shift = 0.0 if k % 3 == 0 else float(rng.standard_normal())
        values = np.linalg.eigvalsh(a)
        if np.abs(values - shift).min() > 1e-9:
            assert count_below(a, shift) == (values < shift).sum()


@pytest.mark.parametrize("values", [[3.0], [5, 4, 4 - 1e-9, 1e-3], [2] * 5 + [1] * 4, [9, 1, 0, 0], [0, 0], [1e9, 1, 1e-3]])
def test_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 3)
    want = [v for v in values if v > 0][:3]
    assert np.allclose(found, want, rtol=0, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(1, max(values)))


def frame(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")


def test_whitened_rows(spark, store):
    x = np.random.default_rng(2).integers(-900, 900, (300, 6)) * [1, 2, 3, 4, 5, 6] + 10**6
    x[7] = x[8]
    rows = frame(spark, [*x.tolist(), None, [], [1, 2]]).selectExpr("*", "'x' component", "0 n")
    got = sorted(whiten(rows, store, components=4).collect())
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(300) for c in range(1, 5)]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got]).reshape(300, 4)
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-9)
    assert np.allclose([r.explained for r in got[:4]], values[::-1][:4] / values.sum())
    assert {r.n for r in got} == {300} and {r.identity_error for r in got}.pop() < 1e-9
    sums = [sum(c) for c in zip(*x.tolist(), strict=True)]
    assert [r.deviation for r in got[::4]] == [sum((300 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for v in x.tolist()]


def test_without_variance_or_rows(spark, store):
    assert whiten(frame(spark, []), store).count() == 0
    assert whiten(frame(spark, [None]), store).count() == 0
    assert whiten(frame(spark, [[1, 2]] * 3), store).count() == 0
    got = whiten(frame(spark, [[0, 5], [10**10, 5]]), store).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.deviation, r.explained) for r in got) == [(0, 1, 1.0, None, 1.0), (1, 1, 1.0, None, 1.0)]


def test_vectors_with_odd_components_take_no_part(spark, tmp_path):
    vectors = [[0.5, -0.26], [0.1, 0.2], [-0.3, 0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], None]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_vectors(spark, str(tmp_path)).where("component = 1").collect()
    x = [[32, -17], [6, 12], [-20, 0]]
    sums = [18, -5]
    assert {r.vec_id: r.deviation for r in got} == {i: sum((3 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}
