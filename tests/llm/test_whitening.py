"""Whitening against NumPy's dense eigenvalue solver on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkb.llm.whitening import principal_directions, squared_singular_values, whiten

KIND = "vec_id long, vector array<long>, whitened string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], KIND).repartition(5)


@pytest.mark.parametrize("spread", [np.ones(12), np.geomspace(1, 1e-6, 12), np.repeat([5.0, 2.0, 0.0], 4)])
def test_directions_of_a_triangle(spread):
    rng = np.random.default_rng(1)
    u, v = (np.linalg.qr(rng.normal(size=(12, 12)))[0] for _ in range(2))
    r = np.linalg.qr(u @ np.diag(spread) @ v)[1]
    values, found = principal_directions(r, 8)
    want = np.sort(spread**2)[::-1][:8]
    want = want[want > 1e-18]
    assert np.allclose(values[: len(want)], want, rtol=1e-10)
    found = found[:, : len(want)]
    assert np.allclose(found.T @ found, np.eye(len(want)), atol=1e-10)
    assert np.allclose(r.T @ (r @ found), found * values[: len(want)], atol=1e-10 * want[0])


def test_small_singular_values_keep_their_digits():
    diagonal, above = np.geomspace(1, 1e-9, 10), np.geomspace(1, 1e-9, 9) / 7
    want = 1 / np.linalg.svd(np.linalg.inv(np.diag(diagonal) + np.diag(above, 1)), compute_uv=False) ** 2
    assert np.allclose(squared_singular_values(diagonal, above)[-3:], np.sort(want)[::-1][-3:], rtol=1e-9)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    m = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) * 20).astype(int) + 1_000_000
    vectors = [*m.tolist(), *[m[0].tolist()] * 200, None, [1, None], [], [3, 4]]
    found, fit = whiten(_frame(spark, vectors), 5)
    rows = {r.vec_id: r for r in found.collect()}
    assert sorted(rows) == list(range(500))
    each = np.unique(m, axis=0)
    n, sums = len(each), each.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(each.T, bias=True))
    want = ((each - sums / n) @ directions / np.sqrt(values))[:, ::-1][:, :5]
    got = {tuple(m[i]): np.array(rows[i].whitened) for i in range(300)}
    got = np.array([got[tuple(x)] for x in each.tolist()])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert [rows[i].deviation for i in range(500)] == [sum((n * x - s) ** 2 for x, s in zip(vectors[i], sums.tolist())) for i in range(500)]
    assert fit.n == n and fit.identity_error < 1e-9 and np.allclose(fit.explained, values[::-1][:5] / values.sum())


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[]], [[1, 2], [1, 2]]):
        found, fit = whiten(_frame(spark, vectors))
        assert fit is None and found.count() == 0 and found.columns == ["vec_id", "whitened", "deviation"]
