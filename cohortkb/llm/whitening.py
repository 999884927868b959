"""Whitening of embeddings by a blockwise QR factorisation and a bidiagonal qd solver.

Each task reduces its centred vectors to a small triangle, and the triangles are merged in turns
until one is left, which has the singular values of all vectors. Householder reflections make it
bidiagonal, the qd algorithm (differential, with shifts) finds its singular values to high relative
accuracy, and twisted factorisations recover the directions. Only matrices as wide as one vector
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.llm.words import lists
from cohortkb.llm.work import saved

#: Triangles that one task merges in a turn.
MERGED = 16
EPS = np.finfo(float).eps


def bidiagonal(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and P, with `triangle` = U B P' for some orthogonal U and P."""
    m, d = triangle.copy(), len(triangle)
    p = np.eye(d)

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(d):
        v = reflection(m[k:, k])
        m[k:, k:] -= 2 * np.outer(v, v @ m[k:, k:])
        if k < d - 2:
            v = reflection(m[k, k + 1 :])
            m[k:, k + 1 :] -= 2 * np.outer(m[k:, k + 1 :] @ v, v)
            p[:, k + 1 :] -= 2 * np.outer(p[:, k + 1 :] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), p


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of all singular values of a bidiagonal matrix, largest first.

    A step without a shift gives a safe lower bound of the smallest value left, which is the shift
    of the next step: the values are found one by one from below and none is passed over.
    """
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    least = EPS**2 * max(*q, *e, 1e-300)
    q, shifted, found = [max(x, least) for x in q], 0.0, []

    def step(shift: float) -> tuple[list[float], list[float], list[float]] | None:
        d, ds, new_q, new_e = q[0] - shift, [], [], []
        for k in range(len(e)):
            if d < 0:
                return None
            ds.append(d)
            new_q.append(max(d + e[k], least * EPS))
            ratio = q[k + 1] / new_q[-1]
            new_e.append(e[k] * ratio)
            d = d * ratio - shift
        return None if d < 0 else (new_q + [max(d, least * EPS)], new_e, ds + [d])

    while q:
        if not e or e[-1] <= EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        q, e, ds = step(0.0)
        shift = 1 / sum(1 / max(d, least * EPS) for d in ds)
        while shift > EPS * (shifted + min(q)):
            if done := step(shift):
                q, e, _ = done
                shifted += shift
                break
            shift *= 1 - 1e-3 if shift > 1e-3 * min(q) else 0.5
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """A unit vector z with B'B z = `value` z, from the factorisation twisted where it is nearly singular."""
    n, tiny = len(diagonal), EPS * np.abs(diagonal).max() * 1e-3
    a = np.where(np.abs(diagonal) < tiny, tiny, diagonal)
    d, low = a**2, above / a[:-1]
    guard = lambda x: x if abs(x) > tiny**2 else tiny**2
    s, p, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, d[-1] - value
    for k in range(n - 1):
        down[k] = d[k] * low[k] / guard(s[k] + d[k])
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in range(n - 2, -1, -1):
        ratio = d[k] / guard(d[k] * low[k] ** 2 + p[k + 1])
        up[k] = low[k] * ratio
        p[k] = p[k + 1] * ratio - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of R'R for a triangle R, falling, and their unit eigenvectors as columns.

    Values so small that rounding hides their directions are left out.
    """
    diagonal, above, p = bidiagonal(triangle)
    values = squared_singular_values(diagonal, above)[:most]
    values = values[values > 1e-20 * max(values[0], 1e-300)] if values[0] > 0 else values[:0]
    b = np.diag(diagonal) + np.diag(above, 1)
    found = np.zeros((len(diagonal), 0))
    for k, value in enumerate(values):
        z = _twisted(diagonal, above, value)
        near = np.abs(values[:k] - value) < 1e-3 * value
        rest = z - found @ (found.T @ z)
        if near.any() and np.linalg.norm(rest) < 0.5:  # equal values share a plane: look for a direction across those found
            rest = np.random.default_rng(k).normal(size=len(z))
            shifted = b.T @ b - value * (1 + 8 * EPS) * np.eye(len(z))
            for _ in range(3):
                rest = np.linalg.solve(shifted, rest - found @ (found.T @ rest))
                rest = (rest - found @ (found.T @ rest)) / np.linalg.norm(rest)
        rest = rest - found @ (found.T @ rest)
        found = np.column_stack([found, rest / np.linalg.norm(rest)])
    return values, p @ found


@dataclass
class Whitening:
    """What was fitted: `values` are eigenvalues of the covariance, `scaled` its directions over their roots."""

    n: int
    sums: np.ndarray
    total: float
    values: np.ndarray
    scaled: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        return self.values / self.total


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _totals(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of of(matrix) over all batches of vectors, which is a flat array of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of(_matrix(x)) for x in batches if x.num_rows]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([lists(total, np.array([0, len(total)]))], ["parts"])

    sums = vectors.select("vector").mapInArrow(run, f"parts array<{kind}>").select(F.posexplode("parts").alias("at", "part"))
    rows = sums.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").toArrow()
    return rows.column("total").to_numpy()


def _triangle(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of a QR factorisation of all centred vectors."""
    d = len(mean)

    def out(r: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([lists(r.ravel(), np.array([0, r.size]))], ["vector"])

    def reduced(centre: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = np.zeros((0, d))
            for batch in batches:
                rows = _matrix(batch).reshape(-1, d) - centre
                for at in range(0, len(rows), 4096):
                    r = np.linalg.qr(np.vstack([r, rows[at : at + 4096]]), mode="r")
            if len(r):
                yield out(np.vstack([r, np.zeros((d - len(r), d))]))

        return run

    triangles = saved(vectors.select("vector").mapInArrow(reduced(mean), "vector array<double>"), "triangles")
    left = triangles.count()
    while left > 1:
        left = -(-left // MERGED)
        triangles = triangles.repartition(left).mapInArrow(reduced(np.zeros(d)), "vector array<double>")
    return np.array(triangles.first().vector).reshape(d, d)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the distinct values of the column `vector` (arrays of longs, all of one length).

    Returns None if there are no two different vectors. There are fewer than `components` directions
    if the vectors don't span as many.
    """
    fitted = saved(vectors.select("vector").distinct(), "fit-vectors")
    sums = _totals(fitted, lambda m: np.append(m.sum(axis=0), len(m)), "long")
    if not len(sums) or sums[-1] < 2:
        return None
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    triangle = _triangle(fitted, mean)
    values, directions = principal_directions(triangle, components)
    found = Whitening(n, sums, (triangle**2).sum() / n, values / n, directions / np.sqrt(values / n))

    def moments(m: np.ndarray) -> np.ndarray:
        w = (m - mean) @ found.scaled
        return np.append(w.sum(axis=0), (w.T @ w).ravel())

    k = len(values)
    sums_ = _totals(fitted, moments, "double") / n
    found.identity_error = float(np.abs(sums_[k:].reshape(k, k) - np.outer(sums_[:k], sums_[:k]) - np.eye(k)).max())
    return found


def whiten(rows: DataFrame, components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """Project vectors on the main directions of their spread, with unit variance along each.

    `rows` has `vec_id` (long) and `vector` (array of longs). Rows count only if their vector has no
    NULL and is as long as most are; the others are left out. Repeated vectors are fitted once, and
    each of their rows is returned. Returns `vec_id`, `whitened` (an array of doubles) and
    `deviation`: the squared distance from the mean, times the squared number of fitted vectors; it is
    exact, and NULL if too large for a long. No rows come back if all vectors are equal.
    """
    rows = rows.select("vec_id", "vector").where("vector is not null and forall(vector, x -> x is not null)")
    usual = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    rows = rows.where(F.size("vector") == (usual.d if usual else 0))
    fit = fit_whitening(rows, components) if usual and usual.d else None
    kind = "vec_id long, whitened array<double>, deviation long"
    if fit is None:
        return rows.limit(0).selectExpr("vec_id", "cast(null as array<double>) as whitened", "cast(null as long) as deviation"), None
    n, sums, scaled = fit.n, fit.sums, fit.scaled

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch).reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            off = n * m - sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63
            w = (m - sums / n) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), lists(w.ravel(), np.arange(len(w) + 1) * scaled.shape[1]), pa.array((off**2).sum(axis=1), mask=~fits)],
                ["vec_id", "whitened", "deviation"],
            )

    return rows.mapInArrow(run, kind), fit
