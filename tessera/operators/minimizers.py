"""Linear fits without a closed form, found to the last digits that matter.

Every step is one pass over the rows that returns sums whose size depends on the
number of features only. There is no intercept; add a constant feature for one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import regression as R
from tessera.sources.storage import materialize

#: Multiples of a safe step and of one by Newton's method that are tried in the same pass.
SAFE_SIZES, NEWTON_SIZES = (1.0, 2.0, 4.0), (1.0, 0.5, 0.2, 0.05, 0.01)


def finite_rows(df: DataFrame, x: str, y: str, k: int) -> DataFrame:
    """``x`` and ``y`` as doubles, of rows with ``k`` finite slots and a finite
    label. Raises ValueError if there is none."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    rows = df.select(F.col(x).cast("array<double>").alias("x"), F.col(y).cast("double").alias("y"))
    rows = rows.filter((F.size("x") == k) & F.forall("x", finite) & finite(F.col("y")))
    if rows.isEmpty():
        raise ValueError("no rows to fit")
    return rows


def fit_sparse(df: DataFrame, x: str, y: str, k: int, penalty_weight: float = 1.0) -> np.ndarray:
    """The weights with the least mean squared error plus ``penalty_weight``
    times the sum of their sizes; those that are zero there are exactly 0.

    One pass sums the products of all features. On these, one weight after the
    other is set to its best value, and at last the signs that were found are kept
    while the weights are solved for exactly."""
    g = R.gram(finite_rows(df, x, y, k), "x", "y", k)
    products, target, half = g.xtx / g.n, g.xty / g.n, penalty_weight / 2
    w = np.zeros(k)
    for _ in range(100_000):
        before = w.copy()
        for j in np.flatnonzero(np.diag(products) > 0):
            rest = target[j] - products[j] @ w + products[j, j] * w[j]
            w[j] = np.sign(rest) * max(0.0, abs(rest) - half) / products[j, j]
        if np.abs(w - before).max() <= 1e-13 * max(1.0, np.abs(w).max()):
            break
    used = np.flatnonzero(w)
    if len(used) and np.linalg.matrix_rank(products[np.ix_(used, used)]) == len(used):
        exact = np.linalg.solve(products[np.ix_(used, used)], target[used] - half * np.sign(w[used]))
        if (np.sign(exact) == np.sign(w[used])).all():
            w[used] = exact
    return w


def _rounded_error_sums(rows: DataFrame, weights: np.ndarray, width: float) -> list[np.ndarray]:
    """Per weight vector, summed over all rows: the rounded error, the absolute
    error, and of the former the gradient, the curvature, and that of a parabola
    which lies nowhere below it."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in filter(len, batches):
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            parts = []
            for error in (x @ weights.T - batch["y"].to_numpy()[:, None]).T:
                inner = np.abs(error) <= width
                rounded = np.where(inner, error**2 / (2 * width), np.abs(error) - width / 2)
                slope = np.clip(error / width, -1, 1)
                above = (x / np.maximum(np.abs(error), width)[:, None]).T @ x
                curvature = x[inner].T @ x[inner] / width
                parts.append(np.concatenate([[rounded.sum(), np.abs(error).sum()], slope @ x, curvature.ravel(), above.ravel()]))
            total = total + np.array(parts)
        if np.ndim(total):
            yield pa.record_batch({"part": np.arange(len(total)), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    sums = [np.zeros(0)] * len(weights)
    for part, found in rows.mapInArrow(per_partition, "part long, sums array<double>").toLocalIterator():
        sums[part] = np.array(found) + (sums[part] if len(sums[part]) else 0.0)
    return sums


def fit_least_absolute(df: DataFrame, x: str, y: str, k: int, tolerance: float = 1e-5) -> tuple[np.ndarray, float, int]:
    """The weights with the least mean absolute error, that error, and the
    number of rows. The error exceeds the least possible one by at most
    ``tolerance`` of it.

    The absolute error is rounded off near zero, where it has no slope, and then
    minimised. Steps to the lowest point of a parabola above it always lead down;
    steps by Newton's method finish quickly once they do. The mean rounded error is
    at most half the rounded width below the true one, so the width shrinks until
    that is less than the tolerance."""
    rows = materialize(finite_rows(df, x, y, k))
    g = R.gram(rows, "x", "y", k)
    n = g.n
    w = np.linalg.lstsq(g.xtx, g.xty, rcond=None)[0]
    width = max(float(_rounded_error_sums(rows, w[None], 1.0)[0][1]) / n, 1e-300)
    while True:
        sums = _rounded_error_sums(rows, w[None], width)[0]
        gained = np.inf
        while gained > 0.01 * tolerance * sums[1]:
            gradient, (curvature, above) = sums[2 : 2 + k], sums[2 + k :].reshape(2, k, k)
            safe = np.linalg.lstsq(above, gradient, rcond=None)[0]
            newton = np.linalg.lstsq(curvature + 1e-7 * above, gradient, rcond=None)[0]
            tried = w - np.array([safe * size for size in SAFE_SIZES] + [newton * size for size in NEWTON_SIZES])
            found = _rounded_error_sums(rows, tried, width)
            best = min(range(len(tried)), key=lambda i: found[i][0])
            gained = sums[0] - found[best][0]
            if gained > 0:
                w, sums = tried[best], found[best]
        error = float(sums[1]) / n
        if width <= tolerance * error or error <= 1e-12 * max(1.0, np.abs(w).max()):
            return w, error, n
        width = max(width / 10, 0.9 * tolerance * error)
