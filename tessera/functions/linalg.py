"""Vector arithmetic on array columns, as plain column expressions.

Weights are driver-side parameters (a model's coefficients), so a dot product
with them unrolls into ``x[0]*w0 + x[1]*w1 + ...``: a flat arithmetic
expression that whole-stage code generation compiles into the scan loop, with
no Python and no higher-order function in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(x: Column | str, weights: Sequence[float], intercept: float | None = None) -> Column:
    """``sum_i x[i] * weights[i] (+ intercept)`` over the first ``len(weights)``
    slots of array column ``x``; extra slots are ignored. NULL when ``x`` is
    NULL or has fewer slots than there are weights."""
    arr = _col(x)
    k = len(weights)
    total = F.lit(0.0)
    for i, w in enumerate(weights):
        total = total + arr.getItem(i) * F.lit(float(w))
    if intercept is not None:
        total = total + F.lit(float(intercept))
    return F.when(F.size(arr) >= k, total)


def sign(c: Column | str) -> Column:
    """-1, 0 or 1 as double (sign(0) = 0)."""
    return F.signum(_col(c))
