"""Linear regression as DataFrame aggregates.

Notation: features ``x`` (an array column of ``k`` doubles), label ``y``,
weights ``w``, optional intercept ``b``, residual ``r = w.x + b - y``.

Scale design:

- Losses and gradients for given weights are one aggregate pass over the
  data: every weight set's residual is an unrolled expression and every
  statistic an ``avg``, so a single partial-plus-final aggregate answers all
  sets at once. Sets are taken in chunks so the aggregate stays compilable.
- Squared-loss fits depend on the data only through ``X'X``, ``X'y``, ``y'y``
  and ``n``. One aggregate computes them (as expressions for narrow data, as
  per-partition NumPy products for wide data); descent iterates and the closed
  forms solve on the ``k x k`` result, whose size depends on the feature count
  only.
- Mini-batch descent is sequential: step ``t`` needs the weights of step
  ``t - 1``. A fit reads at most ``max_iter * batch_size`` rows, which are
  selected and numbered with a bounded shuffle. Squared loss needs one pass for
  the Gram statistics of all batches; absolute loss takes one aggregate job per
  step, shared by all such fits.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.linalg import dot, sign
from tessera.operators.numbering import first_rows, row_positions
from tessera.sources.storage import fresh_folder, materialize

# The per-task NumPy code of this module is shipped to executors by value, so
# executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOSSES = ("mse", "mae")
PENALTIES = ("none", "l1", "l2")

# Weight sets evaluated per aggregate pass.
SETS_PER_PASS = 16

def check_loss_penalty(loss: str, penalty: str) -> None:
    """Raise ValueError for an unknown loss or penalty name."""
    if loss not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}; expected one of {LOSSES}")
    if penalty not in PENALTIES:
        raise ValueError(f"unknown penalty {penalty!r}; expected one of {PENALTIES}")


# ---------------------------------------------------------------- packed rows


def valid_packed(df: DataFrame, col: str, width: int) -> DataFrame:
    """Rows whose packed vector is non-NULL with exactly ``width`` slots."""
    return df.filter(F.col(col).isNotNull() & (F.size(F.col(col)) == width))


def unpack_labeled_vector(
    df: DataFrame, col: str, width: int, add_intercept: bool = True, x: str = "x", label: str = "label"
) -> DataFrame:
    """Split packed ``[x1..xk, y]`` rows of exactly ``width`` slots into ``x``
    (with a trailing constant 1 when ``add_intercept``) and ``label``. Other
    rows are dropped."""
    v = F.col(col)
    feats = F.slice(v, 1, width - 1)
    if add_intercept:
        feats = F.concat(feats, F.array(F.lit(1.0)))
    return valid_packed(df, col, width).withColumn(x, feats).withColumn(label, v.getItem(width - 1))


def validate_packed(df: DataFrame, col: str, width: int, id_col: str) -> DataFrame:
    """Rows unusable for regression: ``id_col``, ``reason`` ('null', 'width' or
    'non_finite', first failing check wins) and ``width`` (NULL for 'null')."""
    v = F.col(col)
    bad_slot = F.exists(v, lambda e: F.isnan(e) | (F.abs(e) == F.lit(float("inf"))))
    reason = (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != width, F.lit("width"))
        .when(bad_slot, F.lit("non_finite"))
    )
    out = df.select(F.col(id_col), reason.alias("reason"), F.when(v.isNotNull(), F.size(v)).cast("int").alias("width"))
    return out.filter(F.col("reason").isNotNull())


# ------------------------------------------------------------- given weights


@dataclass(frozen=True)
class WeightSet:
    """A given weight vector; ``intercept`` is None for a model without one."""

    set_id: int
    weights: tuple[float, ...]
    intercept: float | None = None

    def all_slots(self) -> list[float]:
        return list(self.weights) + ([] if self.intercept is None else [self.intercept])


def weight_sets_from_table(df: DataFrame, scope: str, with_intercept: bool) -> list[WeightSet]:
    """Read weight sets of one scope from a ``(set_id, scope, weights)`` table.

    Weight sets are model parameters, a handful of vectors, so they are
    brought to the driver and turned into literals.
    """
    rows = df.filter(F.col("scope") == scope).select("set_id", "weights").orderBy("set_id").collect()
    out = []
    for r in rows:
        ws = [float(v) for v in r["weights"]]
        if with_intercept:
            out.append(WeightSet(int(r["set_id"]), tuple(ws[:-1]), ws[-1]))
        else:
            out.append(WeightSet(int(r["set_id"]), tuple(ws), None))
    return out


def _residual(x: str, y: str, ws: WeightSet) -> Column:
    return dot(x, ws.weights, ws.intercept) - F.col(y)


def weight_set_statistics(
    df: DataFrame, x: str, y: str, sets: Sequence[WeightSet], gradients: bool = True
) -> list[tuple[DataFrame, list[WeightSet]]]:
    """Loss and gradient statistics of every weight set, one aggregate pass per
    chunk of sets.

    Each pass returns one row with columns ``rows``; per set ``s`` (by list
    position) ``mse_s``, ``mae_s``; and when ``gradients`` per slot ``j``
    (intercept last) ``gmse_s_j`` = mean of ``2 r x_j`` and ``gmae_s_j`` = mean of
    ``sign(r) x_j``.
    """
    out = []
    for start in range(0, len(sets), SETS_PER_PASS):
        chunk = list(sets[start : start + SETS_PER_PASS])
        aggs = [F.count(F.lit(1)).alias("rows")]
        for s, ws in enumerate(chunk):
            r = _residual(x, y, ws)
            aggs.append(F.avg(r * r).alias(f"mse_{s}"))
            aggs.append(F.avg(F.abs(r)).alias(f"mae_{s}"))
            if gradients:
                k = len(ws.weights)
                terms = [F.col(x).getItem(j) for j in range(k)]
                if ws.intercept is not None:
                    terms.append(F.lit(1.0))
                for j, xj in enumerate(terms):
                    aggs.append(F.avg(F.lit(2.0) * r * xj).alias(f"gmse_{s}_{j}"))
                    aggs.append(F.avg(sign(r) * xj).alias(f"gmae_{s}_{j}"))
        out.append((df.agg(*aggs), chunk))
    return out


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def loss_table(df: DataFrame, x: str, y: str, sets: Sequence[WeightSet]) -> DataFrame:
    """``set_id, rows, mse, mae, l1, l2`` per weight set (l1 and l2 are the
    penalties ``sum |w|`` and ``sum w^2`` over every slot, intercept included)."""
    frames = []
    for agg, chunk in weight_set_statistics(df, x, y, sets, gradients=False):
        structs = []
        for s, ws in enumerate(chunk):
            slots = ws.all_slots()
            structs.append(
                F.struct(
                    F.lit(ws.set_id).cast("long").alias("set_id"),
                    F.col("rows").alias("rows"),
                    F.col(f"mse_{s}").alias("mse"),
                    F.col(f"mae_{s}").alias("mae"),
                    F.lit(float(sum(abs(w) for w in slots))).alias("l1"),
                    F.lit(float(sum(w * w for w in slots))).alias("l2"),
                )
            )
        frames.append(agg.select(F.inline(F.array(*structs))))
    return _union(frames)


def gradient_table(df: DataFrame, x: str, y: str, sets: Sequence[WeightSet]) -> DataFrame:
    """``set_id, slot (1-based, intercept last), mse_gradient, mae_gradient``.

    Every partition sums ``r x`` and ``sign(r) x`` with NumPy, so the shuffle
    holds one row per set, slot and partition. Rows with a NULL slot or label
    are left out.
    """
    sums = _residual_sums(_complete(df, x, y), [ws.all_slots() for ws in sets], sets[0].intercept is not None)
    ids = F.array(*[F.lit(ws.set_id).cast("long") for ws in sets])
    mean = lambda c: F.sum(c) / F.sum("rows")
    grouped = sums.select("fit", "rows", F.posexplode(F.arrays_zip("signed", "scaled")).alias("pos", "g")).groupBy("fit", "pos")
    means = grouped.agg((2 * mean("g.scaled")).alias("mse_gradient"), mean("g.signed").alias("mae_gradient"))
    return means.select(F.get(ids, "fit").alias("set_id"), (F.col("pos") + 1).cast("int").alias("slot"), "mse_gradient", "mae_gradient")


def _complete(df: DataFrame, x: str, y: str, *more: str) -> DataFrame:
    """The rows without a NULL slot or label, as ``__x``, ``__y`` and ``more``."""
    rows = df.select(F.col(x).cast("array<double>").alias("__x"), F.col(y).cast("double").alias("__y"), *more)
    return rows.filter(F.col("__y").isNotNull() & F.col("__x").isNotNull() & ~F.exists("__x", F.isnull))


def _design(batch: pa.RecordBatch, k: int, fit_intercept: bool) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` features, with a last 1 for an intercept, and labels."""
    features = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, :k]
    if fit_intercept:
        features = np.hstack([features, np.ones((len(features), 1))])
    return features, batch.column(1).to_numpy(zero_copy_only=False)


def _residual_sums(complete: DataFrame, weights: Sequence[Sequence[float]], fit_intercept: bool) -> DataFrame:
    """Per partition of complete rows and weight vector (``fit``): ``rows``, and the sums of
    ``|r|`` (``absolute``), ``sign(r) x`` (``signed``) and ``r x`` (``scaled``)."""
    w = np.array(weights, dtype=float)
    k = w.shape[1] - fit_intercept

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, absolute, signed, scaled = 0, np.zeros(len(w)), np.zeros(w.shape), np.zeros(w.shape)
        for batch in filter(len, batches):
            features, labels = _design(batch, k, fit_intercept)
            r = w @ features.T - labels
            rows, absolute = rows + len(labels), absolute + np.abs(r).sum(axis=1)
            signed, scaled = signed + np.sign(r) @ features, scaled + r @ features
        if rows:
            yield pa.record_batch(
                {"fit": pa.array(range(len(w)), pa.int32()), "rows": [rows] * len(w), "absolute": absolute, "signed": signed.tolist(), "scaled": scaled.tolist()}
            )

    return complete.mapInArrow(per_partition, "fit int, rows long, absolute double, signed array<double>, scaled array<double>")


def objective_table(df: DataFrame, x: str, y: str, sets: Sequence[WeightSet], penalty: str) -> DataFrame:
    """``set_id, loss, objective, gradient`` for each set and loss in
    ('mse', 'mae'): loss plus penalty ('l1': sum |w|, gradient sign(w); 'l2':
    sum w^2, gradient 2w; every slot, intercept included)."""
    check_loss_penalty("mse", penalty)
    frames = []
    for agg, chunk in weight_set_statistics(df, x, y, sets):
        structs = []
        for s, ws in enumerate(chunk):
            slots = ws.all_slots()
            pen_value, pen_grad = penalty_terms(slots, penalty)
            for loss in LOSSES:
                grads = [F.col(f"g{loss}_{s}_{j}") + F.lit(pen_grad[j]) for j in range(len(slots))]
                structs.append(
                    F.struct(
                        F.lit(ws.set_id).cast("long").alias("set_id"),
                        F.lit(loss).alias("loss"),
                        (F.col(f"{loss}_{s}") + F.lit(pen_value)).alias("objective"),
                        F.array(*grads).alias("gradient"),
                    )
                )
        frames.append(agg.select(F.inline(F.array(*structs))))
    return _union(frames)


def penalty_terms(w: Sequence[float], penalty: str) -> tuple[float, list[float]]:
    """Penalty value and gradient for weights ``w`` (no 1/2 factor for l2)."""
    w = [float(v) for v in w]
    if penalty == "none":
        return 0.0, [0.0] * len(w)
    if penalty == "l1":
        return float(sum(abs(v) for v in w)), [float(np.sign(v)) for v in w]
    if penalty == "l2":
        return float(sum(v * v for v in w)), [2.0 * v for v in w]
    raise ValueError(f"unknown penalty {penalty!r}; expected one of {PENALTIES}")


def predictions(df: DataFrame, x: str, sets: Sequence[WeightSet], keep: Sequence[str]) -> DataFrame:
    """One row per (weight set, input row): ``set_id``, the ``keep`` columns and
    ``prediction``. The sets are literals, so this is a projection and an
    explode, not a join."""
    structs = [
        F.struct(F.lit(ws.set_id).cast("long").alias("set_id"), dot(x, ws.weights, ws.intercept).alias("prediction"))
        for ws in sets
    ]
    return df.select(*keep, F.explode(F.array(*structs)).alias("__p")).select(
        F.col("__p.set_id").alias("set_id"), *keep, F.col("__p.prediction").alias("prediction")
    )


# ------------------------------------------------------------- Gram matrices


@dataclass
class Gram:
    """``X'X``, ``X'y``, ``y'y`` and the row count of a design matrix."""

    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    n: int


def _grams(df: DataFrame, x: str, y: str, k: int, fit_intercept: bool, by: str) -> dict[int, Gram]:
    """The Gram statistics per value of ``by``. Every partition sums its own
    with NumPy; what comes back is one small matrix per value and partition."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            features, labels = _design(batch, k, fit_intercept)
            rows = np.hstack([features, labels[:, None], np.ones((len(labels), 1))])
            keys = batch.column(2).to_numpy()
            for key in np.unique(keys):
                own = rows[keys == key]
                sums[key] = sums.get(key, 0) + own.T @ own
        for key, total in sums.items():
            yield pa.record_batch({"key": [key], "sums": [total.ravel().tolist()]})

    totals: dict[int, np.ndarray] = {}
    # an iterator computes one partition after another, so it only reads what all tasks have stored
    parts = materialize(_complete(df, x, y, by).mapInArrow(per_partition, "key long, sums array<double>"))
    for row in parts.coalesce(1).toLocalIterator():
        totals[row["key"]] = totals.get(row["key"], 0) + np.array(row["sums"])
    p = k + fit_intercept
    squares = {key: total.reshape(p + 2, p + 2) for key, total in totals.items()}
    return {key: Gram(s[:p, :p], s[:p, p], float(s[p, p]), round(s[-1, -1])) for key, s in squares.items()}


def gram(df: DataFrame, x: str, y: str, k: int, fit_intercept: bool = False) -> Gram:
    """``X'X``, ``X'y``, ``y'y`` and ``n`` over rows with ``k``-slot ``x``. Rows
    with a NULL slot or label are left out.

    With ``fit_intercept`` a constant 1 is appended as the last feature.
    """
    p = k + fit_intercept
    grams = _grams(df.withColumn("__one", F.lit(0).cast("long")), x, y, k, fit_intercept, "__one")
    return grams.get(0, Gram(np.zeros((p, p)), np.zeros(p), 0.0, 0))


def solve_normal(g: Gram, alpha: float = 0.0) -> np.ndarray:
    """Solve ``(X'X + alpha I) w = X'y``; raise ValueError when singular."""
    a = g.xtx + alpha * np.eye(g.xtx.shape[0])
    if g.n == 0:
        raise ValueError("no rows to fit")
    rank = np.linalg.matrix_rank(a)
    if rank < a.shape[0]:
        raise ValueError(
            f"X'X{' + alpha*I' if alpha else ''} is singular (rank {rank} of {a.shape[0]}); "
            "the least-squares weights are not unique"
        )
    return np.linalg.solve(a, g.xty)


def ridge_errors(df: DataFrame, x: str, y: str, k: int, fold: str, alphas: Sequence[float]) -> tuple[dict[float, float], Gram]:
    """Cross-validated mean squared error per ridge strength, and the Gram
    statistics of all rows for the final fit.

    ``fold`` is an integer column. Each fold's rows are predicted by the fit on
    all other folds. One pass over the data serves all folds and strengths.
    """
    grams = _grams(df, x, y, k, False, fold)
    add = lambda parts: Gram(sum(g.xtx for g in parts), sum(g.xty for g in parts), sum(g.yty for g in parts), sum(g.n for g in parts))
    if len(grams) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    errors = dict.fromkeys(alphas, 0.0)
    for held_out, own in grams.items():
        rest = add([g for key, g in grams.items() if key != held_out])
        for alpha in alphas:
            w = solve_normal(rest, alpha)
            errors[alpha] += float(w @ own.xtx @ w - 2 * w @ own.xty + own.yty)
    total = add(list(grams.values()))
    return {alpha: error / total.n for alpha, error in errors.items()}, total


@dataclass(frozen=True)
class CentredFit:
    """Least squares as ``level + weights.(x - centres)``."""

    centres: tuple[float, ...]
    weights: tuple[float, ...]
    level: float


def fit_centred(df: DataFrame, x: str, y: str, k: int) -> CentredFit:
    """Least squares with an intercept for features of any unit and origin.

    The features are centred and scaled before the Gram matrix is built, so
    coordinates that vary by a thousandth of their size lose no digits. Raises
    ValueError if the fit has no unique solution.
    """
    rows = _complete(df, x, y)
    slots = [F.get("__x", F.lit(j)) for j in range(k)]
    found = rows.agg(F.avg("__y"), *map(F.avg, slots), *map(F.stddev_pop, slots)).first()
    level, centres, spreads = found[0], found[1 : k + 1], found[k + 1 :]
    if level is None:
        raise ValueError("no rows to fit")
    constant = [j + 1 for j in range(k) if spreads[j] <= 1e-12 * abs(centres[j])]
    if constant:
        raise ValueError(f"features {constant} are constant; the least-squares weights are not unique")
    scaled = F.array(*[(slot - c) / s for slot, c, s in zip(slots, centres, spreads, strict=True)])
    w = solve_normal(gram(rows.select(scaled.alias("x"), (F.col("__y") - level).alias("y")), "x", "y", k))
    return CentredFit(tuple(centres), tuple(float(v / s) for v, s in zip(w, spreads, strict=True)), level)


@dataclass
class DescentResult:
    weights: np.ndarray
    iterations: int
    converged: bool


def full_batch_descent(
    g: Gram, step: float, max_iter: int, tol: float, start: Sequence[float] | None = None
) -> DescentResult:
    """Full-batch gradient descent on squared loss from the Gram statistics.

    Per iteration the summed gradient is ``g = 2 (X'X w - X'y)``; when its
    Euclidean norm is below ``tol`` the loop stops without updating, else
    ``w -= step * g / n``. This gives the same iterates as summing
    ``2 r x`` over the rows at every step, with one pass over the data.
    """
    if g.n == 0:
        raise ValueError("no rows to fit")
    w = np.zeros(g.xtx.shape[0]) if start is None else np.array(start, dtype=float)
    iterations = 0
    converged = False
    for _ in range(max_iter):
        grad = 2.0 * (g.xtx @ w - g.xty)
        if float(np.linalg.norm(grad)) < tol:
            converged = True
            break
        w = w - step * grad / g.n
        iterations += 1
        if not np.all(np.isfinite(w)):
            raise ValueError(f"gradient descent diverged at iteration {iterations}; lower the step size")
    return DescentResult(w, iterations, converged)


# --------------------------------------------------------------- mini-batches


def cyclic_batches(df: DataFrame, order_col: str, batch_size: int = 30) -> DataFrame:
    """Number rows by ``order_col`` and cut them into contiguous batches.

    Adds ``position`` (0-based), ``batch = position // batch_size`` and
    ``first_step = batch + 1``: step ``t`` (from 1) uses batch
    ``(t - 1) mod B``, so batch ``b`` is first used at step ``b + 1``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    pos = row_positions(df, order_col)
    batch = F.floor(F.col("position") / F.lit(batch_size)).cast("long")
    return pos.withColumn("batch", batch).withColumn("first_step", batch + F.lit(1))


@dataclass(frozen=True)
class FitConfig:
    """One mini-batch fit: loss, penalty and a start vector id (None = zeros)."""

    loss: str
    penalty: str
    start_id: int | None = None


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("fit", T.IntegerType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("batch", T.LongType()),
        T.StructField("loss_value", T.DoubleType()),
        T.StructField("penalty_value", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)


def minibatch_history(
    df: DataFrame,
    order_col: str,
    x: str,
    y: str,
    k: int,
    configs: Sequence[FitConfig],
    starts: Mapping[int, Sequence[float]] | None = None,
    step: float = 1e-3,
    max_iter: int = 300,
    batch_size: int = 30,
    fit_intercept: bool = False,
    penalty_weight: float = 1.0,
    zero_below: float = 0.0,
) -> DataFrame:
    """Mini-batch descent for several fits over the same ordered rows.

    Rows are ordered by the unique ``order_col`` and cut into batches of
    ``batch_size``; step ``t`` uses batch ``(t - 1) mod B``, one batch per
    step, no early stop: ``w -= step * (loss gradient + penalty_weight *
    penalty gradient)``. After a step, weights smaller than ``zero_below`` in
    size become 0, so that rounding can't decide their sign. Rows with a missing
    slot or label keep their place in a batch but don't count; a batch of such rows
    only has no loss (NULL), and only the penalty moves the weights.

    Returns one row per fit and iteration: ``fit`` (index into ``configs``),
    ``iteration``, ``batch``, ``loss_value`` and ``penalty_value`` with the weights
    before the update, and ``weights`` after it (intercept last when
    ``fit_intercept``).
    """
    for c in configs:
        check_loss_penalty(c.loss, c.penalty)
    starts = dict(starts or {})
    p = k + (1 if fit_intercept else 0)
    w0s = []
    for c in configs:
        if c.start_id is None:
            w0s.append(np.zeros(p))
        else:
            w0 = np.asarray(starts[c.start_id], dtype=float)
            if w0.shape != (p,):
                raise ValueError(f"start vector {c.start_id} has {w0.shape[0]} slots, expected {p}")
            w0s.append(w0)
    n_total = df.count()
    if n_total == 0:
        raise ValueError("no rows to fit")
    used = min(n_total, max_iter * batch_size)
    rows = first_rows(df.select(order_col, F.col(x).alias("__x"), F.col(y).cast("double").alias("__y")), order_col, used, n_total)
    rows = _complete(rows.withColumn("__b", F.floor(F.col("position") / F.lit(batch_size)).cast("long")), "__x", "__y", "__b")
    # one folder per batch, so that a step reads its own rows only
    folder = fresh_folder(df.sparkSession, "descent_batches")
    rows.write.partitionBy("__b").parquet(folder)
    rows = df.sparkSession.read.schema("__x array<double>, __y double, __b long").parquet(folder)
    n_batches = math.ceil(n_total / batch_size)
    squared = [i for i, c in enumerate(configs) if c.loss == "mse"]
    absolute = [i for i, c in enumerate(configs) if c.loss == "mae"]
    grams = _grams(rows, "__x", "__y", k, fit_intercept, "__b") if squared else {}
    w = np.array(w0s)
    out = []
    for t in range(1, max_iter + 1):
        b = (t - 1) % n_batches
        steps: dict[int, tuple[float | None, np.ndarray | float]] = dict.fromkeys(range(len(configs)), (None, 0.0))
        for i in squared if b in grams else ():
            g = grams[b]
            product = g.xtx @ w[i]
            steps[i] = max(0.0, float(w[i] @ product - 2 * w[i] @ g.xty + g.yty)) / g.n, 2 * (product - g.xty) / g.n
        if absolute:
            sums = _residual_sums(rows.filter(F.col("__b") == b), w[absolute], fit_intercept).collect()
            for number, i in enumerate(absolute):
                own = [r for r in sums if r["fit"] == number]
                if n := sum(r["rows"] for r in own):
                    steps[i] = sum(r["absolute"] for r in own) / n, np.sum([r["signed"] for r in own], axis=0) / n
        for i, c in enumerate(configs):
            loss_value, gradient = steps[i]
            pen_value, pen_grad = penalty_terms(w[i], c.penalty)
            w[i] = w[i] - step * (gradient + penalty_weight * np.asarray(pen_grad))
            w[i][np.abs(w[i]) < zero_below] = 0.0
            out.append((i, t, b, None if loss_value is None else float(loss_value), float(penalty_weight * pen_value), w[i].tolist()))
    return df.sparkSession.createDataFrame(out, HISTORY_SCHEMA)


# ------------------------------------------------------ single-set shortcuts


def _one(w: Sequence[float], intercept: float | None) -> list[WeightSet]:
    return [WeightSet(0, tuple(float(v) for v in w), None if intercept is None else float(intercept))]


def mse_loss(df: DataFrame, x: str, y: str, w: Sequence[float], intercept: float | None = None) -> float:
    """Mean of ``r^2`` for one weight vector."""
    return float(loss_table(df, x, y, _one(w, intercept)).first()["mse"])


def mae_loss(df: DataFrame, x: str, y: str, w: Sequence[float], intercept: float | None = None) -> float:
    """Mean of ``|r|`` for one weight vector."""
    return float(loss_table(df, x, y, _one(w, intercept)).first()["mae"])


def _gradient(df, x, y, w, intercept, col) -> list[float]:
    rows = gradient_table(df, x, y, _one(w, intercept)).collect()
    return [float(r[col]) for r in sorted(rows, key=lambda r: r["slot"])]


def mse_gradient(df: DataFrame, x: str, y: str, w: Sequence[float], intercept: float | None = None) -> list[float]:
    """``(2/n) sum r x`` per slot (intercept last when given)."""
    return _gradient(df, x, y, w, intercept, "mse_gradient")


def mae_gradient(df: DataFrame, x: str, y: str, w: Sequence[float], intercept: float | None = None) -> list[float]:
    """``(1/n) sum sign(r) x`` per slot, ``sign(0) = 0``."""
    return _gradient(df, x, y, w, intercept, "mae_gradient")


def _objective(df, x, y, w, intercept, loss, penalty) -> tuple[float, list[float]]:
    check_loss_penalty(loss, penalty)
    row = objective_table(df, x, y, _one(w, intercept), penalty).filter(F.col("loss") == loss).first()
    return float(row["objective"]), [float(v) for v in row["gradient"]]


def l1_objective(df: DataFrame, x: str, y: str, w: Sequence[float], loss: str = "mse", intercept: float | None = None) -> tuple[float, list[float]]:
    """Loss plus ``sum |w|``, and its subgradient (loss gradient plus sign(w))."""
    return _objective(df, x, y, w, intercept, loss, "l1")


def l2_objective(df: DataFrame, x: str, y: str, w: Sequence[float], loss: str = "mse", intercept: float | None = None) -> tuple[float, list[float]]:
    """Loss plus ``sum w^2``, and its gradient (loss gradient plus 2w)."""
    return _objective(df, x, y, w, intercept, loss, "l2")


def fit_ols(df: DataFrame, x: str, y: str, k: int, fit_intercept: bool = False) -> np.ndarray:
    """``w = (X'X)^-1 X'y`` from one aggregate; fails on a singular system."""
    return solve_normal(gram(df, x, y, k, fit_intercept))


def fit_ridge(df: DataFrame, x: str, y: str, k: int, alpha: float = 1.0, fit_intercept: bool = False) -> np.ndarray:
    """``w = (X'X + alpha I)^-1 X'y``; alpha is not scaled by the row count."""
    return solve_normal(gram(df, x, y, k, fit_intercept), alpha)


def fit_full_batch_gd(
    df: DataFrame, x: str, y: str, k: int, max_iter: int = 200, step: float = 0.01, tol: float = 1e-4,
    fit_intercept: bool = True, start: Sequence[float] | None = None,
) -> DescentResult:
    """Full-batch gradient descent on squared loss (see ``full_batch_descent``)."""
    return full_batch_descent(gram(df, x, y, k, fit_intercept), step, max_iter, tol, start)


def fit_minibatch_gd(
    df: DataFrame, order_by: str, x: str, y: str, k: int, loss: str = "mse", penalty: str = "none",
    step: float = 1e-3, max_iter: int = 300, batch_size: int = 30, fit_intercept: bool = False,
    start: Sequence[float] | None = None, penalty_weight: float = 1.0,
) -> np.ndarray:
    """Weights after ``max_iter`` mini-batch steps (see ``minibatch_history``)."""
    hist = training_history(df, order_by, x, y, k, loss, penalty, step, max_iter, batch_size, fit_intercept, start, penalty_weight)
    return np.array(hist.filter(F.col("iteration") == max_iter).first()["weights"])


def training_history(
    df: DataFrame, order_by: str, x: str, y: str, k: int, loss: str = "mse", penalty: str = "none",
    step: float = 1e-3, max_iter: int = 300, batch_size: int = 30, fit_intercept: bool = False,
    start: Sequence[float] | None = None, penalty_weight: float = 1.0,
) -> DataFrame:
    """Per iteration: batch, loss_value, penalty_value and objective taken
    before that step's update, and the weights after it."""
    cfg = [FitConfig(loss, penalty, 0 if start is not None else None)]
    hist = minibatch_history(
        df, order_by, x, y, k, cfg, {0: list(start)} if start is not None else None, step, max_iter, batch_size,
        fit_intercept, penalty_weight,
    )
    return hist.drop("fit").withColumn("objective", F.col("loss_value") + F.col("penalty_value"))
