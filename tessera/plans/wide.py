"""Regression jobs over the wide table (55 features, no intercept).

The closed forms and the losses read the table once through one aggregate.
Mini-batch descent reads at most ``max_iter * batch_size`` rows in ``row_id``
order, with one small job per step for absolute loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression as R
from tessera.operators.estimator import LinearRegressionGD
from tessera.operators.minimizers import fit_least_absolute, fit_sparse
from tessera.sources.storage import fresh_folder
from tessera.sources.tables import read_table

STEP = 1e-3
MAX_ITER = 300
BATCH_SIZE = 30
WIDE_SLOTS = 55


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wide_points")


def feature_width(df: DataFrame, col: str = "features") -> int:
    """The feature count of a table whose rows all have the same width."""
    row = df.agg(F.min(F.size(col)).alias("lo"), F.max(F.size(col)).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("no rows")
    if row["lo"] != row["hi"]:
        raise ValueError(f"rows of {col!r} have {row['lo']} to {row['hi']} slots; expected one width")
    return int(row["lo"])


def _sets(spark: SparkSession, folder: str) -> list[R.WeightSet]:
    return R.weight_sets_from_table(read_table(spark, folder, "weight_sets"), "wide_points", with_intercept=False)


def wide_losses(spark: SparkSession, folder: str) -> DataFrame:
    """set_id, rows, mse, mae, l1, l2 for every given wide weight set."""
    return R.loss_table(_wide(spark, folder), "features", "label", _sets(spark, folder))


WIDE_LOSSES_SQL = """
WITH w AS (SELECT set_id, weights FROM weight_sets WHERE scope = 'wide_points'),
r AS (
  SELECT w.set_id, list_reduce(list_transform(list_zip(p.features, w.weights), lambda z: z[1] * z[2]), lambda a, b: a + b) - p.label AS r
  FROM wide_points p, w
),
pen AS (
  SELECT set_id, list_sum(list_transform(weights, lambda v: abs(v))) AS l1, list_sum(list_transform(weights, lambda v: v * v)) AS l2 FROM w
)
SELECT r.set_id, CAST(count(*) AS BIGINT) AS rows, avg(r * r) AS mse, avg(abs(r)) AS mae,
       any_value(pen.l1) AS l1, any_value(pen.l2) AS l2
FROM r JOIN pen ON r.set_id = pen.set_id GROUP BY r.set_id
"""


def wide_gradients(spark: SparkSession, folder: str) -> DataFrame:
    """set_id, slot 1..55, mse_gradient, mae_gradient per given wide set."""
    return R.gradient_table(_wide(spark, folder), "features", "label", _sets(spark, folder))


WIDE_GRADIENTS_SQL = """
WITH w AS (SELECT set_id, weights FROM weight_sets WHERE scope = 'wide_points'),
r AS (
  SELECT w.set_id, p.features,
    list_reduce(list_transform(list_zip(p.features, w.weights), lambda z: z[1] * z[2]), lambda a, b: a + b) - p.label AS r
  FROM wide_points p, w
),
e AS (SELECT set_id, r, unnest(features) AS x, generate_subscripts(features, 1) AS slot FROM r)
SELECT set_id, CAST(slot AS INTEGER) AS slot, avg(2 * r * x) AS mse_gradient, avg(sign(r) * x) AS mae_gradient
FROM e GROUP BY set_id, slot
"""


def _closed_form(spark: SparkSession, folder: str, alpha: float) -> DataFrame:
    wide = _wide(spark, folder)
    k = feature_width(wide)
    g = R.gram(wide, "features", "label", k, fit_intercept=False)
    w = R.solve_normal(g, alpha)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(w)], "slot int, weight double")


def wide_ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares weights without intercept: slot 1..55, weight."""
    return _closed_form(spark, folder, 0.0)


def wide_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge weights, alpha 1 not scaled by n, without intercept."""
    return _closed_form(spark, folder, 1.0)


RIDGE_STRENGTHS = (1.0, 10.0, 100.0, 1000.0, 10000.0)


def wide_ridge_selection(spark: SparkSession, folder: str) -> DataFrame:
    """alpha, mse, chosen: five-fold cross-validated error per ridge strength.

    The folds follow from a hash of ``row_id``. Of equal errors the strongest
    penalty is chosen. The weights of the refit on all rows are written as a
    table (alpha, slot, weight) to a fresh work folder."""
    wide = _wide(spark, folder)
    digits = F.substring(F.md5(F.col("row_id").cast("string")), 1, 8)
    folded = wide.withColumn("fold", F.conv(digits, 16, 10).cast("long") % 5)
    errors, total = R.ridge_errors(folded, "features", "label", feature_width(wide), "fold", RIDGE_STRENGTHS)
    best = min(errors, key=lambda alpha: (errors[alpha], -alpha))
    weights = [(best, slot, float(w)) for slot, w in enumerate(R.solve_normal(total, best), 1)]
    refit = spark.createDataFrame(weights, "alpha double, slot int, weight double")
    refit.write.parquet(fresh_folder(spark, "wide_ridge_weights"))
    return spark.createDataFrame([(a, e, a == best) for a, e in errors.items()], "alpha double, mse double, chosen boolean")


ALL_FITS = [R.FitConfig(loss, penalty) for loss in R.LOSSES for penalty in R.PENALTIES]


def _history(spark: SparkSession, folder: str, configs, starts=None) -> DataFrame:
    wide = _wide(spark, folder)
    k = feature_width(wide)
    return R.minibatch_history(
        wide, "row_id", "features", "label", k, configs, starts, step=STEP, max_iter=MAX_ITER, batch_size=BATCH_SIZE
    )


def _config_columns(configs) -> tuple:
    losses = F.array(*[F.lit(c.loss) for c in configs])
    penalties = F.array(*[F.lit(c.penalty) for c in configs])
    return losses, penalties


def wide_minibatch_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after 300 mini-batch steps for every (loss, penalty) pair:
    loss, penalty, slot 1..55, weight."""
    hist = _history(spark, folder, ALL_FITS)
    losses, penalties = _config_columns(ALL_FITS)
    last = hist.filter(F.col("iteration") == MAX_ITER)
    return last.select(
        F.get(losses, F.col("fit")).alias("loss"),
        F.get(penalties, F.col("fit")).alias("penalty"),
        F.posexplode("weights").alias("pos", "weight"),
    ).select("loss", "penalty", (F.col("pos") + 1).cast("int").alias("slot"), "weight")


def wide_minibatch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-iteration batch loss and penalty, before each update, of the six
    mini-batch fits."""
    hist = _history(spark, folder, ALL_FITS)
    losses, penalties = _config_columns(ALL_FITS)
    return hist.select(
        F.get(losses, F.col("fit")).alias("loss"),
        F.get(penalties, F.col("fit")).alias("penalty"),
        "iteration",
        "batch",
        "loss_value",
        "penalty_value",
        (F.col("loss_value") + F.col("penalty_value")).alias("objective"),
    )


def wide_minibatch_given_start(spark: SparkSession, folder: str) -> DataFrame:
    """Squared loss with L2 penalty from each given wide weight set:
    set_id, slot 1..55, weight after 300 steps."""
    sets = _sets(spark, folder)
    configs = [R.FitConfig("mse", "l2", ws.set_id) for ws in sets]
    starts = {ws.set_id: list(ws.weights) for ws in sets}
    hist = _history(spark, folder, configs, starts)
    ids = F.array(*[F.lit(ws.set_id).cast("long") for ws in sets])
    last = hist.filter(F.col("iteration") == MAX_ITER)
    return last.select(F.get(ids, F.col("fit")).alias("set_id"), F.posexplode("weights").alias("pos", "weight")).select(
        "set_id", (F.col("pos") + 1).cast("int").alias("slot"), "weight"
    )


def wide_regression_fit_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute loss with L1 penalty by mini-batch descent (no intercept),
    then a prediction for every row: row_id, prediction."""
    wide = _wide(spark, folder)
    k = feature_width(wide)
    est = LinearRegressionGD(
        inputCol="features", labelCol="label", vectorSize=k, solver="minibatch", loss="mae", penalty="l1",
        fitIntercept=False, stepSize=STEP, maxIter=MAX_ITER, batchSize=BATCH_SIZE, orderCol="row_id",
    )
    model = est.fit(wide)
    return model.transform(wide).select("row_id", "prediction")


def wide_sparse_fit(spark: SparkSession, folder: str) -> DataFrame:
    """slot and weight: the weights that minimise squared loss plus L1 penalty,
    exactly 0 for the features that don't matter."""
    weights = fit_sparse(_wide(spark, folder), "features", "label", WIDE_SLOTS)
    return spark.createDataFrame([(slot, float(w)) for slot, w in enumerate(weights, 1)], "slot int, weight double")


def wide_least_absolute_fit(spark: SparkSession, folder: str) -> DataFrame:
    """rows, weights and mae of the fit with the least mean absolute error,
    which a few wild labels don't bend."""
    weights, mae, rows = fit_least_absolute(_wide(spark, folder), "features", "label", WIDE_SLOTS)
    return spark.createDataFrame([(rows, weights.tolist(), mae)], "rows long, weights array<double>, mae double")
