"""Regression jobs over packed vectors ``[x1, x2, x3, y]``.

A point is valid when its vector is non-NULL with exactly four slots; every
fit and every loss reads valid points only. Scoring reads the first three
slots, so rows of other widths are scored when they have at least three.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import is_finite
from tessera.operators import regression as R
from tessera.operators.estimator import LinearRegressionGD, LinearRegressionGDModel
from tessera.sources.storage import fresh_folder
from tessera.sources.tables import read_table

WIDTH = 4
FEATURES = WIDTH - 1


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "points")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points as (point_id, x = first three slots, y = last slot)."""
    pts = R.valid_packed(_points(spark, folder), "features", WIDTH)
    return pts.select("point_id", F.slice("features", 1, FEATURES).alias("x"), F.col("features").getItem(FEATURES).alias("y"))


def _sets(spark: SparkSession, folder: str) -> list[R.WeightSet]:
    return R.weight_sets_from_table(read_table(spark, folder, "weight_sets"), "points", with_intercept=True)


def points_unpack(spark: SparkSession, folder: str) -> DataFrame:
    """point_id, x = [x1, x2, x3, 1.0], label = y, for valid points."""
    return R.unpack_labeled_vector(_points(spark, folder), "features", WIDTH).select("point_id", "x", "label")


UNPACK_SQL = """
SELECT point_id, [features[1], features[2], features[3], 1.0::DOUBLE] AS x, features[4] AS label
FROM points WHERE features IS NOT NULL AND len(features) = 4
"""


def points_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Points unusable for regression, with the reason; written to a
    quarantine table first and returned as read back."""
    bad = R.validate_packed(_points(spark, folder), "features", WIDTH, "point_id")
    out = fresh_folder(spark, "points_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


VALIDATE_SQL = """
SELECT point_id,
  CASE WHEN features IS NULL THEN 'null'
       WHEN len(features) <> 4 THEN 'width'
       ELSE 'non_finite' END AS reason,
  CAST(len(features) AS INTEGER) AS width
FROM points
WHERE features IS NULL OR len(features) <> 4
   OR list_bool_or(list_transform(features, lambda v: isnan(v) OR isinf(v)))
"""


def points_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points in point_id order cut into batches of 30."""
    pts = R.valid_packed(_points(spark, folder), "features", WIDTH).select("point_id")
    return R.cyclic_batches(pts, "point_id", 30).select("point_id", "position", "batch", "first_step")


BATCHES_SQL = """
WITH v AS (
  SELECT point_id, row_number() OVER (ORDER BY point_id) - 1 AS position
  FROM points WHERE features IS NOT NULL AND len(features) = 4
)
SELECT point_id, CAST(position AS BIGINT) AS position, CAST(position // 30 AS BIGINT) AS batch,
       CAST(position // 30 + 1 AS BIGINT) AS first_step
FROM v
"""


def points_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction of every given weight set for every valid point."""
    return R.predictions(_valid(spark, folder), "x", _sets(spark, folder), ["point_id"])


_SETS_CTE = """
WITH v AS (
  SELECT point_id, features[1] AS x1, features[2] AS x2, features[3] AS x3, features[4] AS y
  FROM points WHERE features IS NOT NULL AND len(features) = 4
),
w AS (
  SELECT set_id, weights[1] AS w1, weights[2] AS w2, weights[3] AS w3, weights[4] AS b
  FROM weight_sets WHERE scope = 'points'
),
r AS (
  SELECT w.set_id, v.point_id, v.x1, v.x2, v.x3, v.y,
         0.0 + v.x1 * w.w1 + v.x2 * w.w2 + v.x3 * w.w3 + w.b AS p,
         0.0 + v.x1 * w.w1 + v.x2 * w.w2 + v.x3 * w.w3 + w.b - v.y AS r,
         w.w1, w.w2, w.w3, w.b
  FROM v, w
)
"""

PREDICT_SQL = _SETS_CTE + "SELECT set_id, point_id, p AS prediction FROM r"


def points_mse(spark: SparkSession, folder: str) -> DataFrame:
    """set_id, rows, mse per given weight set."""
    return R.loss_table(_valid(spark, folder), "x", "y", _sets(spark, folder)).select("set_id", "rows", "mse")


MSE_SQL = _SETS_CTE + "SELECT set_id, CAST(count(*) AS BIGINT) AS rows, avg(r * r) AS mse FROM r GROUP BY set_id"


def points_mae(spark: SparkSession, folder: str) -> DataFrame:
    """set_id, rows, mae per given weight set."""
    return R.loss_table(_valid(spark, folder), "x", "y", _sets(spark, folder)).select("set_id", "rows", "mae")


MAE_SQL = _SETS_CTE + "SELECT set_id, CAST(count(*) AS BIGINT) AS rows, avg(abs(r)) AS mae FROM r GROUP BY set_id"


def points_mse_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """set_id, slot 1..4 (4 = intercept), gradient of the mean squared error."""
    g = R.gradient_table(_valid(spark, folder), "x", "y", _sets(spark, folder))
    return g.select("set_id", "slot", F.col("mse_gradient").alias("gradient"))


_GRADIENT_SQL = _SETS_CTE + """
, s AS (
  SELECT set_id, 1 AS slot, avg({f} * x1) AS gradient FROM r GROUP BY set_id
  UNION ALL SELECT set_id, 2, avg({f} * x2) FROM r GROUP BY set_id
  UNION ALL SELECT set_id, 3, avg({f} * x3) FROM r GROUP BY set_id
  UNION ALL SELECT set_id, 4, avg({f}) FROM r GROUP BY set_id
)
SELECT set_id, CAST(slot AS INTEGER) AS slot, gradient FROM s
"""

MSE_GRADIENT_SQL = _GRADIENT_SQL.format(f="2 * r")


def points_mae_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """set_id, slot 1..4, subgradient of the mean absolute error (sign(0) = 0)."""
    g = R.gradient_table(_valid(spark, folder), "x", "y", _sets(spark, folder))
    return g.select("set_id", "slot", F.col("mae_gradient").alias("gradient"))


MAE_GRADIENT_SQL = _GRADIENT_SQL.format(f="sign(r)")


def points_l1_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Loss plus sum |w| and its subgradient, per weight set and loss."""
    return R.objective_table(_valid(spark, folder), "x", "y", _sets(spark, folder), "l1")


def points_l2_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Loss plus sum w^2 and its gradient, per weight set and loss."""
    return R.objective_table(_valid(spark, folder), "x", "y", _sets(spark, folder), "l2")


_OBJECTIVE_SQL = _SETS_CTE + """
, a AS (
  SELECT set_id, avg(r * r) AS mse, avg(abs(r)) AS mae,
    avg(2 * r * x1) AS g1, avg(2 * r * x2) AS g2, avg(2 * r * x3) AS g3, avg(2 * r) AS g4,
    avg(sign(r) * x1) AS h1, avg(sign(r) * x2) AS h2, avg(sign(r) * x3) AS h3, avg(sign(r)) AS h4,
    any_value(w1) AS w1, any_value(w2) AS w2, any_value(w3) AS w3, any_value(b) AS w4
  FROM r GROUP BY set_id
)
SELECT set_id, 'mse' AS loss, mse + {pen} AS objective,
       [g1 + {d1}, g2 + {d2}, g3 + {d3}, g4 + {d4}] AS gradient FROM a
UNION ALL
SELECT set_id, 'mae', mae + {pen}, [h1 + {d1}, h2 + {d2}, h3 + {d3}, h4 + {d4}] FROM a
"""

L1_OBJECTIVE_SQL = _OBJECTIVE_SQL.format(
    pen="(abs(w1) + abs(w2) + abs(w3) + abs(w4))", d1="sign(w1)", d2="sign(w2)", d3="sign(w3)", d4="sign(w4)"
)
L2_OBJECTIVE_SQL = _OBJECTIVE_SQL.format(
    pen="(w1 * w1 + w2 * w2 + w3 * w3 + w4 * w4)", d1="2 * w1", d2="2 * w2", d3="2 * w3", d4="2 * w4"
)


def points_ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-form least squares with the intercept as a constant feature:
    slot 1..4, weight. Fails on a singular X'X."""
    g = R.gram(_valid(spark, folder), "x", "y", FEATURES, fit_intercept=True)
    w = R.solve_normal(g)
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(w)], "slot int, weight double")


def points_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-form ridge with strength 1 on the features and a free intercept:
    slot 1..4, weight."""
    g = R.gram(_valid(spark, folder), "x", "y", FEATURES, fit_intercept=True)
    penalised = g.xtx + np.diag([1.0] * FEATURES + [0.0])
    w = R.solve_normal(R.Gram(penalised, g.xty, g.yty, g.n))
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(w)], "slot int, weight double")


def points_minibatch_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Mini-batch descent with intercept for every loss and penalty:
    loss, penalty, slot 1..4 (4 = intercept), weight.

    Batches grow with the table, so that the 300 steps reach every row. Points
    with a missing or non-finite slot are left out."""
    steps = 300
    finite = F.forall("features", lambda v: F.coalesce(is_finite(v), F.lit(False)))
    points = R.valid_packed(_points(spark, folder), "features", WIDTH).filter(finite)
    points = points.select("point_id", F.slice("features", 1, FEATURES).alias("x"), F.get("features", F.lit(FEATURES)).alias("y"))
    size = max(30, math.ceil(points.count() / steps))
    fits = [R.FitConfig(loss, penalty) for loss in R.LOSSES for penalty in R.PENALTIES]
    history = R.minibatch_history(
        points, "point_id", "x", "y", FEATURES, fits, step=1e-3, max_iter=steps, batch_size=size, fit_intercept=True, zero_below=1e-12
    )
    names = F.array(*[F.struct(F.lit(c.loss).alias("loss"), F.lit(c.penalty).alias("penalty")) for c in fits])
    last = history.filter(F.col("iteration") == steps).select(F.get(names, "fit").alias("of"), F.posexplode("weights").alias("at", "weight"))
    return last.select("of.loss", "of.penalty", (F.col("at") + 1).cast("int").alias("slot"), "weight")


def _estimator(step: float) -> LinearRegressionGD:
    return LinearRegressionGD(inputCol="features", outputCol="prediction", maxIter=200, stepSize=step, tol=1e-4, vectorSize=WIDTH)


def points_gd_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Full-batch descent with the estimator's defaults (200 iterations,
    step 0.01, tolerance 1e-4, zero start): w1, w2, w3, intercept,
    iterations, converged."""
    model = _estimator(0.01).fit(_points(spark, folder))
    w = model.coefficients
    row = (w[0], w[1], w[2], model.interceptValue, model.getOrDefault("numIterations"), model.getOrDefault("converged"))
    return spark.createDataFrame([row], "w1 double, w2 double, w3 double, intercept double, iterations int, converged boolean")


def _gd_sql(step: float) -> str:
    return f"""
WITH RECURSIVE v AS (
  SELECT features[1] AS x1, features[2] AS x2, features[3] AS x3, features[4] AS y
  FROM points WHERE features IS NOT NULL AND len(features) = 4
),
g AS (
  SELECT count(*)::DOUBLE AS n,
    sum(x1*x1) AS a11, sum(x1*x2) AS a12, sum(x1*x3) AS a13, sum(x1) AS a14,
    sum(x2*x2) AS a22, sum(x2*x3) AS a23, sum(x2) AS a24,
    sum(x3*x3) AS a33, sum(x3) AS a34, count(*)::DOUBLE AS a44,
    sum(x1*y) AS c1, sum(x2*y) AS c2, sum(x3*y) AS c3, sum(y) AS c4
  FROM v
),
it(i, w1, w2, w3, w4, done) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, false
  UNION ALL
  SELECT i + 1,
    CASE WHEN q.nrm < 1e-4 THEN w1 ELSE w1 - {step} * q.g1 / q.n END,
    CASE WHEN q.nrm < 1e-4 THEN w2 ELSE w2 - {step} * q.g2 / q.n END,
    CASE WHEN q.nrm < 1e-4 THEN w3 ELSE w3 - {step} * q.g3 / q.n END,
    CASE WHEN q.nrm < 1e-4 THEN w4 ELSE w4 - {step} * q.g4 / q.n END,
    q.nrm < 1e-4
  FROM (
    SELECT it.*, g.n, sqrt(g1*g1 + g2*g2 + g3*g3 + g4*g4) AS nrm, g1, g2, g3, g4
    FROM it, g,
    LATERAL (SELECT
      2 * (g.a11*w1 + g.a12*w2 + g.a13*w3 + g.a14*w4 - g.c1) AS g1,
      2 * (g.a12*w1 + g.a22*w2 + g.a23*w3 + g.a24*w4 - g.c2) AS g2,
      2 * (g.a13*w1 + g.a23*w2 + g.a33*w3 + g.a34*w4 - g.c3) AS g3,
      2 * (g.a14*w1 + g.a24*w2 + g.a34*w3 + g.a44*w4 - g.c4) AS g4)
    WHERE NOT it.done AND it.i < 200
  ) q
)
"""


GD_FIT_SQL = _gd_sql(0.01) + """
SELECT w1, w2, w3, w4 AS intercept,
  CAST((SELECT CASE WHEN bool_or(done) THEN max(i) - 1 ELSE max(i) END FROM it) AS INTEGER) AS iterations,
  (SELECT bool_or(done) FROM it) AS converged
FROM it WHERE i = (SELECT max(i) FROM it)
"""


def points_regression_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The estimator as a pipeline stage: fit on the packed column, then add a
    prediction to every points row (NULL where fewer than three slots)."""
    points = _points(spark, folder)
    model = Pipeline(stages=[_estimator(0.01)]).fit(points)
    return model.transform(points).select("point_id", "prediction")


def _score_sql(step: float) -> str:
    return _gd_sql(step) + """
, fw AS (SELECT * FROM it WHERE i = (SELECT max(i) FROM it))
SELECT point_id,
  CASE WHEN features IS NOT NULL AND len(features) >= 3 THEN
    0.0 + features[1] * fw.w1 + features[2] * fw.w2 + features[3] * fw.w3 + fw.w4 END AS prediction
FROM points, fw
"""


REGRESSION_STAGE_SQL = _score_sql(0.01)


def points_train_save_score(spark: SparkSession, folder: str) -> DataFrame:
    """Whole regression job: fit (step 0.1), save the model, load it in a
    separate session, score every point with at least three slots and write
    the predictions as a table, returned as read back."""
    points = _points(spark, folder)
    model = _estimator(0.1).fit(points)
    base = fresh_folder(spark, "points_train_save_score")
    model.write().save(f"{base}/model")
    scorer = spark.newSession()
    loaded = LinearRegressionGDModel.read().session(scorer).load(f"{base}/model")
    fresh = scorer.read.parquet(f"{folder.rstrip('/')}/points.parquet")
    scored = loaded.transform(fresh.filter(F.col("features").isNotNull() & (F.size("features") >= FEATURES)))
    scored.select("point_id", "prediction").write.parquet(f"{base}/predictions")
    return spark.read.parquet(f"{base}/predictions")


TRAIN_SAVE_SCORE_SQL = _gd_sql(0.1) + """
, fw AS (SELECT * FROM it WHERE i = (SELECT max(i) FROM it))
SELECT point_id, 0.0 + features[1] * fw.w1 + features[2] * fw.w2 + features[3] * fw.w3 + fw.w4 AS prediction
FROM points, fw WHERE features IS NOT NULL AND len(features) >= 3
"""


def regression_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted model alone and inside a pipeline, load both in a
    separate session and score every point three ways: original, loaded,
    staged. The three columns are identical."""
    points = _points(spark, folder)
    est = _estimator(0.01)
    model = est.fit(points)
    base = fresh_folder(spark, "regression_model_roundtrip")
    model.write().save(f"{base}/model")
    PipelineModel(stages=[model]).write().save(f"{base}/pipeline")
    other = spark.newSession()
    loaded = LinearRegressionGDModel.read().session(other).load(f"{base}/model")
    staged = PipelineModel.read().session(other).load(f"{base}/pipeline")
    if loaded.uid != model.uid or loaded.coefficients != model.coefficients:
        raise RuntimeError("loaded model differs from the saved one")
    fresh = other.read.parquet(f"{folder.rstrip('/')}/points.parquet")
    # Chained on one scan: each stage adds its own column.
    out = model.transform(fresh).withColumnRenamed("prediction", "original")
    out = loaded.copy({loaded.outputCol: "loaded"}).transform(out)
    out = staged.transform(out).withColumnRenamed("prediction", "staged")
    return out.select("point_id", "original", "loaded", "staged")


def points_fit_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Error summary of the step-0.1 descent fit over valid points:
    rows, rmse, mae, max_abs."""
    points = _points(spark, folder)
    model = _estimator(0.1).fit(points)
    valid = R.valid_packed(points, "features", WIDTH)
    r = model.predictionExpression(F.col("features")) - F.col("features").getItem(FEATURES)
    return valid.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"),
        F.max(F.abs(r)).alias("max_abs"),
    )


FIT_RESIDUALS_SQL = _gd_sql(0.1) + """
, fw AS (SELECT * FROM it WHERE i = (SELECT max(i) FROM it)),
rr AS (SELECT 0.0 + x1 * fw.w1 + x2 * fw.w2 + x3 * fw.w3 + fw.w4 - y AS r FROM v, fw)
SELECT CAST(count(*) AS BIGINT) AS rows, sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae, max(abs(r)) AS max_abs FROM rr
"""
