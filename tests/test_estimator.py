import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

import tessera
from tessera.operators.estimator import LinearRegressionGD, LinearRegressionGDModel

TRUE_W = [0.3, 1.2, -0.5]
TRUE_B = 0.95
TOL = 1e-5


@pytest.fixture(scope="module")
def packed(spark):
    rng = np.random.default_rng(2024)
    X = rng.normal(size=(20000, 3))
    y = X @ np.array(TRUE_W) + TRUE_B
    rows = [(i, Vectors.dense(list(X[i]) + [float(y[i])])) for i in range(len(y))]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("features", VectorUDT())])
    return spark.createDataFrame(rows, schema).repartition(4).cache()


def _check(model, df):
    assert model.coefficients == pytest.approx(TRUE_W, abs=TOL)
    assert model.interceptValue == pytest.approx(TRUE_B, abs=TOL)
    out = model.transform(df).select(F.col("features"), F.col("features").alias("f")).collect()
    for r in out[:200]:
        assert isinstance(r["features"], float)


def test_transform_with_known_weights_reproduces_label(spark, packed):
    model = LinearRegressionGDModel(weights=TRUE_W, intercept=TRUE_B, inputCol="features", outputCol="features")
    out = model.transform(packed.withColumn("orig", F.col("features")))
    from pyspark.ml.functions import vector_to_array

    diff = out.select(F.max(F.abs(F.col("features") - vector_to_array("orig").getItem(3)))).first()[0]
    assert diff < TOL


def test_fit_recovers_weights(spark, packed):
    model = LinearRegressionGD(inputCol="features", outputCol="prediction", maxIter=200, stepSize=0.1).fit(packed)
    assert model.coefficients == pytest.approx(TRUE_W, abs=TOL)
    assert model.interceptValue == pytest.approx(TRUE_B, abs=TOL)
    assert model.getOrDefault("converged") is True


def test_pipeline_round_trip(spark, packed, scratch):
    pipe = Pipeline(stages=[LinearRegressionGD(inputCol="features", outputCol="prediction", maxIter=200, stepSize=0.1)])
    fitted = pipe.fit(packed)
    fitted.write().save(f"{scratch}/pipe")
    loaded = PipelineModel.load(f"{scratch}/pipe")
    m0, m1 = fitted.stages[0], loaded.stages[0]
    assert m1.uid == m0.uid and m1.coefficients == m0.coefficients and m1.interceptValue == m0.interceptValue
    a = fitted.transform(packed).select("id", F.col("prediction").alias("a"))
    b = loaded.transform(packed).select("id", F.col("prediction").alias("b"))
    assert a.join(b, "id").filter(F.col("a") != F.col("b")).count() == 0


def test_estimator_round_trip_keeps_params(spark, scratch):
    est = LinearRegressionGD(inputCol="v", outputCol="p", maxIter=17, stepSize=0.3, tol=1e-6, solver="minibatch", loss="mae", orderCol="id")
    est.write().save(f"{scratch}/est")
    back = LinearRegressionGD.load(f"{scratch}/est")
    assert back.uid == est.uid
    for p in ("inputCol", "outputCol", "maxIter", "stepSize", "tol", "solver", "loss", "orderCol"):
        assert back.getOrDefault(p) == est.getOrDefault(p)
    copied = est.copy()
    assert all(copied.getOrDefault(p) == est.getOrDefault(p) for p in ("maxIter", "stepSize", "solver"))


def test_schema_checks(spark):
    df = spark.createDataFrame([(1, "x")], "id int, features string")
    est = LinearRegressionGD(inputCol="features")
    with pytest.raises(TypeError, match="array of numbers or an ML vector"):
        est.fit(df)
    with pytest.raises(ValueError, match="not found"):
        LinearRegressionGD(inputCol="missing").fit(df)
    model = LinearRegressionGDModel(weights=[1.0], intercept=0.0, inputCol="features")
    with pytest.raises(TypeError):
        model.transform(df)


def test_short_and_null_rows_score_null_and_output_is_replaced(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 9.0], 5.0), (2, [1.0], 5.0), (3, None, 5.0), (4, [1.0, 1.0, 1.0], 5.0)],
                               "id int, features array<double>, prediction double")
    model = LinearRegressionGDModel(weights=[1.0, 1.0, 1.0], intercept=0.5)
    got = {r["id"]: r["prediction"] for r in model.transform(df).collect()}
    assert got == {1: 6.5, 2: None, 3: None, 4: 3.5}
    assert model.transform(df).columns.count("prediction") == 1


def test_no_valid_rows_fails(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "id int, features array<double>")
    with pytest.raises(ValueError, match="no valid rows"):
        LinearRegressionGD(vectorSize=4).fit(df)


def test_unknown_loss_and_closed_form_for_mae_fail(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "id int, features array<double>")
    with pytest.raises(ValueError, match="unknown loss"):
        LinearRegressionGD(loss="huber").fit(df)
    with pytest.raises(ValueError, match="mse"):
        LinearRegressionGD(solver="normal", loss="mae").fit(df)


SCORING_PROGRAM = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from tessera.operators.estimator import LinearRegressionGDModel

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
folder = sys.argv[1]
table = spark.read.parquet(f"{folder}/table")
for name, kind in (("model", LinearRegressionGDModel), ("pipeline", PipelineModel)):
    scored = kind.load(f"{folder}/{name}").transform(table)
    scored.select("id", "prediction").coalesce(1).write.parquet(f"{folder}/{name}_scores")
"""


def test_saved_models_score_identically_in_a_new_process(spark, scratch):
    rows = [(i, [i % 7 / 3, i % 5 / 7, i % 3 / 11, i % 7 - i % 5 + 0.1]) for i in range(100)] + [(100, None)]
    table = spark.createDataFrame(rows, "id int, features array<double>")
    model = LinearRegressionGD(vectorSize=4).fit(table)
    table.write.parquet(f"{scratch}/table")
    model.write().save(f"{scratch}/model")
    PipelineModel(stages=[model]).write().save(f"{scratch}/pipeline")
    package = os.path.dirname(os.path.dirname(tessera.__file__))
    paths = os.pathsep.join([package, os.environ.get("PYTHONPATH", "")])
    own_jvm = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    subprocess.run([sys.executable, "-c", SCORING_PROGRAM, scratch], env=own_jvm | {"PYTHONPATH": paths}, check=True, timeout=300)
    want = sorted(map(tuple, model.transform(table).select("id", "prediction").collect()))
    for name in ("model", "pipeline"):
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}_scores").collect())) == want
