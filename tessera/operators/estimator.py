"""Linear regression as a persistable ``pyspark.ml`` pipeline stage.

``LinearRegressionGD`` is an ``Estimator`` and ``LinearRegressionGDModel`` its
``Model``. Every setting is a ``Param``, the fitted weights included, so both
save and load through ``DefaultParamsWritable``/``DefaultParamsReadable``,
alone or inside a ``Pipeline``/``PipelineModel``, and keep their uid.

Input is an array-of-numbers or ML vector column. When ``labelCol`` is unset
the column is *packed*: its last slot is the label, as in ``[x1, x2, x3, y]``,
and only rows of exactly ``vectorSize`` slots are used for fitting. Scoring
reads the first ``k`` slots only, so packed rows score as well as plain ones;
rows that are NULL or shorter than ``k`` get a NULL prediction.

Solvers: ``gd`` is full-batch gradient descent on squared loss with the summed
gradient as stop test; ``normal`` solves the (ridge) normal equations;
``minibatch`` runs cyclic mini-batch descent for any loss and penalty. All of
them read the data through one aggregate per fit except ``minibatch``, which
reads at most ``maxIter * batchSize`` rows in ``orderCol`` order.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasMaxIter, HasOutputCol, HasStepSize, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.linalg import dot
from tessera.operators import regression as R


class _LinearRegressionParams(HasInputCol, HasOutputCol, HasMaxIter, HasTol, HasStepSize):
    labelCol = Param(
        Params._dummy(), "labelCol", "label column; when empty the label is the last slot of inputCol",
        typeConverter=TypeConverters.toString,
    )
    vectorSize = Param(
        Params._dummy(), "vectorSize", "slots of a packed input vector, label included; 0 infers the most common width",
        typeConverter=TypeConverters.toInt,
    )
    solver = Param(Params._dummy(), "solver", "gd, normal or minibatch", typeConverter=TypeConverters.toString)
    loss = Param(Params._dummy(), "loss", "mse or mae (mae needs solver minibatch)", typeConverter=TypeConverters.toString)
    penalty = Param(Params._dummy(), "penalty", "none, l1 or l2", typeConverter=TypeConverters.toString)
    penaltyWeight = Param(Params._dummy(), "penaltyWeight", "weight of the penalty in descent", typeConverter=TypeConverters.toFloat)
    regParam = Param(Params._dummy(), "regParam", "ridge strength alpha of the normal solver, not scaled by n", typeConverter=TypeConverters.toFloat)
    fitIntercept = Param(Params._dummy(), "fitIntercept", "whether to fit an intercept", typeConverter=TypeConverters.toBoolean)
    batchSize = Param(Params._dummy(), "batchSize", "rows per mini-batch", typeConverter=TypeConverters.toInt)
    orderCol = Param(Params._dummy(), "orderCol", "unique column giving the row order for mini-batches", typeConverter=TypeConverters.toString)
    initialWeights = Param(Params._dummy(), "initialWeights", "start weights, intercept last; empty means zeros", typeConverter=TypeConverters.toListFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            inputCol="features", outputCol="prediction", labelCol="", vectorSize=0, maxIter=200, tol=1e-4,
            stepSize=0.01, solver="gd", loss="mse", penalty="none", penaltyWeight=1.0, regParam=0.0,
            fitIntercept=True, batchSize=30, orderCol="", initialWeights=[],
        )

    def _check_input(self, schema: T.StructType) -> None:
        col = self.getOrDefault(self.inputCol)
        if col not in schema.fieldNames():
            raise ValueError(f"input column {col!r} not found; columns are {schema.fieldNames()}")
        dtype = schema[col].dataType
        numeric = isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.NumericType)
        if not (numeric or isinstance(dtype, VectorUDT)):
            raise TypeError(f"input column {col!r} must be an array of numbers or an ML vector, not {dtype.simpleString()}")

    def _input_array(self, df: DataFrame):
        col = self.getOrDefault(self.inputCol)
        if isinstance(df.schema[col].dataType, VectorUDT):
            return vector_to_array(F.col(col))
        return F.col(col).cast("array<double>")

    def transformSchema(self, schema: T.StructType) -> T.StructType:
        self._check_input(schema)
        out = self.getOrDefault(self.outputCol)
        fields = [f for f in schema.fields if f.name != out]
        return T.StructType(fields + [T.StructField(out, T.DoubleType(), True)])


class LinearRegressionGD(Estimator, _LinearRegressionParams, DefaultParamsWritable, DefaultParamsReadable):
    """Linear regression estimator; see the module docstring."""

    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def setParams(self, **kwargs) -> "LinearRegressionGD":
        return self._set(**kwargs)

    def setInputCol(self, value: str) -> "LinearRegressionGD":
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> "LinearRegressionGD":
        return self._set(outputCol=value)

    def setMaxIter(self, value: int) -> "LinearRegressionGD":
        return self._set(maxIter=value)

    def setStepSize(self, value: float) -> "LinearRegressionGD":
        return self._set(stepSize=value)

    def setTol(self, value: float) -> "LinearRegressionGD":
        return self._set(tol=value)

    def _training_rows(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Rows as (``__x`` features, ``__y`` label), and the feature count."""
        arr = self._input_array(df)
        label = self.getOrDefault(self.labelCol)
        order = self.getOrDefault(self.orderCol)
        keep = [F.col(order)] if order else []
        if label:
            base = df.select(*keep, arr.alias("__x"), F.col(label).cast("double").alias("__y"))
            base = base.filter(F.col("__x").isNotNull() & F.col("__y").isNotNull())
            k = self.getOrDefault(self.vectorSize) or _modal_width(base, "__x")
            return base.filter(F.size("__x") == k), k
        packed = df.select(*keep, arr.alias("__v")).filter(F.col("__v").isNotNull())
        width = self.getOrDefault(self.vectorSize) or _modal_width(packed, "__v")
        if width < 2:
            raise ValueError("a packed vector needs at least one feature and the label")
        rows = packed.filter(F.size("__v") == width).select(
            *keep, F.slice("__v", 1, width - 1).alias("__x"), F.col("__v").getItem(width - 1).alias("__y")
        )
        return rows, width - 1

    def _fit(self, dataset: DataFrame) -> "LinearRegressionGDModel":
        self._check_input(dataset.schema)
        solver = self.getOrDefault(self.solver)
        loss = self.getOrDefault(self.loss)
        penalty = self.getOrDefault(self.penalty)
        R.check_loss_penalty(loss, penalty)
        intercept = self.getOrDefault(self.fitIntercept)
        rows, k = self._training_rows(dataset)
        start = self.getOrDefault(self.initialWeights) or None
        if solver in ("gd", "normal"):
            if loss != "mse":
                raise ValueError(f"solver {solver!r} supports loss 'mse' only; use solver 'minibatch' for {loss!r}")
            if solver == "gd" and penalty != "none":
                raise ValueError("solver 'gd' has no penalty; use 'normal' (l2) or 'minibatch'")
            if solver == "normal" and penalty == "l1":
                raise ValueError("the normal solver has no closed form for an l1 penalty; use solver 'minibatch'")
            g = R.gram(rows, "__x", "__y", k, intercept)
            if g.n == 0:
                raise ValueError("no valid rows to fit")
            if solver == "gd":
                res = R.full_batch_descent(g, self.getOrDefault(self.stepSize), self.getOrDefault(self.maxIter), self.getOrDefault(self.tol), start)
                w, iterations, converged = res.weights, res.iterations, res.converged
            else:
                alpha = self.getOrDefault(self.regParam) if penalty == "l2" else 0.0
                w, iterations, converged = R.solve_normal(g, alpha), 0, True
        elif solver == "minibatch":
            order = self.getOrDefault(self.orderCol)
            if not order:
                raise ValueError("solver 'minibatch' needs orderCol, a unique column giving the row order")
            cfg = R.FitConfig(loss, penalty, 0 if start else None)
            hist = R.minibatch_history(
                rows, order, "__x", "__y", k, [cfg], {0: start} if start else None,
                step=self.getOrDefault(self.stepSize), max_iter=self.getOrDefault(self.maxIter),
                batch_size=self.getOrDefault(self.batchSize), fit_intercept=intercept,
                penalty_weight=self.getOrDefault(self.penaltyWeight),
            )
            last = hist.orderBy(F.desc("iteration")).first()
            w, iterations, converged = list(last["weights"]), int(last["iteration"]), False
        else:
            raise ValueError(f"unknown solver {solver!r}; expected gd, normal or minibatch")
        w = [float(v) for v in w]
        coef, b = (w[:-1], w[-1]) if intercept else (w, 0.0)
        model = LinearRegressionGDModel(weights=coef, intercept=b, numIterations=iterations, converged=bool(converged))
        self._copyValues(model)
        return model


def _modal_width(df: DataFrame, col: str) -> int:
    row = df.groupBy(F.size(col).alias("w")).count().orderBy(F.desc("count"), F.desc("w")).first()
    if row is None:
        raise ValueError("no valid rows to fit")
    return int(row["w"])


class LinearRegressionGDModel(Model, _LinearRegressionParams, DefaultParamsWritable, DefaultParamsReadable):
    """A fitted linear model: ``prediction = weights . x[:k] + intercept``."""

    weights = Param(Params._dummy(), "weights", "fitted coefficients", typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "fitted intercept", typeConverter=TypeConverters.toFloat)
    numIterations = Param(Params._dummy(), "numIterations", "descent updates applied", typeConverter=TypeConverters.toInt)
    converged = Param(Params._dummy(), "converged", "whether the stop test fired", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._setDefault(weights=[], intercept=0.0, numIterations=0, converged=False)
        self._set(**self._input_kwargs)

    @property
    def coefficients(self) -> list[float]:
        return list(self.getOrDefault(self.weights))

    @property
    def interceptValue(self) -> float:
        return float(self.getOrDefault(self.intercept))

    def setInputCol(self, value: str) -> "LinearRegressionGDModel":
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> "LinearRegressionGDModel":
        return self._set(outputCol=value)

    def predictionExpression(self, arr):
        """The prediction as a column expression over an array column."""
        return dot(arr, self.coefficients, self.interceptValue)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._check_input(dataset.schema)
        arr = self._input_array(dataset)
        return dataset.withColumn(self.getOrDefault(self.outputCol), self.predictionExpression(arr))
