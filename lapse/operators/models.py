"""Model fitting with MLlib, persistence, and coefficients as a table.

Features are kept as ``array<double>`` columns and converted to MLlib vectors
only at the ``fit`` boundary (``array_to_vector`` runs in the JVM). The
penalty applies to unscaled features (``standardization=False``); the
intercept is fitted and never penalised.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PENALTIES = {"L1": 1.0, "L2": 0.0}


def as_vectors(df: DataFrame, features: str = "features", out: str = "fv") -> DataFrame:
    """Add an MLlib vector column built from an array column."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def logistic(reg: float = 1e-4, elastic: float = 1.0, max_iter: int = 50, family: str = "binomial",
             weight_col: str | None = None, label: str = "label", tol: float = 1e-6) -> LogisticRegression:
    """A logistic-regression estimator over the ``fv`` vector column."""
    lr = LogisticRegression(
        featuresCol="fv", labelCol=label, family=family, regParam=reg, elasticNetParam=elastic,
        maxIter=max_iter, standardization=False, fitIntercept=True, tol=tol,
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def fit_binary(df: DataFrame, reg: float = 1e-4, max_iter: int = 50, elastic: float = 1.0,
               features: str = "features", label: str = "label") -> LogisticRegressionModel:
    """L1-regularised (by default) binary logistic regression."""
    data = as_vectors(df.select(features, F.col(label).cast("double").alias("label")), features)
    return logistic(reg, elastic, max_iter).fit(data)


def penalty_params(penalty: str, reg: float = 1e-4, mix: float = 0.5) -> tuple[float, float]:
    """``(regParam, elasticNetParam)`` for ``L1``, ``L2``, ``none`` or ``elastic``."""
    if penalty == "none":
        return 0.0, 0.0
    if penalty == "elastic":
        if not 0.0 <= mix <= 1.0:
            raise ValueError("mix must lie in [0, 1]")
        return reg, mix
    if penalty not in PENALTIES:
        raise ValueError(f"unknown penalty {penalty!r}")
    return reg, PENALTIES[penalty]


def fit_with_penalty(df: DataFrame, penalty: str = "L1", mix: float = 0.5, reg: float = 1e-4,
                     max_iter: int = 100) -> LogisticRegressionModel:
    """Binary logistic regression under a chosen penalty."""
    r, e = penalty_params(penalty, reg, mix)
    return fit_binary(df, reg=r, elastic=e, max_iter=max_iter)


def fit_multinomial(df: DataFrame, reg: float = 1e-4, class_one_weight: float = 1.0, max_iter: int = 50,
                    features: str = "features", label: str = "label") -> LogisticRegressionModel:
    """Three-class logistic regression; about-to-churn (class 1) samples
    count ``class_one_weight`` times, 0 removing them from training."""
    data = df.select(features, F.col(label).cast("double").alias("label"))
    if class_one_weight <= 0:
        data = data.filter(F.col("label") != 1)
    data = data.withColumn("w", F.when(F.col("label") == 1, F.lit(float(class_one_weight))).otherwise(1.0))
    return logistic(reg, 1.0, max_iter, family="multinomial", weight_col="w").fit(as_vectors(data, features))


def fit_tuned(df: DataFrame, grid: Sequence[float] = (1e-5, 1e-4, 1e-3, 1e-2), folds: int = 5,
              fold_key: str = "line", parallelism: int = 4, max_iter: int = 50,
              features: str = "features", label: str = "label"):
    """Choose the L1 strength by mean cross-validated AUC. Folds come from a
    stable hash of ``fold_key`` so that a row always lands in the same fold.
    Returns ``(best model, [(reg, mean auc)])``."""
    data = as_vectors(
        df.select(features, F.col(label).cast("double").alias("label"),
                  F.pmod(F.xxhash64(fold_key), F.lit(folds)).cast("int").alias("fold")),
        features,
    )
    lr = logistic(max_iter=max_iter)
    params = ParamGridBuilder().addGrid(lr.regParam, [float(g) for g in grid]).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=lr, estimatorParamMaps=params, evaluator=evaluator,
                        foldCol="fold", numFolds=folds, parallelism=parallelism)
    model = cv.fit(data)
    scores = [(float(g), float(m)) for g, m in zip(grid, model.avgMetrics)]
    return model.bestModel, scores


def save_model(model: LogisticRegressionModel, path: str) -> str:
    """Persist a model (overwriting ``path``) for a later scoring job."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> LogisticRegressionModel:
    """Load a model saved by ``save_model``."""
    return LogisticRegressionModel.load(path)


def binary_weights(model: LogisticRegressionModel) -> tuple[list[float], float]:
    """``(weights, intercept)`` of a binomial model."""
    return [float(x) for x in model.coefficients.toArray()], float(model.intercept)


def class_weights(model: LogisticRegressionModel) -> dict[int, tuple[list[float], float]]:
    """Per class row of a multinomial model: ``(weights, intercept)``."""
    matrix = model.coefficientMatrix.toArray()
    inter = model.interceptVector.toArray()
    return {i: ([float(x) for x in matrix[i]], float(inter[i])) for i in range(matrix.shape[0])}


def pivot_on_class_zero(model: LogisticRegressionModel) -> tuple[list[float], float, list[float], float]:
    """Multinomial weights re-expressed with class 0 as the pivot:
    ``(w1 - w0, b1 - b0, w2 - w0, b2 - b0)``; probabilities are unchanged. A class
    above those of the training rows has no weights and gets probability 0."""
    cw = class_weights(model)
    w0, b0 = cw[0]
    none = (w0, -math.inf)
    w1, b1 = cw.get(1, none)
    w2, b2 = cw.get(2, none)
    return ([a - b for a, b in zip(w1, w0)], b1 - b0, [a - b for a, b in zip(w2, w0)], b2 - b0)


def coefficients(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row per class row and feature slot with its weight; feature -1 is
    the intercept. A binomial model has one row, for class 1."""
    rows = []
    if model.numClasses == 2 and model.coefficientMatrix.numRows == 1:
        w, b = binary_weights(model)
        rows += [(1, i, x) for i, x in enumerate(w)] + [(1, -1, b)]
    else:
        for c, (w, b) in class_weights(model).items():
            rows += [(c, i, x) for i, x in enumerate(w)] + [(c, -1, b)]
    return spark.createDataFrame(rows, "class int, feature int, weight double")
