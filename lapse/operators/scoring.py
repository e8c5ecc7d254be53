"""Scoring with linear models as column expressions.

A fitted model's coefficients are a few numbers, so scoring is a dot product
written with ``zip_with``/``aggregate`` over the feature array: it stays in
generated code and needs no vector conversion or Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions import sigmoid


def margin(features: str | Column, weights: Sequence[float], intercept: float) -> Column:
    """``intercept + weights . features``."""
    f = F.col(features) if isinstance(features, str) else features
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.lit(float(intercept)) + F.aggregate(
        F.zip_with(f, w, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, x: acc + x)


def binary_decision(p: Column, theta: float = 0.4, threshold_on: int = 1) -> Column:
    """0/1 prediction from ``p = P(label 1)``. With ``threshold_on`` 1 predict 1
    when ``p > theta``; with 0 predict 0 when ``1 - p > theta``."""
    if threshold_on == 1:
        return F.when(p > theta, 1).otherwise(0)
    return F.when(F.lit(1.0) - p > theta, 0).otherwise(1)


def score_binary(df: DataFrame, weights: Sequence[float], intercept: float, theta: float = 0.4,
                 threshold_on: int = 1, features: str = "features") -> DataFrame:
    """Add ``p = sigmoid(b + w . x)`` and the 0/1 ``prediction``."""
    p = sigmoid(margin(features, weights, intercept))
    return df.withColumn("p", p).withColumn("prediction", binary_decision(F.col("p"), theta, threshold_on))


def three_state_probabilities(features: str, w1: Sequence[float], b1: float,
                              w2: Sequence[float], b2: float) -> list[Column]:
    """``(p0, p1, p2)`` of a three-class model with class 0 as the pivot."""
    scores = [F.lit(0.0), margin(features, w1, b1), margin(features, w2, b2)]
    greatest = F.greatest(*scores)  # taken off first, so that no power overflows
    powers = [F.exp(s - greatest) for s in scores]
    return [p / (powers[0] + powers[1] + powers[2]) for p in powers]


def three_state_decision(p0: Column, p1: Column, p2: Column, theta: float = 0.4) -> Column:
    """About to churn first: 1 when ``p1 >= theta`` or ``p1`` is at least both
    others; else 2 when ``p2 > p0``; else 0."""
    return (
        F.when((p1 >= theta) | ((p1 >= p0) & (p1 >= p2)), 1)
        .when(p2 > p0, 2)
        .otherwise(0)
    )


def score_three_state(df: DataFrame, w1: Sequence[float], b1: float, w2: Sequence[float], b2: float,
                      theta: float = 0.4, features: str = "features") -> DataFrame:
    """Add ``p0``, ``p1``, ``p2`` and the three-state ``prediction``."""
    p0, p1, p2 = three_state_probabilities(features, w1, b1, w2, b2)
    out = df.withColumn("p0", p0).withColumn("p1", p1).withColumn("p2", p2)
    return out.withColumn("prediction", three_state_decision(F.col("p0"), F.col("p1"), F.col("p2"), theta))


def score_diagnostics(df: DataFrame, weights: Sequence[float], intercept: float, every: int = 1,
                      keys: Sequence[str] = ("account_id", "dt"), features: str = "features",
                      label: str = "label") -> DataFrame:
    """Label, ``p`` of label 1, probability of the true class and its natural
    log. With ``every = k`` only rows whose stable hash of ``keys`` is 0
    modulo ``k`` are listed (a deterministic 1-in-k sample)."""
    if every > 1:
        df = df.filter(F.pmod(F.xxhash64(*keys), F.lit(every)) == 0)
    p = sigmoid(margin(features, weights, intercept))
    out = df.select(*keys, label, p.alias("p"))
    true_p = F.when(F.col(label) == 1, F.col("p")).otherwise(F.lit(1.0) - F.col("p"))
    return out.withColumn("true_p", true_p).withColumn("loglik", F.log(F.col("true_p")))
