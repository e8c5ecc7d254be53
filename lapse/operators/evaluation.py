"""Evaluation reports: confusion matrices, per-class and binary metrics, exact AUC.

All reports are aggregations over scored rows; only their small results
(one row per group and class) ever need to be gathered. A zero denominator
gives null, never NaN.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.session import stored


def _by(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def confusion_matrix(df: DataFrame, by: str | Sequence[str] | None = "dt", classes: int = 3,
                     actual: str = "label", predicted: str = "prediction") -> DataFrame:
    """Samples per ``(actual, predicted)`` cell and each cell's share of the
    group's total; all ``classes x classes`` cells are listed for every group
    present, empty ones with 0."""
    keys = _by(by)
    pairs = [(a, p) for a in range(classes) for p in range(classes)]
    # One aggregation counts every cell, so the samples are computed once.
    counts = df.groupBy(*keys).agg(*[
        F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(f"_{a}_{p}") for a, p in pairs])
    total = sum(F.col(f"_{a}_{p}") for a, p in pairs)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"_{a}_{p}").alias("n"),
                               _ratio(F.col(f"_{a}_{p}"), total).alias("share")) for a, p in pairs])
    return counts.select(*keys, F.inline(cells))


def class_metrics(cm: DataFrame, by: str | Sequence[str] | None = "dt", classes: int = 3) -> DataFrame:
    """Per group and class: support, recall and precision; overall accuracy
    repeated on each row; ``headline`` marks class ``classes div 2``."""
    keys = _by(by)
    aggs = [F.sum("n").alias("_total"),
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("_correct")]
    for c in range(classes):
        aggs += [
            F.sum(F.when(F.col("actual") == c, F.col("n")).otherwise(0)).alias(f"_sup{c}"),
            F.sum(F.when(F.col("predicted") == c, F.col("n")).otherwise(0)).alias(f"_pred{c}"),
            F.sum(F.when((F.col("actual") == c) & (F.col("predicted") == c), F.col("n")).otherwise(0)).alias(f"_hit{c}"),
        ]
    g = cm.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("class"),
        F.col(f"_sup{c}").cast("bigint").alias("support"),
        _ratio(F.col(f"_hit{c}"), F.col(f"_sup{c}")).alias("recall"),
        _ratio(F.col(f"_hit{c}"), F.col(f"_pred{c}")).alias("precision"),
    ) for c in range(classes)])
    return g.select(*keys, F.explode(rows).alias("r"), _ratio(F.col("_correct"), F.col("_total")).alias("accuracy")) \
        .select(*keys, "r.class", "r.support", "r.recall", "r.precision", "accuracy",
                (F.col("r.class") == classes // 2).alias("headline"))


def binary_metrics(df: DataFrame, by: str | Sequence[str] | None = None,
                   label: str = "label", prediction: str = "prediction") -> DataFrame:
    """True/false positive/negative shares of all rows, class sizes, recall,
    precision and accuracy of 0/1 predictions (label 1 is positive)."""
    keys = _by(by)
    y, p = F.col(label), F.col(prediction)
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"),
        F.count_if((y == 0) & (p == 0)).alias("_tn"),
        F.count_if(y == 1).alias("positives"),
        F.count_if(y == 0).alias("negatives"),
    )
    return g.select(
        *keys, "rows",
        *[_ratio(F.col(f"_{k}"), F.col("rows")).alias(k) for k in ("tp", "fp", "fn", "tn")],
        "positives", "negatives",
        _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("recall"),
        _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp")).alias("precision"),
        _ratio(F.col("_tp") + F.col("_tn"), F.col("rows")).alias("accuracy"),
    )


# Largest number of cut points (groups x buckets) shipped to every task; a
# larger grouping joins its cut points and offsets by a shuffle instead.
BROADCAST_CUTS = 4_000_000


def auc(df: DataFrame, by: str | Sequence[str] | None = None, score: str = "p", label: str = "label",
        rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Exact area under the ROC curve per group: the chance that a random
    label-1 row outscores a random label-0 row, ties counting one half.

    Rows are first reduced to distinct ``(group, score)`` counts. To keep the
    running count of lower-scored negatives distributed, scores are cut into
    buckets at approximate quantiles; bucket totals (a small table of groups x
    buckets) give each bucket's offset, and the running sum only runs inside
    a bucket. Approximate cut points affect balance, never the result. A
    group without both labels gets null; with no ``by`` the group is ``''``.
    The cut points and offsets are broadcast only while groups x buckets
    stays within ``BROADCAST_CUTS``.
    """
    keys = _by(by)
    data = df if keys else df.withColumn("group", F.lit(""))
    keys = keys or ["group"]
    y = F.col(label)
    d = data.filter(y.isin(0, 1)).groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    d = stored(d, "score-counts")
    distinct_scores = d.count()
    buckets = max(1, min(100_000, math.ceil(distinct_scores / rows_per_bucket)))
    groups = d.select(*keys).distinct().count() if buckets > 1 else 1

    def small(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if groups * buckets <= BROADCAST_CUTS else side

    within = Window.partitionBy(*keys, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = d.groupBy(*keys).agg(F.percentile_approx("_s", probs, 10_000).alias("_cuts"))
        d = d.join(small(cuts), keys).withColumn(
            "_b", F.size(F.filter("_cuts", lambda c: c < F.col("_s")))).drop("_cuts")
        totals = d.groupBy(*keys, "_b").agg(F.sum("_neg").alias("_bneg"))
        offsets = totals.withColumn(
            "_off", F.coalesce(F.sum("_bneg").over(
                Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        d = d.join(small(offsets.select(*keys, "_b", "_off")), [*keys, "_b"])
    else:
        # One bucket per group: nothing lies below it.
        d = d.withColumn("_b", F.lit(0)).withColumn("_off", F.lit(0).cast("bigint"))
    ranked = d.withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(within), F.lit(0)))
    out = ranked.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_u"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    result = out.select(*keys, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                      F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc"))
    return result


def evaluate_batches(scored: DataFrame, by: str = "batch", split: str = "predict",
                     score: str = "p", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One metrics row per batch: rows, recall, precision, accuracy and AUC,
    each computed within the batch, in ascending batch order."""
    m = binary_metrics(scored, by, label, prediction)
    a = auc(scored, by, score, label)
    return (
        m.join(a, by, "left")
        .select(F.lit(split).alias("split"), F.col(by).alias("batch"), "rows", "recall", "precision",
                "accuracy", "auc")
        .orderBy("batch")
    )


def summarize_batches(metrics: DataFrame) -> DataFrame:
    """Per split: the number of batches and the unweighted mean and minimum of
    recall, accuracy and precision across batches, nulls ignored."""
    aggs = [F.count(F.lit(1)).alias("batches")]
    for m in ("recall", "accuracy", "precision"):
        aggs += [F.avg(m).alias(f"mean_{m}"), F.min(m).alias(f"min_{m}")]
    return metrics.groupBy("split").agg(*aggs)
