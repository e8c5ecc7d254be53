"""Model metrics of any run of batches, from counts stored once per batch.

A scored batch is kept as the number of its rows by score, label and prediction. Counts
add up, so the metrics of several batches together need no row to be scored again. For the
area under the ROC curve, the wins of each batch's positive rows over each batch's
negative ones are counted in one pass over the scores; the area of a run of batches is
the sum of the wins within it over the number of its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.session import stored

COUNTS_SCHEMA = "p double, label int, prediction int, n bigint, batch string"
SCORES_A_BUCKET = 200_000


def stored_batches(spark: SparkSession, target: str) -> list[str]:
    """Batches that the table of counts has, in order."""
    try:
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(target)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise
    return sorted(r["batch"] for r in counts.select("batch").distinct().collect())


def add_batches(samples: DataFrame, score, target: str) -> None:
    """Score the batches of ``samples`` that ``target`` doesn't have yet, with the
    function ``score`` from rows to rows with ``p`` and ``prediction``, and store their counts.

    A batch is written whole, by replacing its own partition."""
    known = stored_batches(samples.sparkSession, target)
    new = samples.where(~F.col("batch").isin(known)) if known else samples
    (
        score(new).where("label in (0, 1)").groupBy("p", "label", "prediction", "batch").agg(F.count(F.lit(1)).alias("n"))
        .select("p", "label", "prediction", "n", "batch").hint("rebalance", "batch")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target)
    )


def _wins(counts: DataFrame, size: int) -> np.ndarray:
    """For every two of ``size`` batches ``i`` and ``j``: pairs of a positive row of ``i`` and a
    negative one of ``j`` with the lower score, ties counting one half.

    Scores are cut into buckets, which only balance the work. Within a bucket pairs are
    counted by running sums; across buckets, by the buckets' totals."""
    by_score = stored(counts.groupBy("at", "p").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("neg")), "batch-scores")
    buckets = max(1, math.ceil(by_score.count() / SCORES_A_BUCKET))
    cuts = sorted(set(by_score.approxQuantile("p", [k / buckets for k in range(1, buckets)], 0.2 / buckets))) if buckets > 1 else []
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("p"))) if cuts else F.lit(0)
    placed = by_score.withColumn("bucket", bucket)

    def within(rows: pa.Table) -> pa.Table:
        scores, place = np.unique(rows["p"].to_numpy(), return_inverse=True)
        at = rows["at"].to_numpy()
        pos, below = np.zeros((len(scores), size)), np.zeros((len(scores), size))
        pos[place, at] = rows["pos"].to_numpy()
        below[place, at] = rows["neg"].to_numpy()
        wins = pos.T @ (np.cumsum(below, axis=0) - below / 2)
        i, j = np.nonzero(wins)
        return pa.table({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "wins": pa.array(wins[i, j], pa.float64())})

    inside = placed.groupBy("bucket").applyInArrow(within, "i int, j int, wins double")
    totals = placed.groupBy("bucket", "at").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    every = totals.select("bucket").distinct().withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
    lower = every.join(totals, ["bucket", "at"], "left").select("bucket", F.col("at").alias("j"), F.coalesce(F.sum("neg").over(
        Window.partitionBy("at").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("lower"))
    across = totals.join(lower, "bucket").select(
        F.col("at").cast("int").alias("i"), F.col("j").cast("int").alias("j"), (F.col("pos") * F.col("lower")).cast("double").alias("wins"))
    out = np.zeros((size, size))
    for r in inside.unionByName(across).groupBy("i", "j").agg(F.sum("wins").alias("wins")).collect():
        out[r["i"], r["j"]] = r["wins"]
    return out


def period_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Recall, precision, accuracy and AUC of every run of consecutive stored batches.

    Returns ``first_batch, last_batch, rows`` and the four metrics, null on a zero
    denominator. Only a few numbers per pair of batches reach the driver.
    """
    schema = "first_batch string, last_batch string, rows bigint, recall double, precision double, accuracy double, auc double"
    batches = stored_batches(spark, target)
    if not batches:
        return spark.createDataFrame([], schema)
    order = F.broadcast(spark.createDataFrame(list(enumerate(batches)), "at int, batch string"))
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(target).join(order, "batch")
    cells = np.zeros((len(batches), 2, 2), dtype=np.int64)  # label by prediction
    for r in counts.groupBy("at", "label", "prediction").agg(F.sum("n").alias("n")).collect():
        cells[r["at"], r["label"], r["prediction"]] = r["n"]
    wins = _wins(counts, len(batches))

    def share(part: float, whole: float) -> float | None:
        return float(part / whole) if whole else None

    rows = []
    for first in range(len(batches)):
        total, won = np.zeros((2, 2), dtype=np.int64), 0.0
        for last in range(first, len(batches)):
            total = total + cells[last]
            won += wins[last, first : last + 1].sum() + wins[first:last, last].sum()
            (tn, fp), (fn, tp) = total.tolist()
            rows.append((batches[first], batches[last], tn + fp + fn + tp, share(tp, tp + fn), share(tp, tp + fp),
                         share(tp + tn, tn + fp + fn + tp), share(won, (tp + fn) * (tn + fp))))
    return spark.createDataFrame(rows, schema)
