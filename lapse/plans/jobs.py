"""End-to-end churn jobs and the snapshot scoring reports.

* ``retention_job``: 14-day retention model on snapshot features, evaluated
  per day on the training and evaluation ranges.
* ``three_state_job``: 30-day three-class model (lost / about to churn /
  retained), evaluated per day with the about-to-churn-first rule.
* ``cascade_job``: window features, a retained-versus-rest regression, then
  nearest neighbour between lost and about to churn; pooled per range.

Days without rows would look like churn. The snapshot jobs leave out the samples
that need them, or stop if asked to; the window jobs always stop and name them.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import evaluation as ev
from lapse.operators import labels, models, scoring
from lapse.operators.cohorts import content_hash
from lapse.plans import snapshots as snap_plans
from lapse.plans.clusters import cluster_job
from lapse.plans.daily import EVAL, HORIZON, N_DAYS, TRAIN, days_table
from lapse.plans.neighbors import cascade_rows, labelled_windows
from lapse.session import fresh_path, read_table, stored
from lapse.sources.exports import export_labeled_samples as write_labeled_samples
from lapse.sources.exports import read_labeled_samples_export
from lapse.sources.warehouse import materialize_account_days as store_days
from lapse.sources.warehouse import day_coverage, read_account_days, refresh_account_days, require_days

log = logging.getLogger(__name__)
Range = tuple[str, str]

SNAPSHOT_TRAIN = ("2016-03-01", "2016-03-30")
SNAPSHOT_EVAL = ("2016-03-31", "2016-04-04")

# Fixed hand-set models over the 18 snapshot features (level, logins over
# 1..7 and 14 days, active days over the same spans, tenure) for reports that
# score with a given model: p(retained), and the about-to-churn and retained
# scores against lost.
SNAPSHOT_WEIGHTS = [0.01] + [0.02] * 8 + [0.2] * 8 + [0.001]
SNAPSHOT_INTERCEPT = -2.0
THREE_STATE_W1 = [0.0] + [0.01] * 8 + [0.1] * 8 + [0.0]
THREE_STATE_B1 = -0.5
THREE_STATE_W2 = [0.01] + [0.02] * 8 + [0.25] * 8 + [0.001]
THREE_STATE_B2 = -1.5


def retention_samples(spark: SparkSession, root: str, start: str = SNAPSHOT_TRAIN[0],
                      end: str = SNAPSHOT_EVAL[1], horizon: int = 14) -> DataFrame:
    """Retention labels (1 = retained) with the snapshot feature vectors."""
    outcomes = labels.retention_outcomes(snap_plans.snapshots_table(spark, root), start, end, horizon)
    return retention_features(spark, root, start, end).join(outcomes, ["account_id", "dt"]).select("account_id", "dt", "label", "features")


def retention_features(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Feature vectors of the retention model's eligible rows, from the same pass that selects them."""
    rows = labels.retention_samples(snap_plans.snapshots_table(spark, root), start, end, keys=snap_plans.FEATURE_KEYS)
    return rows.select("account_id", "dt", snap_plans.listed_feature_vector().alias("features"))


def three_state_samples(spark: SparkSession, root: str, start: str = SNAPSHOT_TRAIN[0],
                        end: str = SNAPSHOT_EVAL[1], horizon: int = 30) -> DataFrame:
    """Three-class labels with the snapshot feature vectors."""
    table = snap_plans.snapshots_table(spark, root)
    samples = labels.three_state_samples(table, start, end, keys=snap_plans.FEATURE_KEYS)
    outcomes = labels.three_state_outcomes(table, start, end, horizon)
    return samples.join(outcomes, ["account_id", "dt"]).select(
        "account_id", "dt", "label", snap_plans.listed_feature_vector().alias("features"))


def score_three_state(spark: SparkSession, root: str, w1: Sequence[float] = THREE_STATE_W1,
                      b1: float = THREE_STATE_B1, w2: Sequence[float] = THREE_STATE_W2,
                      b2: float = THREE_STATE_B2, theta: float = 0.4) -> DataFrame:
    """Three-class samples scored with given class weights (class 0 pivot)."""
    s = three_state_samples(spark, root)
    return scoring.score_three_state(s, w1, b1, w2, b2, theta).select(
        "account_id", "dt", "label", "p0", "p1", "p2", "prediction")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per day: counts and shares of every (actual, predicted) cell."""
    return ev.confusion_matrix(score_three_state(spark, root), "dt")


def class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per day and class: support, recall, precision; overall accuracy."""
    return ev.class_metrics(confusion_matrix(spark, root), "dt")


def score_diagnostics(spark: SparkSession, root: str, weights: Sequence[float] = SNAPSHOT_WEIGHTS,
                      intercept: float = SNAPSHOT_INTERCEPT, every: int = 1) -> DataFrame:
    """Probability of the true class and log-likelihood per retention sample."""
    return scoring.score_diagnostics(retention_samples(spark, root), weights, intercept, every)


def _check(spark: SparkSession, root: str, train: Range, evals: Range, horizon: int, on_missing: str) -> None:
    """Look for days without snapshots: name them and stop, or with ``skip`` log them
    and go on. Samples that need such a day are dropped by the labels themselves."""
    if on_missing not in ("skip", "stop"):
        raise ValueError("on_missing must be 'skip' or 'stop'")
    table = read_table(spark, root, "player_snapshots")
    for start, end in (train, evals):
        if on_missing == "stop":
            require_days(table, start, end, horizon)
            continue
        absent = day_coverage(table, start, end, horizon).where("not present").orderBy("dt").collect()
        if absent:
            log.warning("no snapshots on %s; samples that need these days are left out",
                        ", ".join(f"{r['dt']} ({r['role']})" for r in absent))


def in_ranges(samples: DataFrame, train: Range, evals: Range) -> DataFrame:
    """Samples of either range, with the ``range`` they belong to."""
    ranges = [F.when(F.col("dt").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")), name)
              for name, (lo, hi) in (("train", train), ("eval", evals))]
    return samples.withColumn("range", F.coalesce(*ranges)).where("range is not null")


def retention_job(spark: SparkSession, root: str, horizon: int = 14, theta: float = 0.4,
                  model_path: str | None = None, train_range: Range = SNAPSHOT_TRAIN,
                  eval_range: Range = SNAPSHOT_EVAL, on_missing: str = "skip") -> DataFrame:
    """Fit the retention model on the training days, save it, and report metrics of
    class 1 (retained) per range and day.

    The same metrics pooled per range are written next to the model, at
    ``<model_path>-ranges``."""
    _check(spark, root, train_range, eval_range, horizon, on_missing)
    start, end = min(train_range[0], eval_range[0]), max(train_range[1], eval_range[1])
    samples = stored(in_ranges(retention_samples(spark, root, start, end, horizon), train_range, eval_range), "retention-samples")
    model = models.fit_binary(samples.where("range = 'train'"), reg=1e-4, max_iter=50)
    path = models.save_model(model, model_path or fresh_path(spark, "retention-model"))
    scored = scoring.score_binary(samples, *models.binary_weights(model), theta)
    _binary_report(scored, ["range"]).write.mode("overwrite").parquet(f"{path}-ranges")
    return _binary_report(scored, ["range", "dt"])


def rolling_backtest(spark: SparkSession, root: str, origins: Sequence[str] | None = None, horizon: int = 14,
                     theta: float = 0.4) -> DataFrame:
    """Fit the retention model anew at each origin day on the outcomes known by then
    and evaluate it on the samples of the following week.

    One row per origin; metrics are null where the training samples lack a class.
    By default the origins are every seventh day from 2016-03-01 to 2016-04-26."""
    first = _dt.date(2016, 3, 1)
    days = [_dt.date.fromisoformat(o) for o in origins] if origins else [first + _dt.timedelta(days=7 * k) for k in range(9)]
    span = read_table(spark, root, "player_snapshots").agg(F.min("dt"), F.max("dt")).first()
    samples = stored(retention_samples(spark, root, str(span[0] or first), str(span[1] or first), horizon), "retention-samples")
    counts = "origin date, train_samples bigint"
    known, scored = [], None
    for day in days:
        train = samples.where(F.col("dt") <= F.lit(day - _dt.timedelta(days=horizon)))
        by_label = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        known.append((day, sum(by_label.values())))
        week = samples.where(F.col("dt").between(F.lit(day), F.lit(day + _dt.timedelta(days=6)))).withColumn("origin", F.lit(day))
        if len(by_label) == 2:
            week = scoring.score_binary(week, *models.binary_weights(models.fit_binary(train, reg=1e-4, max_iter=50)), theta)
        else:
            week = week.withColumn("p", F.lit(None).cast("double")).withColumn("prediction", F.lit(None).cast("int"))
        week = week.select("origin", "label", "p", "prediction")
        scored = week if scored is None else scored.unionByName(week)
    scored = stored(scored, "backtest-scores")
    sizes = scored.groupBy("origin").agg(F.count("*").alias("eval_samples"))
    report = _binary_report(scored.where("p is not null"), ["origin"]).drop("samples")
    return (
        spark.createDataFrame(known, counts).join(sizes, "origin", "left").join(report, "origin", "left")
        .select("origin", "train_samples", F.coalesce("eval_samples", F.lit(0).cast("bigint")).alias("eval_samples"),
                "recall", "precision", "accuracy", "auc")
    )


def score_active_accounts(spark: SparkSession, root: str, as_of: str | None = None, horizon: int = 14,
                          theta: float = 0.4, target: str | None = None) -> DataFrame:
    """Chance that each eligible account of day ``as_of`` (by default the latest) is
    retained, from a model fitted on all outcomes known by then.

    The model is saved at ``<target>/model``, the scores under ``<target>/scores`` by
    day, where a rerun replaces its own day only. A day without snapshots stops the
    job. Scores are null when the known outcomes lack a class."""
    table = read_table(spark, root, "player_snapshots")
    as_of = as_of or str(table.agg(F.max("dt")).first()[0])
    require_days(table, as_of, as_of, 0)
    first = str(table.agg(F.min("dt")).first()[0])
    last = str(_dt.date.fromisoformat(as_of) - _dt.timedelta(days=horizon))
    train = stored(retention_samples(spark, root, first, last, horizon), "retention-samples")
    today = retention_features(spark, root, as_of, as_of)
    target = target or fresh_path(spark, "active-accounts")
    if train.select("label").distinct().count() == 2:
        model = models.fit_binary(train, reg=1e-4, max_iter=50)
        models.save_model(model, f"{target}/model")
        scored = scoring.score_binary(today.withColumn("label", F.lit(0)), *models.binary_weights(model), theta)
    else:
        scored = today.withColumn("p", F.lit(None).cast("double")).withColumn("prediction", F.lit(None).cast("int"))
    (scored.select("account_id", "dt", F.col("p").alias("p_retained"), F.col("prediction").cast("int").alias("prediction"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(f"{target}/scores"))
    written = spark.read.schema("account_id string, p_retained double, prediction int, dt date").parquet(f"{target}/scores")
    return written.where(F.col("dt") == F.lit(as_of).cast("date")).select("account_id", "dt", "p_retained", "prediction")


def _binary_report(scored: DataFrame, keys: list[str]) -> DataFrame:
    m = ev.binary_metrics(scored, keys)
    a = ev.auc(scored, keys)
    return m.join(a, keys, "left").select(*keys, F.col("rows").alias("samples"), "recall", "precision",
                                          "accuracy", "auc")


def three_state_job(spark: SparkSession, root: str, horizon: int = 30, theta: float = 0.4,
                    may_lost_repeat_cnt: float = 1.0, model_path: str | None = None,
                    train_range: Range = SNAPSHOT_TRAIN, eval_range: Range = SNAPSHOT_EVAL,
                    on_missing: str = "skip") -> DataFrame:
    """Fit the three-class model (about-to-churn rows weighted), save it, and
    report per-day confusion matrices for both ranges."""
    _check(spark, root, train_range, eval_range, horizon, on_missing)
    start, end = min(train_range[0], eval_range[0]), max(train_range[1], eval_range[1])
    samples = stored(in_ranges(three_state_samples(spark, root, start, end, horizon), train_range, eval_range), "three-state-samples")
    model = models.fit_multinomial(samples.where("range = 'train'"), reg=1e-4, class_one_weight=may_lost_repeat_cnt)
    models.save_model(model, model_path or fresh_path(spark, "three-state-model"))
    scored = scoring.score_three_state(samples, *models.pivot_on_class_zero(model), theta)
    return ev.confusion_matrix(scored, ["range", "dt"])


def materialized_panel(spark: SparkSession, root: str, app_id: str = "100001",
                       target: str | None = None) -> DataFrame:
    """Store the decoded panel (only days not stored yet) and read it back."""
    target = target or fresh_path(spark, "account-days")
    store_days(days_table(spark, root), target, app_id)
    return read_account_days(spark, target, app_id)


def materialize_account_days(spark: SparkSession, root: str, app_id: str = "100001",
                             start: str = "2016-02-01", end: str = "2016-05-16",
                             target: str | None = None) -> DataFrame:
    """Store decoded account days per app and day and return the stored table."""
    target = target or fresh_path(spark, "account-days")
    store_days(days_table(spark, root), target, app_id, start, end)
    return read_account_days(spark, target, app_id)


def refresh_changed_days(spark: SparkSession, root: str, cut: str = "2016-04-10 00:00:00", target: str | None = None) -> DataFrame:
    """Store the account days as they were known at ``cut``, bring them up to date with all
    rows, and report per day what the later deliveries changed."""
    table = days_table(spark, root)
    target = target or fresh_path(spark, "account-days")
    refresh_account_days(table.where(F.col("loaded_at") < F.lit(cut).cast("timestamp_ntz")), target)
    return refresh_account_days(table, target)


def cascade_job(spark: SparkSession, root: str, theta: float = 0.4, model_path: str | None = None,
                panel_path: str | None = None) -> DataFrame:
    """Retained-versus-rest regression on window features, then 1-NN between
    lost and about to churn against the training rows; pooled confusion
    matrices for the training and evaluation ranges."""
    require_days(days_table(spark, root), TRAIN[0], EVAL[1], N_DAYS + HORIZON - 1)
    p = materialized_panel(spark, root, target=panel_path)
    both = stored(labelled_windows(p, {"train": TRAIN, "eval": EVAL}), "window-samples")
    train, evals = (both.where(F.col("range") == name).drop("range") for name in ("train", "eval"))
    stage_one = models.fit_binary(
        train.withColumn("label", (F.col("label") == 2).cast("int")), reg=1e-4, max_iter=50)
    path = models.save_model(stage_one, model_path or fresh_path(spark, "cascade-stage-one"))
    w, b = models.binary_weights(stage_one)
    out = []
    for name, rows in (("train", train), ("eval", evals)):
        pred = cascade_rows(rows, train, w, b, theta).withColumn("range", F.lit(name))
        out.append(ev.confusion_matrix(pred, "range"))
    cells = stored(out[0].unionByName(out[1]), "confusion")
    range_metrics(cells).write.mode("overwrite").parquet(f"{path}-metrics")
    return cells


def range_metrics(cells: DataFrame) -> DataFrame:
    """Support, predictions, recall and precision per range and class, and the range's
    accuracy, from its confusion matrix."""
    classes = F.explode(F.array(*(F.lit(c) for c in range(3))))
    sums = (
        cells.withColumn("class", classes).groupBy("range", "class").agg(
            F.sum(F.when(F.col("actual") == F.col("class"), F.col("n")).otherwise(0)).alias("support"),
            F.sum(F.when(F.col("predicted") == F.col("class"), F.col("n")).otherwise(0)).alias("predicted"),
            F.sum(F.when((F.col("actual") == F.col("class")) & (F.col("predicted") == F.col("class")), F.col("n"))
                  .otherwise(0)).alias("correct"),
            F.sum("n").alias("total"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("right"))
    )
    return sums.select("range", "class", "support", "predicted", "correct", F.try_divide("correct", "support").alias("recall"),
                       F.try_divide("correct", "predicted").alias("precision"), F.try_divide("right", "total").alias("accuracy"))


def class_metrics_per_range(spark: SparkSession, root: str) -> DataFrame:
    """Pooled class metrics of the cascade and the cluster job, per range."""
    return (
        range_metrics(cascade_job(spark, root)).select(F.lit("cascade").alias("job"), "*")
        .unionByName(range_metrics(cluster_job(spark, root)).select(F.lit("cluster").alias("job"), "*"))
    )


def cohort_retention(spark: SparkSession, root: str, start: str = "2016-02-01", end: str = "2016-05-16",
                     days: int = 30) -> DataFrame:
    """Share of each first-login day's accounts that play again 0 to ``days`` days later.

    An account belongs to the earliest first-login day its rows name. Days on which
    the table has no rows at all have null instead of a count, since a failed load
    is not churn."""
    table = days_table(spark, root)
    panel = materialized_panel(spark, root)
    cohorts = panel.groupBy("account_id").agg(F.min("first_login_date").alias("cohort")).where(
        F.col("cohort").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    active = (
        panel.where("login_cnt > 0").select("account_id", "dt").join(cohorts, "account_id")
        .withColumn("day_no", F.datediff("dt", "cohort")).where(F.col("day_no").between(0, days))
        .groupBy("cohort", "day_no").agg(F.count("*").alias("active"))
    )
    grid = cohorts.groupBy("cohort").agg(F.count("*").alias("accounts")).withColumn(
        "day_no", F.explode(F.sequence(F.lit(0), F.least(F.lit(days), F.datediff(F.lit(end).cast("date"), "cohort")))))
    present = table.select("dt").distinct().withColumn("loaded", F.lit(True))
    counted = F.when(F.col("loaded"), F.coalesce("active", F.lit(0).cast("bigint")))
    return (
        grid.join(active, ["cohort", "day_no"], "left").withColumn("dt", F.date_add("cohort", F.col("day_no")))
        .join(present, "dt", "left")
        .select("cohort", "day_no", "accounts", counted.alias("active"), (counted / F.col("accounts")).alias("rate"))
    )


def export_labeled_samples(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write each day's churn-labelled snapshot rows as warehouse text, one
    directory per day, and return the written lines read back."""
    snaps = snap_plans.snapshots_table(spark, root)
    lab = labels.churn_labels(snaps)
    # One line per account and day: the latest delivery, told apart from others of that time by its entries.
    order = F.struct("loaded_at", content_hash("metrics", "attrs").alias("content"))
    row = F.struct("app_id", "device_id", "mac", "attrs", "metrics")
    rows = (
        snaps.filter((F.col("app_id") == "1024appid") & (F.col("user_type") == "account"))
        .groupBy("account_id", "dt").agg(F.max_by(row, order).alias("r"))
        .select("account_id", "dt", "r.*")
        .join(lab, ["account_id", "dt"])
    )
    target = target or fresh_path(spark, "labeled-samples")
    write_labeled_samples(rows, target)
    return read_labeled_samples_export(spark, target)
