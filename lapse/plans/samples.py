"""Churn models on exported sample files, and the binary scoring reports.

Sample lines are positional counters with a 0/1 label (1 = churned). The
jobs read and validate them, fit L1-regularised logistic regression on the
training batches (2016-03-01 to 2016-03-30), persist the model, reload it
and score the prediction batches (2016-03-31 to 2016-04-04) with the
threshold ``p > 0.4``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import evaluation as ev
from lapse.operators import models, score_counts, scoring
from lapse.session import fresh_path, stored
from lapse.sources import text_exports as tx

TRAIN_BATCHES = ("2016-03-01", "2016-03-30")
PREDICT_BATCHES = ("2016-03-31", "2016-04-04")
THETA = 0.4
REG = 1e-4

# A fixed hand-set churn score over the 12 default sample features (tenure,
# active days of the last week, ten activity counters, one late counter);
# used where a report scores with a given model rather than a fitted one.
DEFAULT_WEIGHTS = [-0.002, -0.4, -0.1, -0.1, -0.1, -0.1, -0.1, -0.1, -0.1, -0.1, -0.1, 0.001]
DEFAULT_INTERCEPT = 1.5


def accepted_samples(spark: SparkSession, root: str, keep_line: bool = False) -> DataFrame:
    """Accepted sample rows: ``batch``, ``features``, ``label`` (and the raw
    ``line`` when asked, for hashing folds)."""
    lines = tx.read_sample_lines(spark, f"{root}/sample_lines.parquet")
    parsed = tx.read_labeled_samples(lines, keep_line=keep_line)
    cols = ["batch", "features", "label"] + (["line"] if keep_line else [])
    return parsed.filter(F.col("reject_reason").isNull()).select(*cols)


def _between(df: DataFrame, lo: str, hi: str) -> DataFrame:
    return df.filter(F.col("batch").between(lo, hi))


def score_with(df: DataFrame, model, theta: float = THETA) -> DataFrame:
    """Score rows with a fitted binomial model as a column expression."""
    w, b = models.binary_weights(model)
    return scoring.score_binary(df, w, b, theta)


def _report(scored: DataFrame, split: str, path: str) -> DataFrame:
    """One metrics row per batch; the summary over them is written to ``path``."""
    per_batch = ev.evaluate_batches(scored, "batch", split)
    ev.summarize_batches(per_batch).write.mode("overwrite").parquet(path)
    return per_batch


def sample_file_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit on the training batches, save, reload, and report per-batch metrics
    of the prediction batches. Their summary is written to ``<model_path>-summary``."""
    samples = stored(accepted_samples(spark, root), "labelled-samples")
    model = models.fit_binary(_between(samples, *TRAIN_BATCHES), reg=REG, max_iter=100)
    path = models.save_model(model, model_path or fresh_path(spark, "sample-model"))
    reloaded = models.load_model(path)
    return _report(score_with(_between(samples, *PREDICT_BATCHES), reloaded), "predict", f"{path}-summary")


def sample_file_predict(spark: SparkSession, root: str, model_path: str | None = None,
                        batches: Sequence[str] = PREDICT_BATCHES) -> DataFrame:
    """Score the given batch range with a saved model and report per batch.
    Without ``model_path`` the training step of ``sample_file_job`` runs first
    and saves one."""
    samples = accepted_samples(spark, root)
    if model_path is None:
        model = models.fit_binary(_between(samples, *TRAIN_BATCHES), reg=REG, max_iter=100)
        model_path = models.save_model(model, fresh_path(spark, "sample-model"))
    model = models.load_model(model_path)
    return ev.evaluate_batches(score_with(_between(samples, *batches), model), "batch", "predict")


def sample_file_multi_batch(spark: SparkSession, root: str) -> DataFrame:
    """One model on the union of all training batch directories; per-batch
    metrics of the training and the prediction split. The summaries of both are
    written next to the model, ``-train-summary`` and ``-predict-summary``."""
    samples = stored(accepted_samples(spark, root), "labelled-samples")
    train = _between(samples, *TRAIN_BATCHES)
    model = models.fit_binary(train, reg=REG, max_iter=100)
    path = models.save_model(model, fresh_path(spark, "multi-batch-model"))
    return _report(score_with(train, model), "train", f"{path}-train-summary").unionByName(
        _report(score_with(_between(samples, *PREDICT_BATCHES), model), "predict", f"{path}-predict-summary"))


def tuned_sample_file_job(spark: SparkSession, root: str, grid: Sequence[float] = (1e-5, 1e-4, 1e-3, 1e-2),
                          folds: int = 5, report_path: str | None = None) -> DataFrame:
    """Choose the L1 strength by cross-validated AUC (folds by a stable hash
    of the line), then evaluate the model just fitted per prediction batch.

    Besides the per-batch rows, one ``tuning`` row per grid value carries its mean
    fold AUC. The chosen penalty's held-out accuracy and log-likelihood are written to
    ``<report_path>-held-out`` and the summary of the batches to ``<report_path>-summary``."""
    samples = stored(accepted_samples(spark, root, keep_line=True), "labelled-samples")
    train = _between(samples, *TRAIN_BATCHES)
    best, scores = models.fit_tuned(train, grid, folds, fold_key="line")
    n_train = train.count()
    tuning = spark.createDataFrame(
        [("tuning", repr(g), n_train, None, None, None, a) for g, a in scores],
        "split string, batch string, rows bigint, recall double, precision double, accuracy double, auc double")
    path = report_path or fresh_path(spark, "tuned")
    chosen = max(scores, key=lambda s: s[1])[0]
    held_out_report(held_out_scores(train, [chosen], folds)).write.mode("overwrite").parquet(f"{path}-held-out")
    scored = score_with(_between(samples, *PREDICT_BATCHES), best)
    return _report(scored, "predict", f"{path}-summary").unionByName(tuning)


def held_out_scores(train: DataFrame, grid: Sequence[float], folds: int) -> DataFrame:
    """Every training row scored, for each penalty, by the model of the other folds."""
    folded = train.select("features", "label", F.pmod(F.xxhash64("line"), F.lit(folds)).cast("int").alias("fold"))
    scored = None
    for penalty in grid:
        for fold in range(folds):
            rest = folded.where(F.col("fold") != fold)
            part = score_with(folded.where(F.col("fold") == fold), models.fit_binary(rest, reg=penalty, max_iter=50), 0.5)
            part = part.select(F.lit(float(penalty)).alias("penalty"), "fold", "label", "p", "prediction")
            scored = part if scored is None else scored.unionByName(part)
    return stored(scored, "held-out-scores")


def held_out_report(scored: DataFrame) -> DataFrame:
    """Rows, accuracy and mean log-likelihood of held-out scores, and the mean of the
    folds' AUC, for each penalty."""
    true_class = F.greatest(F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p")), F.lit(1e-300))
    rows = scored.groupBy("penalty").agg(
        F.count("*").alias("rows"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.avg(F.log(true_class)).alias("loglik"))
    auc_by_penalty = ev.auc(scored, ["penalty", "fold"]).groupBy("penalty").agg(F.avg("auc").alias("auc"))
    return rows.join(auc_by_penalty, "penalty").select("penalty", "rows", "auc", "accuracy", "loglik")


def tuned_model_report(spark: SparkSession, root: str, grid: Sequence[float] = (1e-5, 1e-4, 1e-3, 1e-2),
                       folds: int = 5) -> DataFrame:
    """Held-out AUC, accuracy and log-likelihood of every penalty tried in tuning, and
    which one is chosen. Each training row is scored by the model of the other folds."""
    train = stored(_between(accepted_samples(spark, root, keep_line=True), *TRAIN_BATCHES), "labelled-samples")
    report = stored(held_out_report(held_out_scores(train, grid, folds)), "tuning-report")
    best = report.orderBy(F.desc_nulls_last("auc"), "penalty").select("penalty").first()
    return report.withColumn("chosen", F.col("penalty") == F.lit(best[0] if best else None))


def model_roundtrip(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit as the sample-file job, save, load back and list the reloaded
    model's coefficients (feature -1 is the intercept)."""
    samples = accepted_samples(spark, root)
    model = models.fit_binary(_between(samples, *TRAIN_BATCHES), reg=REG, max_iter=100)
    path = models.save_model(model, model_path or fresh_path(spark, "roundtrip-model"))
    return models.coefficients(spark, models.load_model(path))


def fit_with_penalty(spark: SparkSession, root: str, penalty: str = "L1", mix: float = 0.5,
                     reg: float = REG) -> DataFrame:
    """Coefficients of the churn model fitted under a chosen penalty."""
    samples = accepted_samples(spark, root)
    model = models.fit_with_penalty(_between(samples, *TRAIN_BATCHES), penalty, mix, reg)
    return models.coefficients(spark, model)


def score_binary(spark: SparkSession, root: str, weights: Sequence[float] = DEFAULT_WEIGHTS,
                 intercept: float = DEFAULT_INTERCEPT, theta: float = THETA, threshold_on: int = 1) -> DataFrame:
    """Accepted sample rows scored with a given linear model."""
    return scoring.score_binary(accepted_samples(spark, root), weights, intercept, theta, threshold_on) \
        .select("batch", "features", "label", "p", "prediction")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Pooled confusion shares, recall, precision and accuracy of the scored samples."""
    return ev.binary_metrics(score_binary(spark, root))


def auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of the scored samples per batch, plus the pooled value (group '')."""
    scored = score_binary(spark, root)
    return ev.auc(scored.withColumnRenamed("batch", "group"), "group").unionByName(ev.auc(scored))


def evaluate_batches(spark: SparkSession, root: str, split: str = "predict") -> DataFrame:
    """Metrics of the given model on every sample batch."""
    return ev.evaluate_batches(score_binary(spark, root), "batch", split)


def metrics_by_period(spark: SparkSession, root: str, weights: Sequence[float] = DEFAULT_WEIGHTS,
                      intercept: float = DEFAULT_INTERCEPT, theta: float = THETA, target: str | None = None) -> DataFrame:
    """Metrics of the given model over every run of consecutive batches, to see how its
    quality changes with time.

    Counts of the scored rows are kept under ``target``, one folder a batch. A later run
    with the same model and folder scores the new batches only."""
    target = target or fresh_path(spark, "score-counts")
    score_counts.add_batches(
        accepted_samples(spark, root), lambda rows: scoring.score_binary(rows, weights, intercept, theta), target)
    return score_counts.period_metrics(spark, target)


def summarize_batches(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean and minimum of the per-batch metrics."""
    return ev.summarize_batches(evaluate_batches(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the scoring reports with the default model.

def _dot_sql(weights: Sequence[float], intercept: float, features: str = "features") -> str:
    terms = "0.0"
    for i, w in enumerate(weights):
        terms = f"({terms} + {features}[{i + 1}] * {float(w)!r})"
    return f"({float(intercept)!r} + {terms})"


_ACCEPTED_SQL = """
WITH src AS (
  SELECT batch, file_name, string_split(regexp_replace(line, '\\x01+$', ''), chr(1)) AS f
  FROM sample_lines
  WHERE batch <> '' AND NOT (starts_with(file_name, '.') OR starts_with(file_name, '_') OR ends_with(file_name, 'crc'))
),
sel AS (
  SELECT batch, f[-1] AS lab, len(f) AS n,
         [f[11], f[26], f[27], f[29], f[30], f[31], f[32], f[33], f[34], f[35], f[36], f[66]] AS picked
  FROM src
),
acc AS (
  SELECT batch,
         list_transform(picked, lambda x: CASE WHEN x = '\\N' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS features,
         CAST(lab AS INTEGER) AS label
  FROM sel
  WHERE n >= 66
    AND list_bool_and(list_transform(picked, lambda x:
          x = '\\N' OR regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')))
    AND lab IN ('0', '1')
),
scored AS (
  SELECT batch, features, label, p, CASE WHEN p > 0.4 THEN 1 ELSE 0 END AS prediction
  FROM (SELECT *, 1.0 / (1.0 + exp(-""" + _dot_sql(DEFAULT_WEIGHTS, DEFAULT_INTERCEPT) + """)) AS p FROM acc)
)"""

# Accepted sample rows scored with the default model.
SCORE_BINARY_SQL = _ACCEPTED_SQL + """
SELECT batch, features, label, p, prediction FROM scored"""

_METRICS = """
  count(*)::BIGINT AS rows,
  (count(*) FILTER (WHERE label = 1 AND prediction = 1))::DOUBLE / count(*) AS tp,
  (count(*) FILTER (WHERE label = 0 AND prediction = 1))::DOUBLE / count(*) AS fp,
  (count(*) FILTER (WHERE label = 1 AND prediction = 0))::DOUBLE / count(*) AS fn,
  (count(*) FILTER (WHERE label = 0 AND prediction = 0))::DOUBLE / count(*) AS tn,
  (count(*) FILTER (WHERE label = 1))::BIGINT AS positives,
  (count(*) FILTER (WHERE label = 0))::BIGINT AS negatives"""

_RATES = """
  CASE WHEN positives > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  tp + tn AS accuracy"""

# Pooled binary metrics of the scored samples.
BINARY_METRICS_SQL = _ACCEPTED_SQL + f""",
m AS (SELECT {_METRICS} FROM scored)
SELECT rows, tp, fp, fn, tn, positives, negatives, {_RATES} FROM m"""

_AUC = """
auc_pairs AS (
  SELECT a.g, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS u
  FROM grouped a JOIN grouped b ON a.g = b.g AND a.label = 1 AND b.label = 0
  GROUP BY a.g
),
auc_sizes AS (
  SELECT g, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn
  FROM grouped GROUP BY g
),
auc_out AS (
  SELECT s.g, CASE WHEN s.np > 0 AND s.nn > 0 THEN coalesce(u, 0) / (s.np * s.nn) END AS auc
  FROM auc_sizes s LEFT JOIN auc_pairs a ON a.g = s.g
)"""

# Exact AUC per batch and pooled (group '').
AUC_SQL = _ACCEPTED_SQL + """,
grouped AS (SELECT batch AS g, p, label FROM scored UNION ALL SELECT '' AS g, p, label FROM scored),""" + _AUC + """
SELECT g AS "group", auc FROM auc_out"""

# Per-batch metrics of the default model.
EVALUATE_BATCHES_SQL = _ACCEPTED_SQL + f""",
grouped AS (SELECT batch AS g, p, label FROM scored),{_AUC},
m AS (SELECT batch, {_METRICS} FROM scored GROUP BY batch)
SELECT 'predict' AS split, m.batch, rows, {_RATES}, a.auc
FROM m LEFT JOIN auc_out a ON a.g = m.batch"""

# Unweighted mean and minimum of the per-batch metrics.
SUMMARIZE_BATCHES_SQL = _ACCEPTED_SQL + f""",
m AS (SELECT batch, {_METRICS} FROM scored GROUP BY batch),
r AS (SELECT batch, {_RATES} FROM m)
SELECT 'predict' AS split, count(*)::BIGINT AS batches,
       avg(recall) AS mean_recall, min(recall) AS min_recall,
       avg(accuracy) AS mean_accuracy, min(accuracy) AS min_accuracy,
       avg(precision) AS mean_precision, min(precision) AS min_precision
FROM r"""
