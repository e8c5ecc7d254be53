"""Distance-based classification of window samples.

Training samples are the labelled window samples of the training range
(2016-03-01 to 2016-03-30) with their 7-day login series; queries are the
same rows unless a range is given, so a query may match itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions import sigmoid
from lapse.operators import neighbors, scoring, windows
from lapse.plans.daily import HORIZON, MIN_LEVEL, N_DAYS, TRAIN, window_panel
from lapse.plans.sqlparts import PANEL_CTE, active_exists, low_level_exists, windows_cte
from lapse.session import stored

# A fixed hand-set retained-versus-rest score over the 29 window features
# (level, then 7 days each of online seconds, logins, payments and amount);
# used where a report applies a given stage-one model instead of a fitted one.
DEFAULT_WINDOW_WEIGHTS = [0.01] + [0.0002] * 7 + [0.3] * 7 + [0.1] * 7 + [0.001] * 7
DEFAULT_WINDOW_INTERCEPT = -3.0


def labelled_windows(p: DataFrame, ranges: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Window samples of named ranges with their three-class label: ``range``,
    ``account_id``, ``window_start``, ``label``, ``series`` (logins) and ``features``."""
    found = windows.windows_of(p, ranges, N_DAYS, min_level=MIN_LEVEL, horizon=HORIZON)
    return windows.is_sample(found).select(
        "range", "account_id", "window_start", "label", F.col("login_cnt").alias("series"), windows.window_features().alias("features"))


def _train_and_queries(spark, root, start=None, end=None):
    train = stored(labelled_windows(window_panel(spark, root), {"train": TRAIN}), "window-samples")
    if start is None:
        return train, train
    end = end or TRAIN[1]
    return train, labelled_windows(window_panel(spark, root, start, end), {"query": (start, end)})


def nearest_neighbor(spark: SparkSession, root: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Exact 1-NN between lost and about-to-churn training samples."""
    train, queries = _train_and_queries(spark, root, start, end)
    return neighbors.nearest_neighbor(queries, train)


def approximate_nearest_neighbor(spark: SparkSession, root: str, probes: int = 4) -> DataFrame:
    """Approximate 1-NN between lost and about-to-churn training samples on
    the 29 continuous window features."""
    train, queries = _train_and_queries(spark, root)
    return neighbors.approximate_nearest_neighbor(queries, train, probes=probes)


def class_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean login series of each training class."""
    train, _ = _train_and_queries(spark, root)
    return neighbors.class_centroids(train)


def class_separation(spark: SparkSession, root: str) -> DataFrame:
    """Normalised pairwise distances between and within training classes."""
    train, _ = _train_and_queries(spark, root)
    return neighbors.class_separation(train)


def nearest_centroid(spark: SparkSession, root: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Classify window samples by the strictly nearest class centroid."""
    train, queries = _train_and_queries(spark, root, start, end)
    return neighbors.nearest_centroid(queries, neighbors.class_centroids(train))


def mean_distance_classify(spark: SparkSession, root: str, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Classify window samples by mean distance to each training class."""
    train, queries = _train_and_queries(spark, root, start, end)
    return neighbors.mean_distance_classify(queries, train)


def cascade_rows(queries: DataFrame, train: DataFrame, weights: Sequence[float], intercept: float,
                 theta: float = 0.4) -> DataFrame:
    """Two-stage prediction: rows whose ``1 - p(retained) > theta`` go to the
    nearest-neighbour split between lost and about to churn; the rest are
    predicted retained (2). Only stage-two rows meet the distance search."""
    p = sigmoid(scoring.margin("features", weights, intercept))
    staged = queries.withColumn("_p", p).withColumn("_stage2", F.lit(1.0) - F.col("_p") > theta)
    second = neighbors.nearest_neighbor(staged.filter("_stage2"), train).select(
        "account_id", "window_start", F.col("prediction").alias("_nn"))
    return staged.join(second, ["account_id", "window_start"], "left").select(
        "account_id", "window_start", "label",
        F.when(F.col("_stage2"), F.col("_nn")).otherwise(2).cast("int").alias("prediction"))


def cascade_classify(spark: SparkSession, root: str, weights: Sequence[float] = DEFAULT_WINDOW_WEIGHTS,
                     intercept: float = DEFAULT_WINDOW_INTERCEPT, theta: float = 0.4,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Cascade with a given stage-one model over a query range (default: the
    training range)."""
    train, queries = _train_and_queries(spark, root, start, end)
    return cascade_rows(queries, train, weights, intercept, theta)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LABELLED = "WITH " + PANEL_CTE + "," + windows_cte(*TRAIN) + f""",
lw AS (
  SELECT w.account_id, w.window_start, w.login_cnt AS series,
         list_transform(list_concat([w.role_level], w.online_dur, w.login_cnt, w.recharge_cnt, w.recharge),
                        lambda x: x::DOUBLE) AS features,
         CASE WHEN {active_exists('login_cnt', 0, 6)} AND {active_exists('login_cnt', 7, 13)} THEN 2
              WHEN {active_exists('login_cnt', 0, 6)} THEN 1 ELSE 0 END AS label
  FROM win w
  WHERE NOT {low_level_exists(*TRAIN)} AND len(list_filter(w.login_cnt, lambda x: x >= 0.9)) >= 2
),
tv AS (SELECT DISTINCT series::DOUBLE[] AS v, label FROM lw),
sizes AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM lw)"""

# Exact 1-NN between classes 0 and 1 on the login series.
NEAREST_NEIGHBOR_SQL = _LABELLED + """,
d AS (
  SELECT q.v,
         min(list_distance(q.v, t.v)) FILTER (WHERE t.label = 0) AS d0,
         min(list_distance(q.v, t.v)) FILTER (WHERE t.label = 1) AS d1
  FROM (SELECT DISTINCT series::DOUBLE[] AS v FROM lw) q CROSS JOIN tv t
  WHERE t.label IN (0, 1)
  GROUP BY q.v
)
SELECT l.account_id, l.window_start, l.label, d.d0, d.d1,
       CASE WHEN d.d0 < d.d1 THEN 0 WHEN d.d1 < d.d0 THEN 1
            WHEN (SELECT n0 FROM sizes) < (SELECT n1 FROM sizes) THEN 0 ELSE 1 END AS prediction
FROM lw l JOIN d ON d.v = l.series::DOUBLE[]"""

# Mean login series per training class.
CLASS_CENTROIDS_SQL = _LABELLED + """
SELECT label, count(*)::BIGINT AS samples,
       [avg(series[1]), avg(series[2]), avg(series[3]), avg(series[4]), avg(series[5]),
        avg(series[6]), avg(series[7])] AS center
FROM lw GROUP BY label"""

# Nearest strictly-least centroid.
NEAREST_CENTROID_SQL = _LABELLED + """,
c AS (
  SELECT label, [avg(series[1]), avg(series[2]), avg(series[3]), avg(series[4]), avg(series[5]),
                 avg(series[6]), avg(series[7])] AS center
  FROM lw GROUP BY label
),
d AS (
  SELECT l.account_id, l.window_start, l.label,
         coalesce((SELECT list_distance(l.series::DOUBLE[], center) FROM c WHERE c.label = 0), 'inf'::DOUBLE) AS d0,
         coalesce((SELECT list_distance(l.series::DOUBLE[], center) FROM c WHERE c.label = 1), 'inf'::DOUBLE) AS d1,
         coalesce((SELECT list_distance(l.series::DOUBLE[], center) FROM c WHERE c.label = 2), 'inf'::DOUBLE) AS d2
  FROM lw l
)
SELECT account_id, window_start, label,
       CASE WHEN d0 < d1 AND d0 < d2 THEN 0 WHEN d2 < d0 AND d2 < d1 THEN 2 ELSE 1 END AS prediction
FROM d"""

# Mean Euclidean distance to each training class; strictly least 0 or 2, else 1.
MEAN_DISTANCE_CLASSIFY_SQL = _LABELLED + """,
tc AS (SELECT series::DOUBLE[] AS v, label, count(*) AS n FROM lw GROUP BY ALL),
m AS (
  SELECT q.v,
         sum(list_distance(q.v, t.v) * t.n) FILTER (WHERE t.label = 0) / sum(t.n) FILTER (WHERE t.label = 0) AS m0,
         sum(list_distance(q.v, t.v) * t.n) FILTER (WHERE t.label = 1) / sum(t.n) FILTER (WHERE t.label = 1) AS m1,
         sum(list_distance(q.v, t.v) * t.n) FILTER (WHERE t.label = 2) / sum(t.n) FILTER (WHERE t.label = 2) AS m2
  FROM (SELECT DISTINCT series::DOUBLE[] AS v FROM lw) q CROSS JOIN tc t
  GROUP BY q.v
)
SELECT l.account_id, l.window_start, l.label,
       CASE WHEN coalesce(m0, 'inf'::DOUBLE) < coalesce(m1, 'inf'::DOUBLE) AND coalesce(m0, 'inf'::DOUBLE) < coalesce(m2, 'inf'::DOUBLE) THEN 0
            WHEN coalesce(m2, 'inf'::DOUBLE) < coalesce(m0, 'inf'::DOUBLE) AND coalesce(m2, 'inf'::DOUBLE) < coalesce(m1, 'inf'::DOUBLE) THEN 2
            ELSE 1 END AS prediction
FROM lw l JOIN m ON m.v = l.series::DOUBLE[]"""

# Min, mean and max of |a - b| / (|a|^2 + |b|^2) over ordered pairs of class i <= j.
CLASS_SEPARATION_SQL = _LABELLED + """,
tc AS (SELECT series::DOUBLE[] AS v, label, count(*) AS n FROM lw GROUP BY ALL),
pq AS (
  SELECT a.label AS class_a, b.label AS class_b, a.n * b.n AS w,
         CASE WHEN list_inner_product(a.v, a.v) + list_inner_product(b.v, b.v) = 0 THEN 0.0
              ELSE list_distance(a.v, b.v) / (list_inner_product(a.v, a.v) + list_inner_product(b.v, b.v)) END AS q
  FROM tc a JOIN tc b ON a.label <= b.label
)
SELECT class_a, class_b, sum(w)::BIGINT AS pairs, min(q) AS min_q, sum(q * w) / sum(w) AS mean_q, max(q) AS max_q
FROM pq GROUP BY class_a, class_b"""
