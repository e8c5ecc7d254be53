"""Behaviour clusters of quantised online-time windows, per class.

Samples are the quantised window series (online seconds div 300 over 7 days)
of established, active players, labelled lost / about to churn / retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import clustering as cl
from lapse.operators.evaluation import confusion_matrix
from lapse.plans.daily import EVAL, HORIZON, N_DAYS, TRAIN, days_table, quantized_samples, quantized_samples_of_ranges, window_panel
from lapse.plans.sqlparts import PANEL_CTE, active_exists, low_level_exists, slot_list
from lapse.session import fresh_path, stored
from lapse.sources.exports import export_class_vectors as write_class_vectors
from lapse.sources.exports import read_class_vectors
from lapse.sources.warehouse import require_days

# Fixed centres per class (light, moderate and heavy daily play in units of
# 300 s; lost players play least and fade out, retained ones play most) for
# reports that profile or classify samples against given centres.
DEFAULT_CENTRES = {
    0: [[2.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0], [4.0, 3.0, 2.0, 1.0, 1.0, 0.0, 0.0], [8.0, 6.0, 4.0, 3.0, 2.0, 1.0, 0.0]],
    1: [[1.0] * 7, [3.0] * 7, [7.0] * 7],
    2: [[2.0] * 7, [6.0] * 7, [12.0] * 7],
}
SEED = 7


def samples(spark: SparkSession, root: str, start: str = TRAIN[0], end: str = TRAIN[1]) -> DataFrame:
    return quantized_samples(window_panel(spark, root, start, end), start=start, end=end)


def cluster_profiles(spark: SparkSession, root: str, centres=None) -> DataFrame:
    """Size, mean and spread of every cluster of the given centres."""
    return cl.cluster_profiles(samples(spark, root), centres or DEFAULT_CENTRES)


def average_radius(spark: SparkSession, root: str, centres=None) -> DataFrame:
    """Size-weighted average cluster radius per class."""
    return cl.average_radius(cluster_profiles(spark, root, centres))


def flag_rare_clusters(spark: SparkSession, root: str, rho: float = 0.1, centres=None) -> DataFrame:
    """Clusters holding too small a share of their class."""
    return cl.flag_rare_clusters(cluster_profiles(spark, root, centres), rho)


def cluster_classify(spark: SparkSession, root: str, centres=None, rho: float = 0.0,
                     normalize: bool = True) -> DataFrame:
    """Soft-membership classification against the given centres."""
    centres = centres or DEFAULT_CENTRES
    s = stored(samples(spark, root), "quantized-samples")
    rare = cl.rare_map(cl.flag_rare_clusters(cl.cluster_profiles(s, centres), rho))
    return cl.cluster_classify(s, centres, rare, normalize).select(
        "account_id", "window_start", "label", "prediction")


def radius_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Average radius per class for k = 2..9."""
    return cl.radius_sweep(samples(spark, root), range(2, 10), SEED)


def fitted_clusters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Size, share, centre and spread of the clusters fitted in each class, with the
    class's average radius."""
    train = stored(samples(spark, root), "quantized-samples")
    return _cluster_report(stored(cl.cluster_profiles(train, cl.fit_class_kmeans(train, k, SEED)), "cluster-profiles"))


def _cluster_report(profiles: DataFrame) -> DataFrame:
    shares = cl.flag_rare_clusters(profiles, 0.0).select("label", "cluster", "share")
    return (
        profiles.where("n > 0").join(shares, ["label", "cluster"]).join(cl.average_radius(profiles), "label")
        .select("label", "cluster", "n", "share", "center", "radius", "avg_radius")
    )


def cluster_job(spark: SparkSession, root: str, k: int = 3, rho: float = 0.0,
                report_path: str | None = None) -> DataFrame:
    """Fit k-means per class on the training range, flag rare clusters, and
    classify training and evaluation samples; pooled confusion matrices.

    The fitted clusters are written as a table of their own to ``report_path``.
    A needed day without rows stops the job, as it would look like churn."""
    require_days(days_table(spark, root), TRAIN[0], EVAL[1], N_DAYS + HORIZON - 1)
    p = window_panel(spark, root, TRAIN[0], EVAL[1])
    both = stored(quantized_samples_of_ranges(p, {"train": TRAIN, "eval": EVAL}), "quantized-samples")
    train = both.where("range = 'train'")
    centres = cl.fit_class_kmeans(train, k, SEED)
    profiles = stored(cl.cluster_profiles(train, centres), "cluster-profiles")
    _cluster_report(profiles).write.parquet(report_path or fresh_path(spark, "fitted-clusters"))
    rare = cl.rare_map(cl.flag_rare_clusters(profiles, rho))
    return confusion_matrix(cl.cluster_classify(both, centres, rare), "range")


def export_class_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Write the training samples as text, one output per class, and read
    the written lines back."""
    target = fresh_path(spark, "class-vectors")
    write_class_vectors(samples(spark, root), target)
    return read_class_vectors(spark, target)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with the default centres.

_SAMPLES = "WITH " + PANEL_CTE + f""",
qp AS (SELECT * REPLACE (CAST(trunc(online_dur / 300) AS BIGINT) AS online_dur) FROM panel),
x AS (
  SELECT p.account_id, p.online_dur, (p.dt - s.i::INTEGER) AS window_start, s.i AS slot
  FROM qp p CROSS JOIN range(0, 7) s(i)
),
win AS (
  SELECT account_id, window_start, {slot_list('online_dur', 7)} AS series
  FROM x WHERE window_start BETWEEN DATE '2016-03-01' AND DATE '2016-03-30'
  GROUP BY account_id, window_start
),
qs AS (
  SELECT w.account_id, w.window_start, w.series::DOUBLE[] AS series,
         CASE WHEN {active_exists('online_dur', 0, 6, panel='qp')} AND {active_exists('online_dur', 7, 13, panel='qp')} THEN 2
              WHEN {active_exists('online_dur', 0, 6, panel='qp')} THEN 1 ELSE 0 END AS label
  FROM win w
  WHERE NOT {low_level_exists(*TRAIN, panel='qp')} AND len(list_filter(w.series, lambda x: x <> 0)) >= 2
),
cent AS (
  SELECT * FROM (VALUES
    {', '.join(f"({c}, {i}, {v!r}::DOUBLE[])" for c, vs in DEFAULT_CENTRES.items() for i, v in enumerate(vs))}
  ) t(label, cluster, center)
),
asg AS (
  SELECT q.*, arg_min(c.cluster, (list_distance(q.series, c.center), c.cluster)) AS cluster
  FROM qs q JOIN cent c ON c.label = q.label
  GROUP BY ALL
),
prof AS (
  SELECT c.label, c.cluster, count(a.series)::BIGINT AS n,
         CASE WHEN count(a.series) > 0 THEN [{', '.join(f'avg(a.series[{i}])' for i in range(1, 8))}] END AS center,
         CASE WHEN count(a.series) > 0 THEN [{', '.join(f'stddev_pop(a.series[{i}])' for i in range(1, 8))}] END AS radius
  FROM cent c LEFT JOIN asg a ON a.label = c.label AND a.cluster = c.cluster
  GROUP BY c.label, c.cluster
)"""

# Cluster sizes, member means and spreads against the default centres.
CLUSTER_PROFILES_SQL = _SAMPLES + """
SELECT label, cluster, n, center, radius FROM prof"""

# Size-weighted average radius per class.
AVERAGE_RADIUS_SQL = _SAMPLES + """
SELECT label, sum(n * sqrt(list_inner_product(radius, radius))) / sum(n) AS avg_radius
FROM prof WHERE n > 0 GROUP BY label"""

# Rare clusters with rho = 0.1.
FLAG_RARE_CLUSTERS_SQL = _SAMPLES + """,
live AS (SELECT * FROM prof WHERE n > 0),
tot AS (SELECT label, sum(n) AS t, count(*) AS k FROM live GROUP BY label)
SELECT l.label, l.cluster, l.n / t.t AS share, l.n / t.t < 0.1 / t.k AS rare
FROM live l JOIN tot t ON t.label = l.label"""
