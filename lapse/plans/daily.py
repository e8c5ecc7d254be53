"""Reports over the daily activity table: cohorts, window features and labels.

Defaults follow the shipped configuration of the churn jobs: application
``100001``, training windows starting 2016-03-01 to 2016-03-30, evaluation
windows 2016-03-31 to 2016-04-04, a 7-day feature window, a 14-day label
horizon, an activity threshold of 0.5 and a minimum level of 25.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.operators import cohorts, labels, settling, windows
from lapse.plans.sqlparts import (
    DEDUPED_DAYS_CTE,
    PANEL_CTE,
    active_exists,
    low_level_exists,
    slot_list,
    windows_cte,
)
from lapse.session import read_table

TRAIN = ("2016-03-01", "2016-03-30")
EVAL = ("2016-03-31", "2016-04-04")
N_DAYS = 7
HORIZON = 14
MIN_LEVEL = 25


def days_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_days")


def panel(spark: SparkSession, root: str, app_id: str = "100001", start: str | None = None,
          end: str | None = None) -> DataFrame:
    """The decoded daily panel of one application, as a lazy plan."""
    return cohorts.account_panel(days_table(spark, root), app_id, start, end)


def window_panel(spark: SparkSession, root: str, start: str = TRAIN[0], end: str = TRAIN[1],
                 n_days: int = N_DAYS, horizon: int = HORIZON) -> DataFrame:
    """The panel days that ``n_days`` windows starting in ``[start, end]`` and their
    label horizons read."""
    last = (_dt.date.fromisoformat(end) + _dt.timedelta(days=n_days + horizon - 1)).isoformat()
    return panel(spark, root, start=start, end=last)


def select_app(spark: SparkSession, root: str, app_id: str = "100001") -> DataFrame:
    """Daily rows of one application, matched exactly."""
    return cohorts.select_app(days_table(spark, root), app_id)


def tenure_days(spark: SparkSession, root: str) -> DataFrame:
    """Tenure in days per distinct account, day and first-login text."""
    return cohorts.first_login_tenure(days_table(spark, root))


def dedupe_account_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per account and day, the latest delivery winning."""
    return cohorts.dedupe_account_days(days_table(spark, root))


def series_windows(spark: SparkSession, root: str, metric: str = "login_cnt", n_days: int = N_DAYS,
                   start: str = TRAIN[0], end: str = TRAIN[1]) -> DataFrame:
    """N-day vectors of one metric per window start and account."""
    return windows.series_windows(panel(spark, root, start=start), metric, n_days, start, end)


def multi_metric_windows(spark: SparkSession, root: str, n_days: int = N_DAYS,
                         start: str = TRAIN[0], end: str = TRAIN[1]) -> DataFrame:
    """Window feature rows: level, then online time, logins, payments, amount."""
    return windows.multi_metric_windows(panel(spark, root, start=start), n_days, start, end)


def exclude_low_level(spark: SparkSession, root: str, n_days: int = N_DAYS, start: str = TRAIN[0],
                      end: str = TRAIN[1], min_level: int = MIN_LEVEL) -> DataFrame:
    """Window keys that survive the look-back low-level rule."""
    found = windows.windows_of(window_panel(spark, root, start, end, n_days), {"": (start, end)}, n_days, min_level=min_level)
    return found.where("not low_level").select("account_id", "window_start")


def window_samples(spark: SparkSession, root: str, n_days: int = N_DAYS, start: str = TRAIN[0],
                   end: str = TRAIN[1], min_level: int = MIN_LEVEL) -> DataFrame:
    """Window samples of established, active players."""
    return windows.window_samples(window_panel(spark, root, start, end, n_days), n_days, start, end, min_level)


def _labelled(spark, root, start, end, literal=False):
    offsets = labels.literal_offsets(N_DAYS, HORIZON) if literal else {}
    return windows.is_sample(windows.windows_of(
        window_panel(spark, root, start, end), {"": (start, end)}, N_DAYS, min_level=MIN_LEVEL, horizon=HORIZON, **offsets))


def horizon_labels(spark: SparkSession, root: str, start: str = TRAIN[0], end: str = TRAIN[1]) -> DataFrame:
    """Lost / about to churn / retained labels of the window samples."""
    return _labelled(spark, root, start, end).select("account_id", "window_start", "label")


def horizon_labels_literal(spark: SparkSession, root: str, start: str = TRAIN[0],
                           end: str = TRAIN[1]) -> DataFrame:
    """The window labels under the fixed slot-offset preset of
    ``labels.literal_offsets`` (online time late, logins early)."""
    return _labelled(spark, root, start, end, literal=True).select("account_id", "window_start", "label")


def class_distribution(spark: SparkSession, root: str, start: str = TRAIN[0], end: str = TRAIN[1]) -> DataFrame:
    """Labelled window samples per window start and class, absent accounts apart."""
    return _labelled(spark, root, start, end).groupBy("window_start", "label").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if("absent").alias("absent"))


def label_settling(spark: SparkSession, root: str, start: str = TRAIN[0], end: str = TRAIN[1],
                   delays: int = 21) -> DataFrame:
    """Window samples whose label was still another one some days after its horizon,
    before late deliveries had come in; from where ``changed`` stays near 0, labels are
    safe to train on."""
    return settling.label_changes(horizon_labels(spark, root, start, end), days_table(spark, root), start, end, delays, N_DAYS, HORIZON)


def label_drift(spark: SparkSession, root: str, start: str = TRAIN[0], end: str = TRAIN[1]) -> DataFrame:
    """Per window start and class (all three listed, 0 when empty): samples,
    the class's share of the window start's samples, and the share of that
    window start's samples whose account has no row in the horizon. A label
    day loaded late or missing shows up as a jump in the lost and absent
    shares of the window starts whose horizon covers it."""
    dist = class_distribution(spark, root, start, end)
    grid = dist.select("window_start").distinct().select(
        "window_start", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("label"))
    filled = grid.join(dist, ["window_start", "label"], "left").select(
        "window_start", "label",
        F.coalesce("samples", F.lit(0).cast("bigint")).alias("samples"),
        F.coalesce("absent", F.lit(0).cast("bigint")).alias("absent"))
    by_start = Window.partitionBy("window_start")
    total = F.sum("samples").over(by_start)
    return filled.select(
        "window_start", "label", "samples",
        (F.col("samples") / total).alias("share"),
        (F.sum("absent").over(by_start) / total).alias("absent_share"))


def window_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Window samples after each selection step, for both ranges."""
    steps = ["windows", "level_ok", "active_ok", "lost", "may", "retained"]
    found = windows.windows_of(window_panel(spark, root, TRAIN[0], EVAL[1]), {"train": TRAIN, "eval": EVAL}, N_DAYS, min_level=MIN_LEVEL)
    sample = ~F.col("low_level") & (F.col("active_days") >= 2)
    counts = found.groupBy("range").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(~F.col("low_level")).alias("level_ok"), F.count_if(sample).alias("active_ok"),
        *[F.count_if(sample & (F.col("label") == c)).alias(s) for c, s in enumerate(("lost", "may", "retained"))])
    both = spark.createDataFrame([("train",), ("eval",)], "range string").join(counts, "range", "left").na.fill(0)
    return both.unpivot("range", steps, "step", "samples")


def quantized_series_windows(spark: SparkSession, root: str, metric: str = "online_dur", step: int = 300,
                             n_days: int = N_DAYS, start: str = TRAIN[0], end: str = TRAIN[1],
                             min_level: int = MIN_LEVEL, horizon: int = HORIZON) -> DataFrame:
    """Quantised single-metric window vectors with their three-class labels."""
    return quantized_samples(window_panel(spark, root, start, end, n_days, horizon), metric, step, n_days, start, end,
                             min_level, horizon)


def quantized_samples(p: DataFrame, metric: str = "online_dur", step: int = 300, n_days: int = N_DAYS,
                      start: str = TRAIN[0], end: str = TRAIN[1], min_level: int = MIN_LEVEL,
                      horizon: int = HORIZON) -> DataFrame:
    """Quantised window samples of a given panel, labelled on the quantised metric."""
    return quantized_samples_of_ranges(p, {"": (start, end)}, metric, step, n_days, min_level, horizon).drop("range")


def quantized_samples_of_ranges(p: DataFrame, ranges: dict[str, tuple[str, str]], metric: str = "online_dur",
                                step: int = 300, n_days: int = N_DAYS, min_level: int = MIN_LEVEL,
                                horizon: int = HORIZON) -> DataFrame:
    """As ``quantized_samples``, for several named ranges at once, with their ``range``."""
    found = windows.windows_of(windows.quantized_panel(p, metric, step), ranges, n_days, [metric], min_level,
                               F.col(metric) != 0, horizon, metric=metric)
    return windows.is_sample(found).select("range", "account_id", "window_start", F.col(metric).alias("series"), "label")


def trailing_counters(spark: SparkSession, root: str, end: str = "2016-05-16") -> DataFrame:
    """Trailing login and active-day counters derived from the daily rows."""
    return windows.trailing_counters(panel(spark, root), end)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.

# Daily rows of application 100001.
SELECT_APP_SQL = "SELECT * FROM player_days WHERE app_id = '100001'"

# Tenure per distinct account, day and first-login text.
TENURE_DAYS_SQL = """
SELECT account_id, dt, first_login_text, first_login_date,
       (dt - first_login_date + 1)::INTEGER AS tenure
FROM (
  SELECT DISTINCT account_id, dt, attrs['first_login_date'] AS first_login_text,
         CASE WHEN regexp_full_match(attrs['first_login_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(attrs['first_login_date'] AS DATE) END AS first_login_date
  FROM player_days
)"""

# One row per account and day, latest delivery first.
DEDUPE_ACCOUNT_DAYS_SQL = "WITH " + DEDUPED_DAYS_CTE + """
SELECT account_id, dt, app_id, device_id, mac, attrs, role_level, login_cnt, online_dur,
       recharge_cnt, recharge, loaded_at, copies
FROM deduped"""

# N-day login vectors per window start and account.
SERIES_WINDOWS_SQL = "WITH " + PANEL_CTE + f""",
x AS (
  SELECT p.account_id, p.login_cnt, (p.dt - s.i::INTEGER) AS window_start, s.i AS slot
  FROM panel p CROSS JOIN range(0, 7) s(i)
)
SELECT account_id, window_start, {slot_list('login_cnt', 7)} AS series
FROM x WHERE window_start BETWEEN DATE '2016-03-01' AND DATE '2016-03-30'
GROUP BY account_id, window_start"""

# Multi-metric window rows.
MULTI_METRIC_WINDOWS_SQL = "WITH " + PANEL_CTE + "," + windows_cte(*TRAIN) + """
SELECT account_id, window_start, role_level, online_dur, login_cnt, recharge_cnt, recharge,
       list_transform(list_concat([role_level], online_dur, login_cnt, recharge_cnt, recharge),
                      lambda x: x::DOUBLE) AS features
FROM win"""

# Window keys surviving the look-back low-level rule.
EXCLUDE_LOW_LEVEL_SQL = "WITH " + PANEL_CTE + "," + windows_cte(*TRAIN) + f"""
SELECT w.account_id, w.window_start FROM win w
WHERE NOT {low_level_exists(*TRAIN)}"""

_SAMPLES_WHERE = f"""NOT {low_level_exists(*TRAIN)}
  AND len(list_filter(w.login_cnt, lambda x: x >= 0.9)) >= 2"""

# Window samples of established, active players.
WINDOW_SAMPLES_SQL = "WITH " + PANEL_CTE + "," + windows_cte(*TRAIN) + f"""
SELECT w.account_id, w.window_start, w.role_level, w.online_dur, w.login_cnt, w.recharge_cnt,
       w.recharge,
       list_transform(list_concat([w.role_level], w.online_dur, w.login_cnt, w.recharge_cnt, w.recharge),
                      lambda x: x::DOUBLE) AS features
FROM win w WHERE {_SAMPLES_WHERE}"""


def _label_sql(early: str, late: str, extra: str = "") -> str:
    return "WITH " + PANEL_CTE + "," + windows_cte(*TRAIN) + f""",
lab AS (
  SELECT w.account_id, w.window_start,
         CASE WHEN {early} AND {late} THEN 2 WHEN {early} THEN 1 ELSE 0 END AS label{extra}
  FROM win w WHERE {_SAMPLES_WHERE}
)"""


# Three-class window labels from the two weeks after the window.
HORIZON_LABELS_SQL = _label_sql(active_exists("login_cnt", 0, 6), active_exists("login_cnt", 7, 13)) + """
SELECT account_id, window_start, label FROM lab"""

# The same labels under the literal offsets: early = online time in week two,
# late = logins in week one.
HORIZON_LABELS_LITERAL_SQL = _label_sql(active_exists("online_dur", 7, 13),
                                        active_exists("login_cnt", 0, 6)) + """
SELECT account_id, window_start, label FROM lab"""

# Labelled window samples per window start and class.
CLASS_DISTRIBUTION_SQL = _label_sql(
    active_exists("login_cnt", 0, 6), active_exists("login_cnt", 7, 13),
    """,
         NOT EXISTS (SELECT 1 FROM panel q WHERE q.account_id = w.account_id
                     AND q.dt BETWEEN w.window_start + 7 AND w.window_start + 20) AS absent""",
) + """
SELECT window_start, label, count(*)::BIGINT AS samples, count(*) FILTER (WHERE absent)::BIGINT AS absent
FROM lab GROUP BY window_start, label"""

# Labels as they stood k days after the horizon, from a panel rebuilt for every cut-off day.
LABEL_SETTLING_SQL = f"""
WITH final AS ({HORIZON_LABELS_SQL}),
cuts AS (SELECT CAST(unnest(generate_series(DATE '2016-03-22', DATE '2016-05-10', INTERVAL 1 DAY)) AS DATE) AS cut),
versions AS (
  SELECT c.cut, p.account_id, p.dt, p.app_id, coalesce(p.login_cnt, 0) AS login_cnt,
         row_number() OVER (PARTITION BY c.cut, p.account_id, p.dt ORDER BY
           loaded_at DESC NULLS LAST, login_cnt DESC NULLS LAST, online_dur DESC NULLS LAST,
           recharge_cnt DESC NULLS LAST, recharge DESC NULLS LAST, role_level DESC NULLS LAST,
           device_id DESC NULLS LAST, mac DESC NULLS LAST) AS rn
  FROM cuts c JOIN player_days p ON p.user_type = 'account' AND p.loaded_at < c.cut::TIMESTAMP
),
active AS (SELECT cut, account_id, dt FROM versions WHERE rn = 1 AND app_id = '100001' AND login_cnt > 0.5),
then_known AS (
  SELECT f.account_id, f.window_start, f.label, k.delay::INTEGER AS delay,
         coalesce(bool_or(a.dt <= f.window_start + 13), false) AS early, coalesce(bool_or(a.dt >= f.window_start + 14), false) AS late
  FROM final f CROSS JOIN range(1, 22) k(delay)
  LEFT JOIN active a ON a.account_id = f.account_id AND a.cut = f.window_start + 20 + k.delay::INTEGER
                    AND a.dt BETWEEN f.window_start + 7 AND f.window_start + 20
  GROUP BY ALL
)
SELECT window_start, delay, count(*)::BIGINT AS samples,
       count(*) FILTER (WHERE label <> CASE WHEN early AND late THEN 2 WHEN early THEN 1 ELSE 0 END)::BIGINT AS changed
FROM then_known GROUP BY window_start, delay"""

# Class shares per window start, every class listed, from the distribution above.
LABEL_DRIFT_SQL = f"""
WITH dist AS ({CLASS_DISTRIBUTION_SQL}),
grid AS (SELECT s.window_start, l.label FROM (SELECT DISTINCT window_start FROM dist) s,
         (VALUES (0), (1), (2)) AS l(label)),
filled AS (
  SELECT g.window_start, g.label, coalesce(d.samples, 0)::BIGINT AS samples,
         coalesce(d.absent, 0)::BIGINT AS absent
  FROM grid g LEFT JOIN dist d ON d.window_start = g.window_start AND d.label = g.label)
SELECT window_start, label, samples,
       samples / sum(samples) OVER (PARTITION BY window_start) AS share,
       sum(absent) OVER (PARTITION BY window_start) / sum(samples) OVER (PARTITION BY window_start)
         AS absent_share
FROM filled"""


def _funnel_sql(name: str, start: str, end: str) -> str:
    early = active_exists("login_cnt", 0, 6)
    late = active_exists("login_cnt", 7, 13)
    return f"""
SELECT '{name}' AS range, step, samples FROM (
  WITH {PANEL_CTE.strip()}, {windows_cte(start, end, name='win').strip()},
  lvl AS (SELECT w.* FROM win w WHERE NOT {low_level_exists(start, end)}),
  act AS (SELECT w.* FROM lvl w WHERE len(list_filter(w.login_cnt, lambda x: x >= 0.9)) >= 2),
  lab AS (SELECT CASE WHEN {early} AND {late} THEN 2 WHEN {early} THEN 1 ELSE 0 END AS label
          FROM act w)
  SELECT 'windows' AS step, (SELECT count(*) FROM win)::BIGINT AS samples
  UNION ALL SELECT 'level_ok', (SELECT count(*) FROM lvl)::BIGINT
  UNION ALL SELECT 'active_ok', (SELECT count(*) FROM act)::BIGINT
  UNION ALL SELECT 'lost', (SELECT count(*) FROM lab WHERE label = 0)::BIGINT
  UNION ALL SELECT 'may', (SELECT count(*) FROM lab WHERE label = 1)::BIGINT
  UNION ALL SELECT 'retained', (SELECT count(*) FROM lab WHERE label = 2)::BIGINT
)"""


# Window samples after each selection step, for the training and evaluation ranges.
WINDOW_FUNNEL_SQL = _funnel_sql("train", *TRAIN) + "\nUNION ALL\n" + _funnel_sql("eval", *EVAL)

# Quantised online-time window vectors (div 300) with their labels on the quantised metric.
QUANTIZED_SERIES_WINDOWS_SQL = "WITH " + PANEL_CTE + f""",
qp AS (SELECT * REPLACE (CAST(trunc(online_dur / 300) AS BIGINT) AS online_dur) FROM panel),
x AS (
  SELECT p.account_id, p.online_dur, (p.dt - s.i::INTEGER) AS window_start, s.i AS slot
  FROM qp p CROSS JOIN range(0, 7) s(i)
),
win AS (
  SELECT account_id, window_start, {slot_list('online_dur', 7)} AS series
  FROM x WHERE window_start BETWEEN DATE '2016-03-01' AND DATE '2016-03-30'
  GROUP BY account_id, window_start
)
SELECT w.account_id, w.window_start, w.series,
       CASE WHEN {active_exists('online_dur', 0, 6, panel='qp')} AND {active_exists('online_dur', 7, 13, panel='qp')} THEN 2
            WHEN {active_exists('online_dur', 0, 6, panel='qp')} THEN 1 ELSE 0 END AS label
FROM win w
WHERE NOT {low_level_exists(*TRAIN, panel='qp')}
  AND len(list_filter(w.series, lambda x: x <> 0)) >= 2"""

_SPANS = [1, 2, 3, 4, 5, 6, 7, 14, 30]

# Trailing login counts and active-day counts per account and calendar day.
TRAILING_COUNTERS_SQL = "WITH " + PANEL_CTE + f""",
cal AS (
  SELECT account_id, CAST(unnest(generate_series(min(dt), DATE '2016-05-16', INTERVAL 1 DAY)) AS DATE) AS dt
  FROM panel GROUP BY account_id
),
sums AS (
  SELECT c.account_id, c.dt,
         {', '.join(f"coalesce(sum(q.login_cnt) FILTER (WHERE q.dt > c.dt - {k}), 0)::BIGINT AS l{k}" for k in _SPANS)},
         {', '.join(f"(count(*) FILTER (WHERE q.dt > c.dt - {k} AND q.login_cnt > 0))::BIGINT AS d{k}" for k in _SPANS)}
  FROM cal c LEFT JOIN panel q ON q.account_id = c.account_id AND q.dt BETWEEN c.dt - 29 AND c.dt
  GROUP BY c.account_id, c.dt
),
lvl AS (
  SELECT c.account_id, c.dt, arg_max(q.role_level, q.dt) AS role_level
  FROM cal c JOIN panel q ON q.account_id = c.account_id AND q.dt <= c.dt
  GROUP BY c.account_id, c.dt
)
SELECT s.account_id, s.dt, l.role_level,
       MAP([{', '.join(str(k) for k in _SPANS)}], [{', '.join(f'l{k}' for k in _SPANS)}]) AS login_cnt,
       MAP([{', '.join(str(k) for k in _SPANS)}], [{', '.join(f'd{k}' for k in _SPANS)}]) AS daycnt
FROM sums s LEFT JOIN lvl l ON l.account_id = s.account_id AND l.dt = s.dt"""
