"""Reports over the account snapshot table: validation, funnels, features, labels.

Defaults follow the shipped configuration of the snapshot jobs: application
``100001`` (``1024appid`` for the exported churn samples), sample days
2016-03-01 to 2016-04-04, a 14-day horizon for the binary labels and a 30-day
horizon for the three-class labels.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions import metric_value
from lapse.operators import cohorts, labels
from lapse.sources import snapshots as snap
from lapse.plans.daily import panel
from lapse.plans.sqlparts import PANEL_CTE
from lapse.session import fresh_path, read_table
from lapse.sources.warehouse import day_coverage, read_rebuilt_days, store_rebuilt_days

SAMPLE_RANGE = ("2016-03-01", "2016-04-04")
SNAPSHOT_SPANS = [1, 2, 3, 4, 5, 6, 7, 14]


def snapshots_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_snapshots")


def decode_snapshot_metrics(spark: SparkSession, root: str, min_keys: int = 60) -> DataFrame:
    """Snapshot counters as integers, with key count, tenure and reject reason."""
    return snap.decode_snapshot_metrics(snapshots_table(spark, root), min_keys).select(*snap.DECODED_COLUMNS)


def snapshot_audit(spark: SparkSession, root: str, min_keys: int = 60) -> DataFrame:
    """Rows read, accepted and rejected by reason, per snapshot day."""
    return snap.snapshot_audit(snapshots_table(spark, root), min_keys)


def eligibility_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows lost to each retention-model rule, per day."""
    return cohorts.eligibility_funnel(snapshots_table(spark, root), *SAMPLE_RANGE)


def three_state_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows lost to each three-class-model rule, per day."""
    return cohorts.three_state_funnel(snapshots_table(spark, root), *SAMPLE_RANGE)


# The counters of the snapshot feature vector, in vector order: level, logins
# over 1..7 and 14 days, active days over the same spans (tenure follows).
FEATURE_KEYS = ["role_level"] + [f"last{k}_login_cnt" for k in SNAPSHOT_SPANS] + \
    [f"last{k}_login_daycnt" for k in SNAPSHOT_SPANS]


def feature_vector(metrics_int: str = "metrics_int", tenure: str = "tenure"):
    """The 18-value snapshot layout: level, logins over 1..7 and 14 days,
    active days over the same spans, then tenure; as doubles, unscaled."""
    return F.array(*[metric_value(metrics_int, k).cast("double") for k in FEATURE_KEYS],
                   F.col(tenure).cast("double"))


def listed_feature_vector(counters: str = "counters", tenure: str = "tenure"):
    """``feature_vector`` of an array that begins with the counters of ``FEATURE_KEYS``."""
    values = (F.coalesce(F.get(counters, F.lit(i)), F.lit(0).cast("bigint")) for i in range(len(FEATURE_KEYS)))
    return F.array(*(v.cast("double") for v in values), F.col(tenure).cast("double"))


def snapshot_features(spark: SparkSession, root: str, min_keys: int = 60,
                      start: str | None = None, end: str | None = None) -> DataFrame:
    """One 18-value feature vector per accepted snapshot (account, day)."""
    rows = cohorts.snapshot_rows(snapshots_table(spark, root), min_keys=min_keys, start=start, end=end,
                                 keys=FEATURE_KEYS)
    return rows.select("account_id", "dt", feature_vector().alias("features"))


def retention_labels(spark: SparkSession, root: str, start: str = SAMPLE_RANGE[0],
                     end: str = SAMPLE_RANGE[1]) -> DataFrame:
    """1 = retained 14 days later; absent accounts dropped."""
    return labels.retention_labels(snapshots_table(spark, root), start, end)


def churn_labels(spark: SparkSession, root: str, start: str = SAMPLE_RANGE[0],
                 end: str = SAMPLE_RANGE[1]) -> DataFrame:
    """1 = churned 14 days later; absent accounts count as churned."""
    return labels.churn_labels(snapshots_table(spark, root), start, end)


def three_state_labels(spark: SparkSession, root: str, start: str = SAMPLE_RANGE[0],
                       end: str = SAMPLE_RANGE[1]) -> DataFrame:
    """Lost / about to churn / retained from the 30-day activity split a month later."""
    return labels.three_state_labels(snapshots_table(spark, root), start, end)


def day_coverage_check(spark: SparkSession, root: str, table: str = "player_snapshots",
                       start: str = SAMPLE_RANGE[0], end: str = SAMPLE_RANGE[1],
                       horizon: int = 14) -> DataFrame:
    """Feature and label days a job needs, and whether the table has rows on them."""
    return day_coverage(read_table(spark, root, table), start, end, horizon)


def backfill_snapshot_days(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the snapshot days that were never exported and store them as full rows, one
    folder a day, under ``target``.

    Days that the folder already has stay as they are, so a rerun adds nothing twice and
    one that was stopped goes on. Returns the rebuilt days' counters."""
    table = snapshots_table(spark, root)
    target = target or fresh_path(spark, "rebuilt-snapshots")
    store_rebuilt_days(table, panel(spark, root), target)
    return read_rebuilt_days(spark, target).select(
        "account_id", "dt", F.try_element_at("attrs", F.lit("first_login_date")).alias("first_login_date"), "metrics")


def _shift(d: str, days: int) -> str:
    return (_dt.date.fromisoformat(d) + _dt.timedelta(days=days)).isoformat()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.

DECODE_SNAPSHOT_METRICS_SQL = snap.DECODE_SNAPSHOT_METRICS_SQL
SNAPSHOT_AUDIT_SQL = snap.SNAPSHOT_AUDIT_SQL

_DECODED = r"""
decoded AS (
  SELECT *, (dt - first_login_date + 1)::INTEGER AS tenure FROM (
    SELECT s.*,
           (4 + cardinality(attrs) + cardinality(metrics))::INTEGER AS key_count,
           CASE WHEN regexp_full_match(attrs['first_login_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(attrs['first_login_date'] AS DATE) END AS first_login_date
    FROM player_snapshots s
  )
)"""


def _m(key: str, src: str = "metrics") -> str:
    """Integer value of a counter; '\\N' or absent is 0, non-integer text is 0."""
    return (f"coalesce(CASE WHEN {src}['{key}'] = '\\N' THEN 0 "
            f"WHEN regexp_full_match({src}['{key}'], '[+-]?[0-9]+') THEN TRY_CAST({src}['{key}'] AS BIGINT) END, 0)")


def _funnel_sql(rules: list[tuple[str, str]]) -> str:
    case = "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in rules) + " ELSE 'eligible' END"
    names = [n for n, _ in rules] + ["eligible"]
    cols = ", ".join(f"count(*) FILTER (WHERE o = '{n}')::BIGINT AS {n}" for n in names)
    return "WITH " + _DECODED.strip() + f""",
o AS (SELECT dt, {case} AS o FROM decoded
      WHERE dt BETWEEN DATE '{SAMPLE_RANGE[0]}' AND DATE '{SAMPLE_RANGE[1]}'),
c AS (SELECT dt, {cols} FROM o GROUP BY dt)
UNPIVOT c ON {', '.join(names)} INTO NAME outcome VALUE "rows"
"""


_APP_RULE = "app_id <> '100001' OR user_type <> 'account'"

# Retention-model funnel: first failing rule per row, per day.
ELIGIBILITY_FUNNEL_SQL = _funnel_sql([
    ("app", _APP_RULE),
    ("few_keys", "key_count < 60"),
    ("bad_date", "first_login_date IS NULL"),
    ("tenure", "tenure < 14"),
    ("inactive", _m("last7_login_daycnt") + " < 1"),
])

# Three-class-model funnel.
THREE_STATE_FUNNEL_SQL = _funnel_sql([
    ("app", _APP_RULE),
    ("few_keys", "cardinality(metrics) + 1 < 50"),
    ("bad_date", "first_login_date IS NULL"),
    ("tenure", "tenure < 14"),
    ("band", f"NOT ({_m('last14_login_daycnt')} BETWEEN 2 AND 10)"),
])


def _rows_cte(min_keys: int, name: str = "srows") -> str:
    """Accepted, deduplicated snapshot rows of application 100001."""
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, dt
                                 ORDER BY loaded_at DESC, list_sort(map_entries(metrics)) DESC,
                                          list_sort(map_entries(attrs)) DESC) AS rn
    FROM decoded
    WHERE app_id = '100001' AND user_type = 'account'
      AND key_count >= {min_keys} AND first_login_date IS NOT NULL
  ) WHERE rn = 1
)"""


_FEATURE_KEYS = ["role_level"] + [f"last{k}_login_cnt" for k in SNAPSHOT_SPANS] + \
    [f"last{k}_login_daycnt" for k in SNAPSHOT_SPANS]

# 18-value snapshot feature vectors.
SNAPSHOT_FEATURES_SQL = "WITH " + _DECODED.strip() + "," + _rows_cte(60) + f"""
SELECT account_id, dt,
       [{', '.join(_m(k) + '::DOUBLE' for k in _FEATURE_KEYS)}, tenure::DOUBLE] AS features
FROM srows"""

# Retained (1) or not (0) fourteen days later; absent accounts dropped.
RETENTION_LABELS_SQL = "WITH " + _DECODED.strip() + "," + _rows_cte(60) + f"""
SELECT s.account_id, s.dt, CASE WHEN {_m('last7_login_daycnt', 'f.metrics')} > 0 THEN 1 ELSE 0 END AS label
FROM srows s JOIN srows f ON f.account_id = s.account_id AND f.dt = s.dt + 14
WHERE s.dt BETWEEN DATE '{SAMPLE_RANGE[0]}' AND DATE '{SAMPLE_RANGE[1]}'
  AND s.tenure >= 14 AND {_m('last7_login_daycnt', 's.metrics')} >= 1"""


def _m_cast(key: str, src: str) -> str:
    return f"coalesce(TRY_CAST({src}['{key}'] AS BIGINT), 0)"


# Churned (1) unless active fourteen days later; absent accounts churned.
CHURN_LABELS_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM player_snapshots WHERE app_id = '1024appid' AND user_type = 'account'
),
s AS (
  SELECT DISTINCT account_id, dt FROM r
  WHERE dt BETWEEN DATE '{SAMPLE_RANGE[0]}' AND DATE '{SAMPLE_RANGE[1]}'
    AND CASE WHEN regexp_full_match(attrs['first_login_date'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN TRY_CAST(attrs['first_login_date'] AS DATE) END <= dt - 13
    AND {_m_cast('last7_login_daycnt', 'metrics')} >= 1
)
SELECT s.account_id, s.dt,
       CASE WHEN EXISTS (SELECT 1 FROM r f WHERE f.account_id = s.account_id AND f.dt = s.dt + 14
                         AND {_m_cast('last7_login_daycnt', 'f.metrics')} > 0) THEN 0 ELSE 1 END AS label
FROM s WHERE EXISTS (SELECT 1 FROM r d WHERE d.dt = s.dt + 14)"""


def _mi(key: str, src: str) -> str:
    """Integer value of a counter, null when absent or not an integer."""
    return (f"CASE WHEN {src}['{key}'] = '\\N' THEN 0 "
            f"WHEN regexp_full_match({src}['{key}'], '[+-]?[0-9]+') THEN TRY_CAST({src}['{key}'] AS BIGINT) END")


# Lost / about to churn / retained from the activity split thirty days later.
THREE_STATE_LABELS_SQL = "WITH " + _DECODED.strip() + "," + _rows_cte(50) + f""",
fut AS (
  SELECT account_id, dt, {_mi('last14_login_daycnt', 'metrics')} AS late,
         {_mi('last30_login_daycnt', 'metrics')} - {_mi('last14_login_daycnt', 'metrics')} AS early
  FROM srows
)
SELECT s.account_id, s.dt,
       CASE WHEN f.early > 0 AND f.late > 0 THEN 2 WHEN f.early = 0 THEN 0 ELSE 1 END AS label
FROM srows s JOIN fut f ON f.account_id = s.account_id AND f.dt = s.dt + 30
WHERE s.dt BETWEEN DATE '{SAMPLE_RANGE[0]}' AND DATE '{SAMPLE_RANGE[1]}'
  AND s.tenure >= 14 AND {_m('last14_login_daycnt', 's.metrics')} BETWEEN 2 AND 10
  AND f.late IS NOT NULL AND f.early IS NOT NULL"""

_SPANS = [1, 2, 3, 4, 5, 6, 7, 14, 30]
_COUNTED = [f"last{k}_{c}" for k in _SPANS for c in ("login_cnt", "online_dur", "recharge_cnt", "recharge", "login_daycnt")]


def _counted(name: str) -> str:
    span, counter = name[4:].split("_", 1)
    value = "(CASE WHEN p.login_cnt > 0 THEN 1 ELSE 0 END)" if counter == "login_daycnt" else f"p.{counter}"
    return f"coalesce(sum({value}) FILTER (WHERE p.dt > s.day - {span}), 0)::BIGINT::VARCHAR AS {name}"


# Missing snapshot days, each account's from its latest earlier snapshot and its daily rows.
BACKFILL_SNAPSHOT_DAYS_SQL = "WITH " + PANEL_CTE.strip() + f""",
missing AS (
  SELECT CAST(day AS DATE) AS day
  FROM (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS day FROM player_snapshots)
  WHERE CAST(day AS DATE) NOT IN (SELECT dt FROM player_snapshots)
),
source AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.day, s.*, row_number() OVER (PARTITION BY m.day, s.account_id ORDER BY s.dt DESC, s.loaded_at DESC) AS rn
    FROM missing m JOIN player_snapshots s ON s.dt < m.day AND s.app_id = '100001' AND s.user_type = 'account'
  ) WHERE rn = 1
),
counted AS (
  SELECT s.account_id, s.day, arg_max(p.role_level, p.dt)::VARCHAR AS role_level,
         coalesce(sum(p.recharge) FILTER (WHERE p.dt > s.dt), 0)::BIGINT AS since,
         {', '.join(map(_counted, _COUNTED))}
  FROM source s JOIN panel p ON p.account_id = s.account_id AND p.dt <= s.day
  GROUP BY s.account_id, s.day HAVING max(p.dt) > min(s.day) - 30
)
SELECT s.account_id, s.day AS dt, s.attrs['first_login_date'] AS first_login_date,
       map_from_entries(list_transform(map_entries(s.metrics), lambda e: {{'key': e.key, 'value':
         CASE e.key WHEN 'role_level' THEN c.role_level
         {' '.join(f"WHEN '{n}' THEN c.{n}" for n in _COUNTED)}
         WHEN 'total_recharge' THEN CASE WHEN regexp_full_match(e.value, '[+-]?[0-9]+')
           THEN (e.value::BIGINT + c.since)::VARCHAR ELSE e.value END
         ELSE e.value END}})) AS metrics
FROM source s JOIN counted c ON c.account_id = s.account_id AND c.day = s.day"""

# Needed feature and label days and whether the snapshot table has rows on them.
DAY_COVERAGE_CHECK_SQL = f"""
WITH f AS (
  SELECT CAST(unnest(generate_series(DATE '{SAMPLE_RANGE[0]}', DATE '{SAMPLE_RANGE[1]}', INTERVAL 1 DAY)) AS DATE) AS dt
),
need AS (
  SELECT dt, 'feature' AS role FROM f
  UNION ALL
  SELECT dt + 14, 'label' FROM f WHERE dt + 14 NOT IN (SELECT dt FROM f)
)
SELECT n.dt, n.role, EXISTS (SELECT 1 FROM player_snapshots s WHERE s.dt = n.dt) AS present
FROM need n"""
