"""Future-activity labels.

A sample is an account on a day; its label comes from the same account's rows
on a later day (snapshots) or over a later span of days (window samples).
Snapshot labels are equi-joins on ``(account_id, day)`` after shifting the
future side's day back by the horizon; window labels are read from the account's
activity calendar. Both sides carry literal date bounds for pruning.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions import metric_value, parse_iso_date
from lapse.operators.calendars import account_calendars, count_days
from lapse.operators.cohorts import accepted_rows, activity_band, established, newest_rows, newness, recently_active
from lapse.operators.windows import label_of


def _shift(d: str, days: int) -> str:
    return (_dt.date.fromisoformat(d) + _dt.timedelta(days=days)).isoformat()


def _range(df: DataFrame, start: str, end: str, col: str = "dt") -> DataFrame:
    return df.filter(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def retention_samples(snapshots: DataFrame, start: str = "2016-03-01", end: str = "2016-04-04",
                      app_id: str = "100001", min_tenure: int = 14, min_active_days: int = 1,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Account, day and tenure of the retention model's eligible snapshot rows: established
    accounts active in the last week. With ``keys``, the array ``counters`` begins with these."""
    values = {"tenure": F.col("tenure")} | ({"counters": F.map_values("metrics_int")} if keys else {})
    return newest_rows(snapshots, values, app_id, 60, start, end, list(dict.fromkeys([*keys, "last7_login_daycnt"])),
                       established(min_tenure) & recently_active(min_active_days))


def retention_labels(snapshots: DataFrame, start: str = "2016-03-01", end: str = "2016-04-04",
                     horizon: int = 14, app_id: str = "100001") -> DataFrame:
    """1 = retained: the account's snapshot ``horizon`` days later shows an
    active day in its last week; 0 when that snapshot shows none. Samples
    whose account has no snapshot on the label day are dropped."""
    samples = retention_samples(snapshots, start, end, app_id).select("account_id", "dt")
    return samples.join(retention_outcomes(snapshots, start, end, horizon, app_id), ["account_id", "dt"], "inner")


def retention_outcomes(snapshots: DataFrame, start: str, end: str, horizon: int = 14,
                       app_id: str = "100001") -> DataFrame:
    """The ``label`` that each account's snapshot ``horizon`` days later gives to a day."""
    label = (metric_value("metrics_int", "last7_login_daycnt") > 0).cast("int")
    future = newest_rows(snapshots, {"label": label}, app_id, 60, _shift(start, horizon), _shift(end, horizon), ["last7_login_daycnt"])
    return future.select("account_id", F.date_sub("dt", horizon).alias("dt"), "label")


def churn_labels(snapshots: DataFrame, start: str = "2016-03-01", end: str = "2016-04-04",
                 horizon: int = 14, app_id: str = "1024appid", min_tenure: int = 14) -> DataFrame:
    """1 = churned: no snapshot row ``horizon`` days later shows an active day
    in the last week. An account absent on the label day counts as churned,
    but a label day with no rows at all yields no samples (a missing export
    would otherwise look like mass churn)."""
    rows = _app_rows(snapshots, app_id)
    active7 = F.coalesce(F.try_element_at("metrics", F.lit("last7_login_daycnt")).try_cast("bigint"),
                         F.lit(0).cast("bigint"))
    first_login = parse_iso_date(F.try_element_at("attrs", F.lit("first_login_date")))
    samples = (
        _range(rows, start, end)
        .filter((first_login <= F.date_sub("dt", min_tenure - 1)) & (active7 >= 1))
        .select("account_id", "dt")
        .distinct()
    )
    future = _range(rows, _shift(start, horizon), _shift(end, horizon))
    label_days = future.select(F.date_sub("dt", horizon).alias("dt")).distinct()
    active_keys = (
        future.filter(active7 > 0)
        .select("account_id", F.date_sub("dt", horizon).alias("dt"))
        .distinct()
        .withColumn("_active", F.lit(True))
    )
    return (
        samples.join(F.broadcast(label_days), "dt", "left_semi")
        .join(active_keys, ["account_id", "dt"], "left")
        .select("account_id", "dt", F.when(F.col("_active"), 0).otherwise(1).alias("label"))
    )


def _app_rows(snapshots: DataFrame, app_id: str) -> DataFrame:
    return snapshots.filter((F.col("app_id") == F.lit(app_id)) & (F.col("user_type") == F.lit("account")))


def three_state_samples(snapshots: DataFrame, start: str = "2016-03-01", end: str = "2016-04-04",
                        app_id: str = "100001", min_tenure: int = 14,
                        band: tuple[int, int] = (2, 10), keys: Sequence[str] = ()) -> DataFrame:
    """Account and day of the three-class model's eligible snapshot rows: established accounts
    with 2 to 10 active days in the last two weeks.

    With ``keys``, each has the tenure and the ``counters``, beginning with these keys, of its
    newest row with at least 60 entries, and is left out if it has no such row."""
    rows = accepted_rows(snapshots, app_id, 50, start, end, list(dict.fromkeys([*keys, "last14_login_daycnt"])))
    slim = rows.select("account_id", "dt", newness().alias("version"), (established(min_tenure) & activity_band(*band)).alias("fits"),
                       *([(F.col("key_count") >= 60).alias("full"), F.struct("tenure", F.map_values("metrics_int").alias("counters")).alias("r")] if keys else []))
    kept = [F.max_by("fits", "version").alias("fits")]
    if keys:
        kept.append(F.max_by("r", F.when(F.col("full"), F.col("version"))).alias("r"))
    found = slim.groupBy("account_id", "dt").agg(*kept).where("fits").drop("fits")
    return found.where("r is not null").select("account_id", "dt", "r.*") if keys else found


def three_state_labels(snapshots: DataFrame, start: str = "2016-03-01", end: str = "2016-04-04",
                       horizon: int = 30, app_id: str = "100001") -> DataFrame:
    """0 lost, 1 about to churn, 2 retained, from the snapshot ``horizon``
    days later: ``late`` is its active days of the last two weeks, ``early``
    those of the last month minus ``late``. Both positive gives 2, ``early``
    zero gives 0, anything else 1. Samples without that snapshot, or whose
    snapshot lacks either counter, are dropped."""
    samples = three_state_samples(snapshots, start, end, app_id)
    return samples.join(three_state_outcomes(snapshots, start, end, horizon, app_id), ["account_id", "dt"], "inner")


def three_state_outcomes(snapshots: DataFrame, start: str, end: str, horizon: int = 30,
                         app_id: str = "100001") -> DataFrame:
    """The ``label`` that each account's snapshot ``horizon`` days later gives to a day."""
    late = F.try_element_at("metrics_int", F.lit("last14_login_daycnt"))
    early = F.try_element_at("metrics_int", F.lit("last30_login_daycnt")) - late
    label = F.when((early > 0) & (late > 0), 2).when(early == 0, 0).otherwise(1)
    future = newest_rows(snapshots, {"label": label}, app_id, 50, _shift(start, horizon), _shift(end, horizon),
                         ["last14_login_daycnt", "last30_login_daycnt"], only=early.isNotNull())
    return future.select("account_id", F.date_sub("dt", horizon).alias("dt"), "label")


def horizon_labels(samples: DataFrame, panel: DataFrame, start: str, end: str, n_days: int = 7,
                   horizon: int = 14, threshold: float = 0.5, metric: str = "login_cnt",
                   early: tuple[str, int, int] | None = None,
                   late: tuple[str, int, int] | None = None,
                   keep_absent: bool = False) -> DataFrame:
    """Three-class label of given windows from the days after them: 2 when active in
    both halves of the horizon, 1 when active only early, else 0 (also for accounts with
    no horizon row). ``keep_absent`` adds the ``absent`` flag.

    The horizon of window ``w`` is days ``w + N`` to ``w + N + H - 1``. By
    default ``early`` is ``metric > threshold`` on its first ``H div 2`` days
    and ``late`` the same on the rest; each may be given as
    ``(metric, first_offset, last_offset)``. ``windows.windows_of`` labels its own
    windows by the same rule.
    """
    half = horizon // 2
    early = early or (metric, 0, half - 1)
    late = late or (metric, half, horizon - 1)
    first = _dt.date.fromisoformat(_shift(start, n_days))
    calendars = account_calendars(
        panel, first, _dt.date.fromisoformat(_shift(end, n_days + horizon - 1)),
        {"_seen": F.lit(True), "_early": F.col(early[0]) > threshold, "_late": F.col(late[0]) > threshold})
    at = F.datediff("window_start", F.lit(_dt.date.fromisoformat(start)))

    def any_day(mark: str, lo: int, hi: int) -> Column:
        return count_days(mark, at + lo, hi - lo + 1) > 0

    cols = ["account_id", "window_start", label_of(any_day("_early", *early[1:]), any_day("_late", *late[1:])).alias("label")]
    if keep_absent:
        cols.append((~any_day("_seen", 0, horizon - 1)).alias("absent"))
    return samples.select("account_id", "window_start").join(calendars, "account_id", "left").select(*cols)


def literal_offsets(n_days: int = 7, horizon: int = 14) -> dict:
    """The label halves read from fixed offsets into the concatenated
    window vector, kept as a preset for comparison with earlier results: ``early`` is online time on the second week of the horizon and
    ``late`` logins on the first week."""
    half = horizon // 2
    return {"early": ("online_dur", half, horizon - 1), "late": ("login_cnt", 0, half - 1)}
