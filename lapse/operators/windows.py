"""Sliding-window features over the daily panel.

A window of width ``N`` starting on day ``w`` covers days ``w .. w + N - 1``
of one account. The panel is reduced to one calendar per account (see
``calendars``), from which every window is read: whether it has a row, its active
days, its low levels and its label are bits, and its features slots of the account's
days. Only windows that are kept have their features built.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.functions import quantize
from lapse.operators.calendars import account_calendars, count_days, day_bits

WINDOW_METRICS = ["online_dur", "login_cnt", "recharge_cnt", "recharge"]


def _date(d: str):
    return F.lit(d).cast("date")


def label_of(early: Column, late: Column) -> Column:
    """0 lost, 1 about to churn (active only early), 2 retained (early and late)."""
    return F.when(early & late, 2).when(early, 1).otherwise(0)


def windows_of(panel: DataFrame, ranges: Mapping[str, tuple[str, str]], n_days: int = 7,
               metrics: Sequence[str] = WINDOW_METRICS, min_level: int = 25, active: Column | None = None,
               horizon: int = 14, threshold: float = 0.5, early: tuple[str, int, int] | None = None,
               late: tuple[str, int, int] | None = None, metric: str = "login_cnt") -> DataFrame:
    """Every window with a panel row, starting on a day of one of the named ``ranges``,
    with all that selection and labelling need.

    Besides ``account_id``, ``range`` and ``window_start``, it has ``low_level`` (a level
    below ``min_level`` on a day from ``w - N + 1``, but not before the range, to ``w``),
    ``active_days`` (those where ``active`` holds, by default ``login_cnt >= 0.9``), the
    ``label`` by the activity of the ``horizon`` days after the window (see ``labels``),
    ``absent`` (no row on those days), ``role_level`` on the last day present, and ``N``
    slots of each of ``metrics``, absent days as 0. Ranges don't overlap.
    """
    half = horizon // 2
    early = early or (metric, 0, half - 1)
    late = late or (metric, half, horizon - 1)
    starts = [_dt.date.fromisoformat(d) for d, _ in ranges.values()]
    ends = [_dt.date.fromisoformat(d) for _, d in ranges.values()]
    first = min(starts)
    calendars = account_calendars(
        panel, first, max(ends) + _dt.timedelta(days=n_days + horizon - 1),
        {"_seen": F.lit(True), "_low": F.col("role_level") < min_level,
         "_active": F.col("login_cnt") >= 0.9 if active is None else active,
         "_early": F.col(early[0]) > threshold, "_late": F.col(late[0]) > threshold},
        ["role_level", *metrics])
    at = F.col("_at")
    opening = F.coalesce(*(F.when(at.between((s - first).days, (e - first).days), (s - first).days) for s, e in zip(starts, ends)))
    name = F.coalesce(*(F.when(at.between((s - first).days, (e - first).days), F.lit(n)) for n, s, e in zip(ranges, starts, ends)))
    look_back = F.greatest(opening, at - (n_days - 1))

    def any_day(mark: str, lo: int, hi: int) -> Column:
        return count_days(mark, at + lo, hi - lo + 1) > 0

    def slot(column: str) -> list[Column]:
        return [F.get("days", at + i)[column] for i in range(n_days)]

    return (
        calendars.withColumn("_at", F.explode(F.sequence(F.lit(0), F.lit((max(ends) - first).days))))
        .where(opening.isNotNull() & any_day("_seen", 0, n_days - 1))
        .select(
            "account_id", name.alias("range"), F.date_add(F.lit(first), at).alias("window_start"),
            (day_bits("_low", look_back, at - look_back + 1) != 0).alias("low_level"),
            count_days("_active", at, n_days).alias("active_days"),
            label_of(any_day("_early", n_days + early[1], n_days + early[2]),
                     any_day("_late", n_days + late[1], n_days + late[2])).alias("label"),
            (~any_day("_seen", n_days, n_days + horizon - 1)).alias("absent"),
            F.coalesce(*reversed(slot("role_level"))).alias("role_level"),
            *(F.array(*(F.coalesce(v, F.lit(0).cast("bigint")) for v in slot(m))).alias(m) for m in metrics))
    )


def window_features(metrics: Sequence[str] = WINDOW_METRICS) -> Column:
    """Level and the slots of each metric, as doubles (length ``1 + N`` a metric)."""
    return F.concat(F.array("role_level"), *metrics).cast("array<double>")


def series_windows(panel: DataFrame, metric: str = "login_cnt", n_days: int = 7,
                   start: str = "2016-03-01", end: str = "2016-03-30") -> DataFrame:
    """For every window start in ``[start, end]`` and every account with a row
    in the window: the ``N``-slot vector of ``metric``, absent days as 0."""
    found = windows_of(panel, {"": (start, end)}, n_days, [metric])
    return found.select("account_id", "window_start", F.col(metric).alias("series"))


def multi_metric_windows(panel: DataFrame, n_days: int = 7, start: str = "2016-03-01",
                         end: str = "2016-03-30", metrics: Sequence[str] = WINDOW_METRICS) -> DataFrame:
    """Window feature rows: the level on the latest day present in the window,
    then ``N`` days of each metric. ``features`` concatenates them as doubles
    (length ``1 + 4N``)."""
    found = windows_of(panel, {"": (start, end)}, n_days, metrics)
    return found.select("account_id", "window_start", "role_level", *metrics, window_features(metrics).alias("features"))


def low_level_windows(panel: DataFrame, n_days: int = 7, start: str = "2016-03-01",
                      end: str = "2016-03-30", min_level: int = 25) -> DataFrame:
    """Windows ``w`` whose look-back span ``[max(start, w - N + 1), w]`` holds a
    panel row below ``min_level``: each low row on day ``d >= start`` rules
    out windows ``d .. d + N - 1``."""
    low = panel.filter(
        F.col("dt").between(_date(start), _date(end)) & (F.col("role_level") < min_level)
    )
    return (
        low.select("account_id", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("k"), "dt")
        .select("account_id", F.date_add("dt", F.col("k")).alias("window_start"))
        .filter(F.col("window_start") <= _date(end))
        .distinct()
    )


def exclude_low_level(windows: DataFrame, panel: DataFrame, n_days: int = 7, start: str = "2016-03-01",
                      end: str = "2016-03-30", min_level: int = 25) -> DataFrame:
    """Drop windows of accounts that were below ``min_level`` on some day of
    the look-back span before the window start (never before ``start``).

    The windows arrive hash-partitioned by ``(account_id, window_start)`` from
    their aggregation, so the anti join only shuffles the small side."""
    low = low_level_windows(panel, n_days, start, end, min_level)
    return windows.join(low, ["account_id", "window_start"], "left_anti")


def window_samples(panel: DataFrame, n_days: int = 7, start: str = "2016-03-01", end: str = "2016-03-30",
                   min_level: int = 25, min_days: int = 2) -> DataFrame:
    """The window samples a model trains on: windows of established players
    (no low level in the look-back span) with at least two active days."""
    found = windows_of(panel, {"": (start, end)}, n_days, min_level=min_level)
    return is_sample(found, min_days).select(
        "account_id", "window_start", "role_level", *WINDOW_METRICS, window_features().alias("features"))


def is_sample(found: DataFrame, min_days: int = 2) -> DataFrame:
    """Those windows of ``windows_of`` that are samples."""
    return found.where(~F.col("low_level") & (F.col("active_days") >= min_days))


def quantized_panel(panel: DataFrame, metric: str = "online_dur", step: int = 300) -> DataFrame:
    """The panel with ``metric`` replaced by ``metric div step``."""
    return panel.withColumn(metric, quantize(metric, step))


def trailing_counters(panel: DataFrame, end: str = "2016-05-16",
                      spans: Sequence[int] = (1, 2, 3, 4, 5, 6, 7, 14, 30)) -> DataFrame:
    """Per account and every day from its first panel day to ``end``: logins
    and active days over the trailing ``K`` days for each span, and the level
    of the latest panel row on or before the day.

    Only the panel rows are shuffled, by account. Each row then fills the
    idle days up to the account's next row (or ``end``) itself, carrying its
    level and no logins, so the dense calendar is made after the shuffle and
    never moves. Row offsets are then day offsets, and each trailing sum is a
    difference of running sums, ``run(d) - run(d - K)``: two running totals
    and one ``lag`` per span, all under one sort by day within the account,
    rather than one sliding frame per span that re-aggregates its width for
    every row."""
    rows = panel.filter(F.col("dt") <= _date(end)).select("account_id", "dt", "role_level", "login_cnt")
    by_account = Window.partitionBy("account_id").orderBy("dt")
    next_day = F.lead("dt").over(by_account)
    last_day = F.coalesce(F.date_sub(next_day, 1), _date(end))
    dense = rows.withColumn("_last", last_day).select(
        "account_id", "role_level",
        F.posexplode(F.sequence("dt", "_last")).alias("_idle", "dt"),
        F.when(F.col("login_cnt").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("login_cnt")).alias("_l"),
    ).select(
        "account_id", "dt", "role_level",
        F.when(F.col("_idle") == 0, F.col("_l")).otherwise(F.lit(0).cast("bigint")).alias("login_cnt"),
    )
    so_far = by_account.rowsBetween(Window.unboundedPreceding, 0)
    running = dense.select(
        "account_id", "dt", "role_level",
        F.sum("login_cnt").over(so_far).alias("_logins"),
        F.sum(F.when(F.col("login_cnt") > 0, 1).otherwise(0).cast("bigint")).over(so_far).alias("_days"),
    )

    def trailing(total: str, k: int):
        return F.col(total) - F.lag(total, k, 0).over(by_account)

    return running.select(
        "account_id", "dt", "role_level",
        F.create_map(*[x for k in spans for x in (F.lit(k), trailing("_logins", k))]).alias("login_cnt"),
        F.create_map(*[x for k in spans for x in (F.lit(k), trailing("_days", k))]).alias("daycnt"),
    )
