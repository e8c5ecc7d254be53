"""How window labels change while late deliveries come in.

A delivered row is known from its load time until a newer delivery of the same account
and day replaces it. What was known about a day is kept as bits: one for every midnight
after it at which the account counted as active. The labels as they stood after any
delay are then read from the same few integers as the final ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.operators.calendars import account_calendars
from lapse.operators.cohorts import DEFAULT_APP


def known_activity(days: DataFrame, lags: int, app_id: str = DEFAULT_APP, metric: str = "login_cnt",
                   threshold: float = 0.5) -> DataFrame:
    """``account_id, dt, known``: bit ``L`` is set if, by the rows loaded before
    midnight ``L`` days after ``dt``, the account was active on ``dt`` (``L`` from 1 to
    ``lags``, at most 62).

    Rows are first reduced to the winner of each load day, on the map side too, so an account
    with very many rows a day leaves a few.
    """
    order = F.struct("loaded_at", "login_cnt", "online_dur", "recharge_cnt", "recharge", "role_level", "device_id", "mac")
    active = (F.col("app_id") == app_id) & (F.coalesce(F.col(metric), F.lit(0)) > threshold)
    seen_from = F.greatest(F.lit(1), F.datediff(F.col("loaded_at").cast("date"), "dt") + 1)
    versions = (
        days.where("user_type = 'account'").withColumn("seen_from", seen_from).where(F.col("seen_from") <= lags)
        .groupBy("account_id", "dt", "seen_from").agg(F.max_by(F.coalesce(active, F.lit(False)), order).alias("active"))
    )
    until = F.lead("seen_from", 1, lags + 1).over(Window.partitionBy("account_id", "dt").orderBy("seen_from"))

    def up_to(bit: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) - 1

    span = (up_to(F.col("until")) - up_to(F.col("seen_from"))).alias("span")
    return versions.withColumn("until", until).where("active").select("account_id", "dt", span).groupBy(
        "account_id", "dt").agg(F.bit_or("span").alias("known"))


def label_changes(samples: DataFrame, days: DataFrame, start: str, end: str, delays: int = 21, n_days: int = 7,
                  horizon: int = 14, app_id: str = DEFAULT_APP) -> DataFrame:
    """Samples per window start whose label, as it stood some days after the horizon,
    differs from their final one.

    ``samples`` has ``account_id, window_start, label`` for windows starting in ``[start,
    end]``. Returns ``window_start, delay, samples, changed`` for every delay from 1 to
    ``delays`` days after the horizon's last day.
    """
    half = horizon // 2
    first = _dt.date.fromisoformat(start) + _dt.timedelta(days=n_days)
    last = _dt.date.fromisoformat(end) + _dt.timedelta(days=n_days + horizon - 1)
    in_horizon = days.where(F.col("dt").between(F.lit(first), F.lit(last)))
    known = account_calendars(known_activity(in_horizon, horizon + delays - 1, app_id), first, last, {}, ["known"])
    at = F.datediff("window_start", F.lit(_dt.date.fromisoformat(start)))

    def active(lo: int, hi: int) -> Column:
        """Bit ``k - 1`` tells whether the account was known to be active after ``k`` days."""
        found = F.lit(0).cast("bigint")
        for k in range(lo, hi):
            day = F.coalesce(F.get("days", at + k)["known"], F.lit(0).cast("bigint"))
            found = found.bitwiseOR(F.shiftright(day, horizon - k))
        return found

    early, late = active(0, half), active(half, horizon)
    same = F.when(F.col("label") == 2, early.bitwiseAND(late)).when(F.col("label") == 1, early.bitwiseAND(F.bitwise_not(late))).otherwise(
        F.bitwise_not(early))
    counts = samples.join(known, "account_id", "left").select("window_start", same.alias("same")).groupBy("window_start").agg(
        F.count("*").alias("samples"), *(F.count_if(F.shiftright("same", k).bitwiseAND(F.lit(1)) == 0).alias(f"c{k}") for k in range(delays)))
    changes = F.array(*(F.struct(F.lit(k + 1).alias("delay"), "samples", F.col(f"c{k}").alias("changed")) for k in range(delays)))
    return counts.select("window_start", F.inline(changes))
