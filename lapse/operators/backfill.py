"""Snapshot days rebuilt from the daily rows.

A snapshot holds trailing counters of one account on one day. Where a day was never
exported, each account's latest earlier snapshot still has everything that changes
slowly, and the daily rows have the rest: the counters are summed anew over the days
up to the missing one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions import is_integer_text
from lapse.operators.cohorts import DEFAULT_APP, content_hash

SPANS = (1, 2, 3, 4, 5, 6, 7, 14, 30)
COUNTERS = ("login_cnt", "online_dur", "recharge_cnt", "recharge")
SNAPSHOT_COLUMNS = ["account_id", "user_type", "app_id", "device_id", "mac", "attrs", "metrics", "loaded_at", "dt"]


def missing_days(snapshots: DataFrame) -> list[_dt.date]:
    """Days without any row between the first and the last day of the table."""
    present = {r["dt"] for r in snapshots.select("dt").distinct().collect()}
    if not present:
        return []
    first = min(present)
    return [d for k in range((max(present) - first).days) if (d := first + _dt.timedelta(days=k)) not in present]


def _latest_before(rows: DataFrame, days: Sequence[_dt.date]) -> DataFrame:
    """``account_id, day, dt``: the last day of ``rows`` before each of ``days``."""
    latest = rows.groupBy("account_id").agg(*(F.max(F.when(F.col("dt") < F.lit(d), F.col("dt"))).alias(f"d{k}") for k, d in enumerate(days)))
    pairs = F.array(*(F.struct(F.lit(d).alias("day"), F.col(f"d{k}").alias("dt")) for k, d in enumerate(days)))
    return latest.select("account_id", F.inline(pairs)).where("dt is not null")


def _trailing(age: Column) -> dict[str, Column]:
    """Trailing counters by name, as aggregates over panel rows of a given age in days."""
    sums = {f"last{k}_{c}": F.sum(F.when(age < k, F.col(c)).otherwise(0)) for k in SPANS for c in COUNTERS}
    days = {f"last{k}_login_daycnt": F.count_if((age < k) & (F.col("login_cnt") > 0)) for k in SPANS}
    return sums | days


def rebuild_snapshots(snapshots: DataFrame, panel: DataFrame, days: Sequence[_dt.date],
                      app_id: str = DEFAULT_APP) -> DataFrame:
    """Snapshot rows of one application for ``days``, from what was stored before them.

    An account has a row for a day if it has a panel row in the 30 days ending on it and an
    earlier snapshot. The latest of these gives all columns and counters; those that the
    daily rows determine are replaced where the snapshot has them: trailing sums and active
    days, the level, and ``total_recharge``, to which later payments are added if it is a
    number. The load time is the end of the day.
    """
    if not days:
        return snapshots.select(*SNAPSHOT_COLUMNS).limit(0)
    own = snapshots.where((F.col("app_id") == app_id) & (F.col("user_type") == "account") & (F.col("dt") < F.lit(max(days))))
    sources = _latest_before(own, days)
    age = F.datediff("day", "on")
    counters = _trailing(age)
    since = F.sum(F.when(F.col("on") > F.col("dt"), F.col("recharge")).otherwise(0))
    played = (
        panel.where(F.col("dt") <= F.lit(max(days))).select("account_id", F.col("dt").alias("on"), "role_level", *COUNTERS)
        .join(sources, "account_id").where("on <= day")
        .groupBy("account_id", "day", "dt")
        .agg(F.min(age).alias("idle"), F.max_by("role_level", "on").alias("role_level"), since.alias("since"),
             *(c.alias(name) for name, c in counters.items()))
        .where("idle < 30")
        .select("account_id", "day", "dt", "since", F.map_from_arrays(
            F.array(*(F.lit(name) for name in ["role_level", *counters])),
            F.array(*(F.col(name).cast("string") for name in ["role_level", *counters]))).alias("counted"))
    )
    kept = F.struct("device_id", "mac", "attrs", "metrics")
    latest = own.join(played.select("account_id", "dt").distinct(), ["account_id", "dt"], "left_semi").groupBy(
        "account_id", "dt").agg(F.max_by(kept, F.struct("loaded_at", content_hash("metrics", "attrs"))).alias("r"))

    def renewed(name: Column, value: Column) -> Column:
        total = F.when(is_integer_text(value), (value.try_cast("bigint") + F.col("since")).cast("string"))
        return F.coalesce(F.try_element_at("counted", name), F.when(name == "total_recharge", total), value)

    return played.join(latest, ["account_id", "dt"]).select(
        "account_id", F.lit("account").alias("user_type"), F.lit(app_id).alias("app_id"), "r.device_id", "r.mac", "r.attrs",
        F.transform_values("r.metrics", renewed).alias("metrics"),
        F.date_add("day", 1).cast("timestamp_ntz").alias("loaded_at"), F.col("day").alias("dt"))
