"""Cohort selection: application filter, deduplication, eligibility funnels.

These operators decide which account rows enter a model. They are filters and
single-shuffle aggregations keyed by ``(account_id, dt)``; the guest account,
which may hold a large share of all rows, is pre-aggregated map-side before
the shuffle, so it never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions import metric_value, parse_iso_date, tenure_days
from lapse.sources.snapshots import decode_snapshot_metrics

DEFAULT_APP = "100001"
MEASURES = ["role_level", "login_cnt", "online_dur", "recharge_cnt", "recharge"]
DAY_COLUMNS = [
    "account_id", "dt", "app_id", "device_id", "mac", "attrs",
    "role_level", "login_cnt", "online_dur", "recharge_cnt", "recharge", "loaded_at",
]
PANEL_COLUMNS = [
    "account_id", "dt", "app_id", "role_level", "login_cnt", "online_dur",
    "recharge_cnt", "recharge", "first_login_date",
]


def select_app(df: DataFrame, app_id: str = DEFAULT_APP) -> DataFrame:
    """Rows of one application, by exact string match (spaces and case count)."""
    return df.filter(F.col("app_id") == F.lit(app_id))


def dedupe_account_days(days: DataFrame) -> DataFrame:
    """One row per ``(account_id, dt)`` of the ``account``-level daily rows.

    The latest delivery (greatest ``loaded_at``) wins; among equal load times
    the greatest ``(login_cnt, online_dur, recharge_cnt, recharge, role_level,
    device_id, mac)``, nulls lowest. Nothing is summed. ``copies`` counts the
    input rows of the key. ``max_by`` aggregates partially on the map side,
    so a key with very many rows costs one partial row per input partition.
    """
    order = F.struct(
        "loaded_at", "login_cnt", "online_dur", "recharge_cnt", "recharge",
        "role_level", "device_id", "mac",
    )
    kept = F.struct(*[c for c in DAY_COLUMNS if c not in ("account_id", "dt")])
    return (
        days.filter(F.col("user_type") == F.lit("account"))
        .groupBy("account_id", "dt")
        .agg(F.max_by(kept, order).alias("r"), F.count(F.lit(1)).alias("copies"))
        .select("account_id", "dt", *[F.col(f"r.{c}").alias(c) for c in DAY_COLUMNS[2:]], "copies")
    )


def account_panel(days: DataFrame, app_id: str = DEFAULT_APP,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """The decoded daily panel of one application: deduplicated account days
    with null measures as 0 and the first login date parsed.

    Deduplication runs over all applications first (the same winner as
    ``dedupe_account_days``), so a later delivery under another application id
    replaces the row. Only the columns the panel needs travel through the
    shuffle: the attribute map is reduced to its first-login text before it,
    and the date bounds are pushed into the scan.
    """
    if start is not None:
        days = days.filter(F.col("dt") >= F.lit(start).cast("date"))
    if end is not None:
        days = days.filter(F.col("dt") <= F.lit(end).cast("date"))
    order = F.struct(
        "loaded_at", "login_cnt", "online_dur", "recharge_cnt", "recharge",
        "role_level", "device_id", "mac",
    )
    kept = F.struct("app_id", *MEASURES,
                    F.try_element_at("attrs", F.lit("first_login_date")).alias("first_login_text"))
    deduped = (
        days.filter(F.col("user_type") == F.lit("account"))
        .groupBy("account_id", "dt")
        .agg(F.max_by(kept, order).alias("r"))
        .select("account_id", "dt", "r.*")
    )
    return select_app(deduped, app_id).select(
        "account_id", "dt", "app_id",
        *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in MEASURES],
        parse_iso_date("first_login_text").alias("first_login_date"),
    )


def first_login_tenure(days: DataFrame) -> DataFrame:
    """Tenure per distinct ``(account_id, dt, first_login_date text)``."""
    text = F.try_element_at("attrs", F.lit("first_login_date"))
    return (
        days.select("account_id", "dt", text.alias("first_login_text"))
        .distinct()
        .withColumn("first_login_date", parse_iso_date("first_login_text"))
        .withColumn("tenure", tenure_days("dt", "first_login_date"))
    )


def snapshot_rows(snapshots: DataFrame, app_id: str = DEFAULT_APP, min_keys: int = 60,
                  start: str | None = None, end: str | None = None,
                  keys: Sequence[str] | None = None, attributes: Sequence[str] = ()) -> DataFrame:
    """Accepted snapshot rows of one application, one per ``(account_id, dt)``.

    The latest delivery wins; rows with equal load times are told apart by a hash
    of their maps, so the choice never depends on file order and no map entry is
    shuffled for it. With ``keys``
    only those counters are decoded and kept in ``metrics_int`` (an absent
    one as null, which readers treat like absent), and only they travel
    through the shuffle. Each of ``attributes`` becomes a text column.
    """
    # The names of the counters don't go with the rows.
    counters = F.col("metrics_int") if keys is None else F.map_values("metrics_int")
    texts = {name: F.try_element_at("attrs", F.lit(name)) for name in attributes}
    rows = newest_rows(snapshots, {"counters": counters, "first_login_date": F.col("first_login_date"), "tenure": F.col("tenure"), **texts},
                       app_id, min_keys, start, end, keys)
    named = F.col("counters") if keys is None else F.map_from_arrays(F.array(*map(F.lit, keys)), "counters")
    return rows.select("account_id", "dt", named.alias("metrics_int"), "first_login_date", "tenure", *attributes)


def newest_rows(snapshots: DataFrame, values: Mapping[str, Column], app_id: str = DEFAULT_APP, min_keys: int = 60,
                start: str | None = None, end: str | None = None, keys: Sequence[str] | None = None,
                only: Column | None = None) -> DataFrame:
    """``values`` of the row that ``snapshot_rows`` keeps for an account and day, if that row
    meets ``only``.

    Both are computed from decoded columns before the rows are sorted and shuffled, so
    that neither maps nor the values of rows that can't be kept go with them."""
    decoded = accepted_rows(snapshots, app_id, min_keys, start, end, keys)
    kept = F.struct(*(value.alias(name) for name, value in values.items()))
    slim = decoded.select("account_id", "dt", newness().alias("version"), (kept if only is None else F.when(only, kept)).alias("kept"))
    rows = slim.groupBy("account_id", "dt").agg(F.max_by("kept", "version").alias("r"))
    return rows.where("r is not null").select("account_id", "dt", *(F.col("r")[name].alias(name) for name in values))


def accepted_rows(snapshots: DataFrame, app_id: str = DEFAULT_APP, min_keys: int = 60, start: str | None = None,
                  end: str | None = None, keys: Sequence[str] | None = None) -> DataFrame:
    """Decoded snapshot rows of one application without reject reason; repeated rows stay repeated."""
    if start is not None:
        snapshots = snapshots.filter(F.col("dt") >= F.lit(start).cast("date"))
    if end is not None:
        snapshots = snapshots.filter(F.col("dt") <= F.lit(end).cast("date"))
    return decode_snapshot_metrics(
        snapshots.filter((F.col("app_id") == F.lit(app_id)) & (F.col("user_type") == F.lit("account"))),
        min_keys, keys,
    ).filter(F.col("reject_reason").isNull())


def newness() -> Column:
    """Sorts the deliveries of a snapshot row: by load time, then by a hash of both maps."""
    return F.struct("loaded_at", content_hash("metrics", "attrs").alias("content"))


def content_hash(*maps: str) -> Column:
    """Hash of the entries of map columns, whatever their order."""
    return F.xxhash64(*(F.sort_array(F.map_entries(m)) for m in maps))


def established(min_tenure: int = 14) -> Column:
    """Rows of accounts at least ``min_tenure`` days old (first login day
    counted)."""
    return F.col("tenure") >= min_tenure


def recently_active(min_days: int = 1) -> Column:
    """Rows with at least ``min_days`` active days in the week ending on the
    snapshot day."""
    return metric_value("metrics_int", "last7_login_daycnt") >= min_days


def activity_band(lo: int = 2, hi: int = 10) -> Column:
    """Rows with ``lo`` to ``hi`` active days in the two weeks ending on the
    snapshot day."""
    return metric_value("metrics_int", "last14_login_daycnt").between(lo, hi)


def funnel(rows: DataFrame, rules: Sequence[tuple[str, Column]], by: str = "dt",
           final: str = "eligible") -> DataFrame:
    """Rows lost to each rule, charged to the first rule that fails, plus the
    survivors, per ``by`` value; every outcome is listed, 0 where none."""
    outcome = F.lit(final)
    for name, fails in reversed(list(rules)):
        outcome = F.when(fails, F.lit(name)).otherwise(outcome)
    names = [n for n, _ in rules] + [final]
    counts = rows.withColumn("_outcome", outcome).groupBy(by).agg(
        *[F.count_if(F.col("_outcome") == F.lit(n)).alias(n) for n in names]
    )
    return counts.unpivot(by, names, "outcome", "rows")


def eligibility_funnel(snapshots: DataFrame, start: str = "2016-03-01", end: str = "2016-04-04",
                       app_id: str = DEFAULT_APP, min_keys: int = 60, min_tenure: int = 14,
                       min_active_days: int = 1) -> DataFrame:
    """Where the retention model's snapshot rows are lost, per day."""
    rows = decode_snapshot_metrics(_in_range(snapshots, start, end), min_keys, keys=["last7_login_daycnt"])
    rules = [
        ("app", (F.col("app_id") != F.lit(app_id)) | (F.col("user_type") != F.lit("account"))),
        ("few_keys", F.col("key_count") < min_keys),
        ("bad_date", F.col("first_login_date").isNull()),
        ("tenure", ~established(min_tenure)),
        ("inactive", ~recently_active(min_active_days)),
    ]
    return funnel(rows, rules)


def three_state_funnel(snapshots: DataFrame, start: str = "2016-03-01", end: str = "2016-04-04",
                       app_id: str = DEFAULT_APP, min_keys: int = 50, min_tenure: int = 14,
                       band: tuple[int, int] = (2, 10)) -> DataFrame:
    """Where the three-class model's snapshot rows are lost, per day.

    Its key-count rule counts the counters plus the tenure value."""
    rows = decode_snapshot_metrics(_in_range(snapshots, start, end), min_keys, keys=["last14_login_daycnt"])
    rules = [
        ("app", (F.col("app_id") != F.lit(app_id)) | (F.col("user_type") != F.lit("account"))),
        ("few_keys", F.size("metrics") + 1 < min_keys),
        ("bad_date", F.col("first_login_date").isNull()),
        ("tenure", ~established(min_tenure)),
        ("band", ~activity_band(*band)),
    ]
    return funnel(rows, rules)


def _in_range(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.filter(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
