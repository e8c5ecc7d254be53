"""The stored daily panel and date-coverage checks.

``materialize_account_days`` keeps a Parquet table partitioned by
``app_id`` and ``dt``. A run decodes only the days not stored yet and
overwrites exactly the partitions it writes (dynamic partition overwrite),
so a run that stops midway and restarts gives the same table, and days stored
earlier stay byte-identical unless a refresh is asked for.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.backfill import missing_days, rebuild_snapshots
from lapse.operators.cohorts import DEFAULT_APP, MEASURES, account_panel
from lapse.session import stored

PANEL_OUTPUT = [
    "account_id", "dt", "app_id", "role_level", "login_cnt", "online_dur",
    "recharge_cnt", "recharge", "first_login_date",
]

# Partition values are read back with these types, never inferred.
PANEL_SCHEMA = (
    "account_id string, role_level bigint, login_cnt bigint, online_dur bigint, "
    "recharge_cnt bigint, recharge bigint, first_login_date date, app_id string, dt date"
)


class MissingDaysError(RuntimeError):
    """A job's date range or label horizon needs days the table lacks."""


def day_coverage(table: DataFrame, start: str, end: str, horizon: int) -> DataFrame:
    """One row per day a job needs: every day of ``[start, end]`` (role
    ``feature``) and every day ``d + horizon`` of it (role ``label`` unless it
    is also a feature day), with ``present`` telling whether ``table`` has a
    row on it. Only the distinct days of the table are scanned."""
    spark = table.sparkSession
    s = _dt.date.fromisoformat(start)
    e = _dt.date.fromisoformat(end)
    feature = [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]
    label = [d + _dt.timedelta(days=horizon) for d in feature]
    needed = [(d, "feature") for d in feature] + [(d, "label") for d in label if not (s <= d <= e)]
    grid = spark.createDataFrame(needed, "dt date, role string")
    lo, hi = min(d for d, _ in needed), max(d for d, _ in needed)
    present = (
        table.filter(F.col("dt").between(F.lit(lo), F.lit(hi)))
        .select("dt").distinct().withColumn("present", F.lit(True))
    )
    return grid.join(present, "dt", "left").select(
        "dt", "role", F.coalesce("present", F.lit(False)).alias("present"))


def require_days(table: DataFrame, start: str, end: str, horizon: int) -> DataFrame:
    """Fail when a needed day is absent; an absent label day would make every
    account look lost. Returns the coverage table otherwise."""
    cov = day_coverage(table, start, end, horizon)
    missing = [r["dt"].isoformat() for r in cov.filter(~F.col("present")).orderBy("dt").collect()]
    if missing:
        raise MissingDaysError(f"days without rows: {', '.join(missing)}")
    return cov


def _days_in(spark: SparkSession, target: str, schema: str, app_id: str | None = None) -> set[_dt.date]:
    """Days that a stored table has; none if it isn't there yet."""
    try:
        table = spark.read.schema(schema).parquet(target)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise
    rows = table if app_id is None else table.filter(F.col("app_id") == F.lit(app_id))
    return {r["dt"] for r in rows.select("dt").distinct().collect()}


def stored_days(spark: SparkSession, target: str, app_id: str) -> set[_dt.date]:
    """Days already stored for one application (a bounded, per-day list)."""
    return _days_in(spark, target, PANEL_SCHEMA, app_id)


def materialize_account_days(days: DataFrame, target: str, app_id: str = DEFAULT_APP,
                             start: str = "2016-02-01", end: str = "2016-05-16",
                             refresh: bool = False) -> list[_dt.date]:
    """Store the decoded panel of ``app_id`` for the days of ``[start, end]``
    present in ``days`` and not stored yet (all of them with ``refresh``).

    Returns the days written by this run. The list of days is bounded by the
    date range, so it is gathered on the driver; the rows never are.
    """
    spark = days.sparkSession
    in_range = days.filter(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    present = {r["dt"] for r in in_range.select("dt").distinct().collect()}
    todo = sorted(present if refresh else present - stored_days(spark, target, app_id))
    if not todo:
        return []
    rows = account_panel(days.filter(F.col("dt").isin(todo)), app_id)
    _write_days(rows, target)
    return todo


def _write_days(rows: DataFrame, target: str) -> None:
    """Replace the stored days that ``rows`` has, and no others.

    Rebalanced by day: adaptive execution sizes the output partitions, splitting a large
    day and merging small ones, so each day is a few well-sized files rather than one file
    per shuffle partition and day."""
    (
        rows.select(*PANEL_OUTPUT)
        .hint("rebalance", "dt")
        .sortWithinPartitions("app_id", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("app_id", "dt")
        .parquet(target)
    )


def read_account_days(spark: SparkSession, target: str, app_id: str = DEFAULT_APP) -> DataFrame:
    """The stored panel of one application, partition-pruned on ``app_id``."""
    return (
        spark.read.schema(PANEL_SCHEMA).parquet(target)
        .filter(F.col("app_id") == F.lit(app_id))
        .select(*PANEL_OUTPUT)
    )


def _day_prints(days: DataFrame) -> DataFrame:
    """``dt, rows, print`` of the daily rows that a panel is made of, in one narrow scan:
    the same for the same rows in any order."""
    row = F.xxhash64("account_id", "app_id", *MEASURES, F.try_element_at("attrs", F.lit("first_login_date")),
                     "loaded_at", "device_id", "mac")
    return days.where("user_type = 'account'").groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("print"))


def _read_prints(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("dt date, rows bigint, print decimal(38,0)").parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def refresh_account_days(days: DataFrame, target: str, app_id: str = DEFAULT_APP, start: str = "2016-02-01",
                         end: str = "2016-05-16") -> DataFrame:
    """Bring a stored panel up to date, rewriting only the days whose content changed.

    Fingerprints of each day's delivered rows are kept at ``<target>-prints``. Only days
    whose fingerprint is new are decoded and compared with what is stored, account by account,
    and only those that differ are written; all others stay as they are. A run that is stopped leaves
    the old fingerprints, so that the next one looks at the same days again.

    Returns, for every day of ``[start, end]`` with rows, how many accounts are the ``same``,
    ``changed``, ``added`` and ``removed``, and whether the day was ``rewritten``.
    """
    spark = days.sparkSession
    path = f"{target}-prints"
    in_range = days.where(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    present = in_range.select("dt").distinct()
    prints = stored(present.join(_day_prints(in_range), "dt", "left").na.fill(0, ["rows"]), "day-prints")
    before = _read_prints(spark, path)
    new = prints if before is None else prints.join(
        before, (prints["dt"] == before["dt"]) & (prints["rows"] == before["rows"]) & prints["print"].eqNullSafe(before["print"]), "left_anti")
    todo = sorted(r["dt"] for r in new.select("dt").collect())
    has_any = bool(stored_days(spark, target, app_id))
    old = read_account_days(spark, target, app_id) if has_any else spark.createDataFrame([], PANEL_SCHEMA).select(*PANEL_OUTPUT)

    fresh = stored(account_panel(in_range.where(F.col("dt").isin(todo)), app_id).select(*PANEL_OUTPUT), "refreshed-days")
    content = F.struct(*(c for c in PANEL_OUTPUT if c not in ("account_id", "dt", "app_id")))
    both = old.where(F.col("dt").isin(todo)).select("dt", "account_id", content.alias("old")).join(
        fresh.select("dt", "account_id", content.alias("new")), ["dt", "account_id"], "full")
    compared = stored(both.groupBy("dt").agg(
        F.count_if(F.col("old").isNotNull() & F.col("old").eqNullSafe(F.col("new"))).alias("same"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed")), "compared-days")
    differing = compared.where("changed + added + removed > 0").select("dt", (F.col("same") + F.col("changed") + F.col("added")).alias("n")).collect()
    untouched = old.where(~F.col("dt").isin(todo)).groupBy("dt").agg(F.count(F.lit(1)).alias("same"))
    report = stored(present.join(compared.unionByName(untouched, allowMissingColumns=True), "dt", "left").na.fill(0), "refresh-report")

    filled = [r["dt"] for r in differing if r["n"]]
    if filled:
        _write_days(fresh.where(F.col("dt").isin(filled)), target)
    for day in (r["dt"] for r in differing if not r["n"]):  # all its accounts moved elsewhere
        fresh.where("false").drop("app_id", "dt").coalesce(1).write.mode("overwrite").parquet(f"{target}/app_id={app_id}/dt={day}")
    prints.write.mode("overwrite").parquet(path)
    return report.withColumn("rewritten", F.col("changed") + F.col("added") + F.col("removed") > 0)


REBUILT_SCHEMA = (
    "account_id string, user_type string, app_id string, device_id string, mac string, attrs map<string,string>, "
    "metrics map<string,string>, loaded_at timestamp_ntz, dt date"
)


def store_rebuilt_days(snapshots: DataFrame, panel: DataFrame, target: str, app_id: str = DEFAULT_APP) -> list[_dt.date]:
    """Rebuild the missing days of ``snapshots`` that ``target`` doesn't have yet.

    Each day is written whole or not at all, by replacing its own partition. Returns
    the days written by this run."""
    spark = snapshots.sparkSession
    todo = sorted(set(missing_days(snapshots)) - _days_in(spark, target, REBUILT_SCHEMA))
    if todo:
        (rebuild_snapshots(snapshots, panel, todo, app_id).hint("rebalance", "dt")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(target))
    return todo


def read_rebuilt_days(spark: SparkSession, target: str) -> DataFrame:
    """The snapshot rows stored by ``store_rebuilt_days``."""
    return spark.read.schema(REBUILT_SCHEMA).parquet(target)
