"""Reports for winning players back: whom to contact, from which chance on, after how
many days away, and whether the model behind it still fits.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.functions import metric_value
from lapse.operators import drift, labels, models, scoring
from lapse.operators.cohorts import snapshot_rows
from lapse.plans import jobs
from lapse.plans.daily import days_table
from lapse.plans.snapshots import FEATURE_KEYS, snapshot_features, snapshots_table
from lapse.plans.sqlparts import PANEL_CTE
from lapse.session import fresh_path, stored

THETAS = tuple(k / 20 for k in range(1, 20))
LIST_SCHEMA = ("server_id string, place int, account_id string, spent bigint, p_retained double, "
               "value_at_risk double, dt date")


def contact_list(spark: SparkSession, root: str, as_of: str | None = None, top_n: int = 100,
                 target: str | None = None) -> DataFrame:
    """The ``top_n`` accounts of each game server whose recent spending is most at risk.

    At risk is what an account paid in the last 30 days times its chance to leave, as
    ``score_active_accounts`` gives it for day ``as_of`` (by default the latest). Lists
    are kept under ``<target>/lists`` by day, where a rerun replaces its own day only."""
    target = target or fresh_path(spark, "contact-lists")
    scores = jobs.score_active_accounts(spark, root, as_of, target=target)
    as_of = as_of or str(snapshots_table(spark, root).agg(F.max("dt")).first()[0])
    paid = snapshot_rows(snapshots_table(spark, root), start=as_of, end=as_of, keys=["last30_recharge"], attributes=["server_id"])
    spent = metric_value("metrics_int", "last30_recharge").cast("bigint")
    rated = (
        scores.where("p_retained is not null").join(paid, ["account_id", "dt"])
        .select("dt", F.coalesce("server_id", F.lit("")).alias("server_id"), "account_id", spent.alias("spent"), "p_retained",
                ((1 - F.col("p_retained")) * spent).alias("value_at_risk"))
    )
    first = Window.partitionBy("server_id").orderBy(F.desc("value_at_risk"), "p_retained", "account_id")
    listed = rated.withColumn("place", F.row_number().over(first)).where(F.col("place") <= top_n)
    # The folder of the day is named outright, so that an empty list replaces an earlier one.
    # The server is a column, not a folder, so its name may hold any character.
    listed.drop("dt").write.mode("overwrite").parquet(f"{target}/lists/dt={as_of}")
    written = spark.read.schema(LIST_SCHEMA).parquet(f"{target}/lists").where(F.col("dt") == F.lit(as_of).cast("date"))
    return written.select("dt", "server_id", "place", "account_id", "spent", "p_retained", "value_at_risk")


def threshold_report(spark: SparkSession, root: str, thetas: Sequence[float] = THETAS, horizon: int = 14,
                     train: jobs.Range = jobs.SNAPSHOT_TRAIN, evals: jobs.Range = jobs.SNAPSHOT_EVAL) -> DataFrame:
    """Leaving players that the retention model catches at each threshold, and how many
    of those it flags do leave, for the training and the evaluation range.

    An account is flagged when its chance to stay is at most ``theta``. Where the
    training samples lack a class there is no model, and all but the counts of
    samples is null."""
    start, end = min(train[0], evals[0]), max(train[1], evals[1])
    samples = stored(jobs.in_ranges(jobs.retention_samples(spark, root, start, end, horizon), train, evals), "retention-samples")
    known = samples.where("range = 'train'")
    fitted = known.select("label").distinct().count() == 2
    if fitted:
        samples = scoring.score_binary(samples, *models.binary_weights(models.fit_binary(known, reg=1e-4, max_iter=50)))
    else:
        samples = samples.withColumn("p", F.lit(None).cast("double"))
    thetas = sorted(thetas)
    listed = F.array(*map(F.lit, thetas))
    above = F.size(F.filter(listed, lambda t: t < F.col("p")))  # thresholds too low to flag the sample
    counts = samples.groupBy("range", above.alias("above")).agg(
        F.count("*").alias("n"), F.sum((F.col("label") == 0).cast("bigint")).alias("leavers"))
    flagged = F.col("above") <= F.col("t.pos")
    report = (
        counts.select("*", F.explode(F.array(*(F.struct(F.lit(k).alias("pos"), F.lit(t).alias("theta")) for k, t in enumerate(thetas)))).alias("t"))
        .groupBy("range", F.col("t.theta").alias("theta"))
        .agg(F.sum("n").alias("samples"), F.sum("leavers").alias("leavers"),
             F.sum(F.when(flagged, F.col("n")).otherwise(0)).alias("flagged"),
             F.sum(F.when(flagged, F.col("leavers")).otherwise(0)).alias("caught"))
    )
    for name in ("flagged", "caught"):
        report = report.withColumn(name, F.when(F.lit(fitted), F.col(name)))
    return report.withColumns({"recall": F.try_divide("caught", "leavers"), "precision": F.try_divide("caught", "flagged")})


def return_after_absence(spark: SparkSession, root: str, end: str = "2016-05-16", longest: int = 30,
                         within: int = 30) -> DataFrame:
    """Share of players who come back within ``within`` days once they have been away for
    1 to ``longest`` days.

    Every active day of an account begins an absence that lasts until its next one.
    Absences whose outcome is not known by ``end``, or that reach over a day without
    any rows, are left out, since a failed load is not an absence."""
    last = _dt.date.fromisoformat(end)
    present = {r["dt"] for r in days_table(spark, root).select("dt").distinct().collect()}  # one row a day
    first = min(present, default=last)
    gaps = [d for d in (first + _dt.timedelta(days=k) for k in range((last - first).days + 1)) if d not in present]
    unknown = F.array(*(F.lit(d) for d in [*gaps, last + _dt.timedelta(days=1)]))
    known_days = F.datediff(F.array_min(F.filter(unknown, lambda d: d > F.col("dt"))), "dt") - 1
    active = jobs.materialized_panel(spark, root).where((F.col("login_cnt") > 0) & (F.col("dt") <= F.lit(last)))
    away = F.datediff(F.lead("dt").over(Window.partitionBy("account_id").orderBy("dt")), "dt") - 1
    spells = (
        active.select("dt", away.alias("away")).groupBy("dt", "away").agg(F.count("*").alias("n"))
        .withColumn("known_days", known_days)
    )
    days = spark.range(1, longest + 1).select(F.col("id").cast("int").alias("days_away"))
    lasted = F.coalesce(F.col("away") >= F.col("days_away"), F.lit(True)) & (F.col("days_away") + within <= F.col("known_days"))
    counted = (
        spells.withColumn("days_away", F.explode(F.sequence(F.lit(1), F.lit(longest)))).where(lasted)
        .groupBy("days_away").agg(
            F.sum("n").alias("absences"),
            F.sum(F.when(F.col("away") < F.col("days_away") + within, F.col("n")).otherwise(0)).alias("returned"))
    )
    zero = F.lit(0).cast("bigint")
    return days.join(counted, "days_away", "left").select(
        "days_away", F.coalesce("absences", zero).alias("absences"), F.coalesce("returned", zero).alias("returned"),
        F.try_divide("returned", "absences").alias("rate"))


# For each day away, every active day is looked at anew.
RETURN_AFTER_ABSENCE_SQL = "WITH " + PANEL_CTE.strip() + """,
active AS (SELECT account_id, dt FROM panel WHERE login_cnt > 0),
loaded AS (SELECT DISTINCT dt FROM player_days),
pairs AS (
  SELECT d.i AS days_away, a.account_id, a.dt,
         EXISTS (SELECT 1 FROM active b WHERE b.account_id = a.account_id
                 AND b.dt BETWEEN a.dt + d.i::INTEGER + 1 AND a.dt + d.i::INTEGER + 30) AS back
  FROM active a CROSS JOIN range(1, 31) d(i)
  WHERE a.dt + d.i::INTEGER + 30 <= DATE '2016-05-16'
    AND NOT EXISTS (SELECT 1 FROM active b WHERE b.account_id = a.account_id AND b.dt BETWEEN a.dt + 1 AND a.dt + d.i::INTEGER)
    AND (SELECT count(*) FROM loaded l WHERE l.dt BETWEEN a.dt + 1 AND a.dt + d.i::INTEGER + 30) = d.i + 30
)
SELECT d.i::INTEGER AS days_away, count(p.dt) AS absences, count(p.dt) FILTER (WHERE p.back) AS returned,
       count(p.dt) FILTER (WHERE p.back) / nullif(count(p.dt), 0) AS rate
FROM range(1, 31) d(i) LEFT JOIN pairs p ON p.days_away = d.i GROUP BY d.i"""


def feature_drift(spark: SparkSession, root: str, start: str = "2016-03-01", reference_end: str = "2016-03-30") -> DataFrame:
    """Distance of each day's model features from the training range, for every day
    after it; see ``operators.drift``."""
    table = snapshots_table(spark, root)
    last = str(table.agg(F.max("dt")).first()[0] or reference_end)
    samples = labels.retention_samples(table, start, last).select("account_id", "dt").join(
        snapshot_features(spark, root, start=start, end=last), ["account_id", "dt"])
    return drift.feature_drift(samples, [*FEATURE_KEYS, "tenure"], reference_end)
