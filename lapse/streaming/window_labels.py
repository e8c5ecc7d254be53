"""Labelled window samples from a stream of daily deliveries.

A window's label is known once its horizon has passed and late deliveries have had
time to come in. That moment is the window's cut: midnight ``grace`` days after the
horizon. Samples and labels are those of ``windows.windows_of`` on the rows loaded
before the cut, and what loads later never changes them.

Each micro-batch adds its rows, without their attributes, to those kept beside the stream's
checkpoint, and issues the samples of all windows whose cut the load times have reached since
the batch before. Both are written to a folder of the batch, which a replay replaces, so each sample
appears once, also after a restart.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.operators.calendars import WORD_DAYS, count_days, day_bits
from lapse.operators.cohorts import DEFAULT_APP
from lapse.operators.windows import label_of
from lapse.streaming.account_days import DAY_SCHEMA, ORDER_COLUMNS

LOW, PLAYED = 1, 2  # marks of a day: a low level, at least one login
LABEL_SCHEMA = "account_id string, window_start date, label int"
KNOWN_SCHEMA = DAY_SCHEMA.replace("attrs map<string,string>, ", "")


def _day(when: _dt.date) -> int:
    return (when - _dt.date(1970, 1, 1)).days


def window_labels(days: DataFrame, start: str = "2016-03-01", end: str = "2016-03-30", n_days: int = 7,
                  horizon: int = 14, grace: int = 7, min_level: int = 25, min_days: int = 2,
                  app_id: str = DEFAULT_APP, after: _dt.date | None = None, until: _dt.date | None = None) -> DataFrame:
    """``account_id, window_start, label`` of the samples among windows starting from
    ``start`` to ``end``, each from the deliveries in ``days`` that were loaded before its cut.

    Only windows with a cut later than ``after`` and not later than ``until`` are decided.
    Rows without a load time are ignored.
    """
    look_back, ahead = n_days - 1, n_days + horizon - 1
    if look_back + n_days + horizon > WORD_DAYS:
        raise ValueError(f"look-back, window and horizon must not exceed {WORD_DAYS} days together")
    wait = n_days + horizon + grace
    opening, last = (_day(_dt.date.fromisoformat(d)) for d in (start, end))
    first = opening if after is None else max(opening, _day(after) - wait + 1)
    last = last if until is None else min(last, _day(until) - wait)

    level, logins = (F.coalesce(F.col(c), F.lit(0)) for c in ("role_level", "login_cnt"))
    marks = F.when(level < min_level, LOW).otherwise(0) + F.when(logins > 0, PLAYED).otherwise(0)
    version = F.struct(*ORDER_COLUMNS, F.when(F.col("app_id") == app_id, marks).otherwise(0).alias("marks"))
    # The newest delivery of each load day. An account with very many rows shrinks here, so
    # that its days can then go to one task.
    newest = (
        days.where(F.lit(first <= last) & (F.col("user_type") == "account") & F.col("loaded_at").isNotNull()
                   & F.col("dt").between(F.date_from_unix_date(F.lit(max(opening, first - look_back))),
                                         F.date_from_unix_date(F.lit(last + ahead))))
        .groupBy("account_id", F.unix_date("dt").alias("day"), F.unix_date(F.col("loaded_at").cast("date")).alias("load_day"))
        .agg(F.max(version)["marks"].alias("marks"))
    )
    next_load = F.lead("load_day").over(Window.partitionBy("account_id", "day").orderBy("load_day"))
    starts = F.sequence(F.greatest(F.lit(first), F.col("day") - ahead), F.least(F.lit(last), F.col("day") + look_back))
    cut = F.col("start") + wait
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("day") - F.col("start") + look_back)

    def days_with(mark: int) -> Column:
        return F.array(F.coalesce(F.bit_or(F.when(F.col("marks").bitwiseAND(mark) != 0, bit)), F.lit(0).cast("bigint")))

    # Bit ``i`` stands for day ``i`` of those from the look-back's first day on.
    decided = (
        newest.repartition("account_id").withColumn("next_load", next_load).where("marks != 0")
        .select("account_id", "day", "load_day", "next_load", "marks", F.explode(starts).alias("start"))
        .where((F.col("load_day") < cut) & (F.col("next_load").isNull() | (F.col("next_load") >= cut)))
        .groupBy("account_id", "start").agg(days_with(LOW).alias("low"), days_with(PLAYED).alias("played"))
    )
    half = horizon // 2

    def active(after_window: int, n: int) -> Column:
        return count_days("played", F.lit(look_back + n_days + after_window), n) > 0

    return (
        decided.where((day_bits("low", F.lit(0), n_days) == 0) & (count_days("played", F.lit(look_back), n_days) >= max(min_days, 1)))
        .select("account_id", F.date_from_unix_date("start").alias("window_start"),
                label_of(active(0, half), active(half, horizon - half)).alias("label"))
    )


def issue_samples(spark: SparkSession, target: str, known: str, **rules) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: keep the rows of one micro-batch under ``known`` and add the
    samples that they make due to ``target``."""

    def latest_load(batches: str) -> _dt.date | None:
        rows = spark.read.schema(KNOWN_SCHEMA + ", batch_id bigint").parquet(known).where(batches)
        return rows.where("account_id is null").agg(F.max("loaded_at").cast("date")).first()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        before = latest_load(f"batch_id < {batch_id}") if batch_id else None
        rows = batch.drop("attrs").where("account_id is not null and user_type = 'account' and loaded_at is not null")
        if before:
            rows = rows.where(F.col("loaded_at") >= F.lit(before).cast("timestamp_ntz"))
        # A row without an account tells the time that the batch has reached.
        clock = batch.agg(F.max("loaded_at").alias("loaded_at"))
        rows.unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(f"{known}/batch_id={batch_id}")
        kept = spark.read.schema(KNOWN_SCHEMA + ", batch_id bigint").parquet(known).where(F.col("batch_id") <= batch_id)
        now = latest_load(f"batch_id <= {batch_id}")
        due = window_labels(kept, after=before, until=now or _dt.date.min, **rules)
        due.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def run_window_labels_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, **rules) -> None:
    """Read the deliveries that arrived in ``landing``, add the samples that have come due
    to ``target`` and stop; a later call resumes from ``checkpoint``. ``rules`` are those of
    ``window_labels`` and must stay the same from call to call.

    Deliveries may come in any order within a call. Those that come in a later one
    must not have an earlier load day than the latest seen so far, or they are ignored."""
    stream = spark.readStream.schema(DAY_SCHEMA).parquet(landing)
    (stream.writeStream.foreachBatch(issue_samples(spark, target, f"{checkpoint}/known-days", **rules))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_window_labels(spark: SparkSession, target: str) -> DataFrame:
    """All samples issued so far."""
    return spark.read.schema(LABEL_SCHEMA).parquet(target).select("account_id", "window_start", "label")
