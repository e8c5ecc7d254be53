"""Writers and readers: round trips through fresh folders."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from lapse.operators import cohorts, models
from lapse.plans import samples as sample_plans
from lapse.plans import snapshots
from lapse.session import read_table
from lapse.sources import warehouse
from lapse.streaming.account_days import read_account_days_table, run_account_days_stream


def fresh() -> str:
    return tempfile.mkdtemp(prefix="lapse-test-")


def days(spark):
    return spark.read.parquet(f"{data_dir('odd')}/player_days.parquet")


def test_materialize_adds_only_missing_days(spark):
    target = os.path.join(fresh(), "panel")
    first = warehouse.materialize_account_days(days(spark), target, "100001", "2016-03-01", "2016-03-10")
    assert first and min(first) == dt.date(2016, 3, 1) and max(first) == dt.date(2016, 3, 10)
    part = os.path.join(target, "app_id=100001", "dt=2016-03-05")
    before = {f: open(os.path.join(part, f), "rb").read() for f in os.listdir(part)}
    second = warehouse.materialize_account_days(days(spark), target, "100001", "2016-03-01", "2016-03-20")
    assert min(second) == dt.date(2016, 3, 11)
    after = {f: open(os.path.join(part, f), "rb").read() for f in os.listdir(part)}
    assert before == after
    assert warehouse.materialize_account_days(days(spark), target, "100001", "2016-03-01", "2016-03-20") == []
    stored = warehouse.read_account_days(spark, target)
    expected = cohorts.account_panel(days(spark), "100001", "2016-03-01", "2016-03-20")
    assert sorted(stored.collect()) == sorted(expected.select(*warehouse.PANEL_OUTPUT).collect())
    n_before = stored.count()
    refreshed = warehouse.materialize_account_days(days(spark), target, "100001", "2016-03-01", "2016-03-02",
                                                   refresh=True)
    assert refreshed == [dt.date(2016, 3, 1), dt.date(2016, 3, 2)]
    assert warehouse.read_account_days(spark, target).count() == n_before


def test_coverage_check_names_missing_day(spark):
    snaps = spark.read.parquet(f"{data_dir('odd')}/player_snapshots.parquet")
    cov = {r["dt"]: (r["role"], r["present"]) for r in warehouse.day_coverage(snaps, "2016-03-25", "2016-03-28", 14).collect()}
    assert cov[dt.date(2016, 4, 10)] == ("label", False)
    try:
        warehouse.require_days(snaps, "2016-03-25", "2016-03-28", 14)
        raise AssertionError("expected a stop")
    except warehouse.MissingDaysError as exc:
        assert "2016-04-10" in str(exc)


def test_stream_restart_gives_batch_result(spark):
    base = fresh()
    landing, target, ckpt = (os.path.join(base, x) for x in ("landing", "table", "ckpt"))
    src = days(spark)
    ordered = src.repartitionByRange(6, "loaded_at")
    early = ordered.filter(F.col("loaded_at") < F.lit("2016-03-20").cast("timestamp_ntz"))
    late = ordered.filter(F.col("loaded_at") >= F.lit("2016-03-20").cast("timestamp_ntz"))
    early.write.mode("append").parquet(landing)
    run_account_days_stream(spark, landing, target, ckpt, files_per_batch=2)
    late.write.mode("append").parquet(landing)
    run_account_days_stream(spark, landing, target, ckpt, files_per_batch=2)
    got = sorted(read_account_days_table(spark, target).collect())
    want = sorted(cohorts.dedupe_account_days(src).drop("copies").collect())
    assert got == want


def test_model_round_trip_scores_identically(spark):
    root = data_dir("sf0.001")
    s = sample_plans.accepted_samples(spark, root)
    model = models.fit_binary(s, reg=1e-4, max_iter=20)
    path = models.save_model(model, os.path.join(fresh(), "model"))
    again = models.load_model(path)
    assert models.binary_weights(model) == models.binary_weights(again)
    a = sample_plans.score_with(s, model).select("p").collect()
    b = sample_plans.score_with(s, again).select("p").collect()
    assert a == b


def test_stronger_l1_never_adds_weights(spark):
    s = sample_plans.accepted_samples(spark, data_dir("sf0.001"))
    nonzero = []
    for reg in (1e-4, 1e-2, 1.0):
        w, _ = models.binary_weights(models.fit_with_penalty(s, "L1", reg=reg))
        nonzero.append(sum(1 for x in w if x != 0.0))
    assert nonzero[0] >= nonzero[1] >= nonzero[2]


def file_times(folder):
    return {path: path.stat().st_mtime_ns for path in pathlib.Path(folder).rglob("*.parquet")}


def test_refresh_rewrites_only_changed_days(spark, tmp_path):
    days, target = read_table(spark, data_dir("sf0.001"), "player_days"), f"{tmp_path}/days"
    cut = F.col("loaded_at") < F.lit("2016-04-10").cast("timestamp_ntz")
    first = {r["dt"]: r for r in warehouse.refresh_account_days(days.where(cut), target).collect()}
    assert all(r["rewritten"] == (r["added"] > 0) and not r["same"] + r["changed"] + r["removed"] for r in first.values())
    before = file_times(target)
    report = {r["dt"]: r for r in warehouse.refresh_account_days(days, target).collect()}
    after = file_times(target)
    touched = {p.parent.name[3:] for p in before.keys() ^ after.keys()} | {p.parent.name[3:] for p in before.keys() & after.keys() if before[p] != after[p]}
    assert touched == {str(d) for d, r in report.items() if r["rewritten"]} and 0 < len(touched) < len(report)
    whole = f"{tmp_path}/whole"
    warehouse.materialize_account_days(days, whole)
    want = warehouse.read_account_days(spark, whole)
    assert sorted(map(tuple, warehouse.read_account_days(spark, target).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    sizes = {r["dt"]: r["count"] for r in want.groupBy("dt").count().collect()}
    assert all(r["same"] + r["changed"] + r["added"] == sizes.get(d, 0) for d, r in report.items())
    assert not any(r["rewritten"] for r in warehouse.refresh_account_days(days, target).collect()) and file_times(target) == after


def test_refresh_empties_a_day_whose_accounts_moved(spark, tmp_path):
    # Rows made up for this test: both accounts of a day turn out to belong to another app.
    schema = ("account_id string, dt date, user_type string, app_id string, device_id string, mac string, attrs map<string,string>, "
              "role_level bigint, login_cnt bigint, online_dur bigint, recharge_cnt bigint, recharge bigint, loaded_at timestamp_ntz")

    def row(account, day, app, hour, logins=1):
        return (account, dt.date(2016, 3, day), "account", app, None, None, {}, 30, logins, 5, 0, 0, dt.datetime(2016, 3, 9, hour))

    rows = [row("a", 1, "100001", 1), row("b", 1, "100001", 1), row("a", 2, "100001", 1), row("b", 2, "100001", 1)]
    later = [row("a", 1, "x", 2), row("b", 1, "x", 2), row("a", 2, "100001", 2), row("b", 2, "100001", 2, 7)]
    target = f"{tmp_path}/days"
    warehouse.refresh_account_days(spark.createDataFrame(rows, schema), target)
    report = warehouse.refresh_account_days(spark.createDataFrame(rows + later, schema), target).orderBy("dt").collect()
    assert [tuple(r)[1:] for r in report] == [(0, 0, 0, 2, True), (1, 1, 0, 0, True)]
    assert {(r["account_id"], r["login_cnt"]) for r in warehouse.read_account_days(spark, target).collect()} == {("a", 1), ("b", 7)}


def test_rebuilt_days_are_stored_once(spark, tmp_path):
    root, target = data_dir("sf0.01"), f"{tmp_path}/rebuilt"
    got = snapshots.backfill_snapshot_days(spark, root, target)
    assert {str(r["dt"]) for r in got.select("dt").distinct().collect()} == {"2016-04-10"}
    before, rows = file_times(target), got.count()
    again = snapshots.backfill_snapshot_days(spark, root, target)
    assert again.count() == rows and file_times(target) == before
    # Accounts have about the counters that they had on the day before.
    day_before = read_table(spark, root, "player_snapshots").where("dt = '2016-04-09' and app_id = '100001'")
    assert rows > 0.8 * day_before.select("account_id").distinct().count()
