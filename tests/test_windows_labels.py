"""Window features and labels on small panels built by the test."""

from __future__ import annotations

import datetime as dt

from lapse.operators import labels, windows

START = dt.date(2016, 3, 1)


def day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def panel(spark, rows):
    """rows: (account, day number, level, logins, online seconds)."""
    data = [(a, day(d), lvl, n, sec, 0, 0) for a, d, lvl, n, sec in rows]
    return spark.createDataFrame(
        data, "account_id string, dt date, role_level bigint, login_cnt bigint, online_dur bigint, "
              "recharge_cnt bigint, recharge bigint")


def test_series_slots_and_absent_days(spark):
    p = panel(spark, [("a", 1, 30, 2, 0), ("a", 4, 30, 5, 0)])
    got = {r["window_start"]: r["series"] for r in
           windows.series_windows(p, "login_cnt", 7, str(day(0)), str(day(9))).collect()}
    assert got[day(0)] == [0, 2, 0, 0, 5, 0, 0]
    assert got[day(4)] == [5, 0, 0, 0, 0, 0, 0]
    assert day(5) not in got


def test_level_of_last_day_present(spark):
    p = panel(spark, [("a", 1, 30, 1, 0), ("a", 4, 28, 1, 0)])
    w = windows.multi_metric_windows(p, 7, str(day(0)), str(day(0))).first()
    assert w["role_level"] == 28
    assert len(w["features"]) == 29


def test_low_level_looks_back_from_window_start(spark):
    rows = [("a", d, 30, 1, 0) for d in range(0, 20)]
    rows[3] = ("a", 3, 24, 1, 0)
    p = panel(spark, rows)
    w = windows.series_windows(p, "login_cnt", 7, str(day(0)), str(day(12)))
    kept = {r["window_start"] for r in windows.exclude_low_level(w, p, 7, str(day(0)), str(day(12))).collect()}
    assert kept == {day(i) for i in (0, 1, 2, 10, 11, 12)}


def test_idle_level_22_accounts_leave_nothing(spark):
    rows = [(a, d, 22, 0, 0) for a in ("x", "y") for d in range(0, 30)]
    samples = windows.window_samples(panel(spark, rows), 14, str(day(0)), str(day(13)))
    assert samples.count() == 0
    assert windows.multi_metric_windows(panel(spark, rows), 14, str(day(0)), str(day(13))).count() == 28


def test_horizon_labels(spark):
    # Window w = day 0 with N = 7: horizon days 7..20, early 7..13, late 14..20.
    base = [("acc", 0, 30, 1, 0)]
    cases = {"both": [8, 15], "early": [8], "late": [15], "none": []}
    rows = []
    for name, active in cases.items():
        rows += [(name, 0, 30, 1, 0)] + [(name, d, 30, 1, 0) for d in active]
    rows += base
    p = panel(spark, rows)
    s = windows.series_windows(p, "login_cnt", 7, str(day(0)), str(day(0)))
    got = {r["account_id"]: r["label"] for r in
           labels.horizon_labels(s, p, str(day(0)), str(day(0)), 7, 14).collect()}
    assert got == {"both": 2, "early": 1, "late": 0, "none": 0, "acc": 0}
    lit = labels.literal_offsets(7, 14)
    rows_lit = []
    for name, active in cases.items():
        rows_lit += [(name, 0, 30, 1, 0)] + [(name, d, 30, 1, 600) for d in active]
    p2 = panel(spark, rows_lit)
    got2 = {r["account_id"]: r["label"] for r in
            labels.horizon_labels(s, p2, str(day(0)), str(day(0)), 7, 14, **lit).collect()}
    assert got2 == {"both": 2, "early": 0, "late": 1, "none": 0, "acc": 0}


def test_trailing_counters(spark):
    p = panel(spark, [("a", 0, 30, 2, 0), ("a", 2, 31, 0, 0), ("a", 3, 32, 4, 0)])
    rows = {r["dt"]: r for r in windows.trailing_counters(p, str(day(5))).collect()}
    assert len(rows) == 6
    assert rows[day(3)]["login_cnt"][7] == 6 and rows[day(3)]["daycnt"][7] == 2
    assert rows[day(3)]["login_cnt"][1] == 4
    assert rows[day(5)]["role_level"] == 32 and rows[day(5)]["login_cnt"][2] == 0


def test_three_class_features_come_from_the_newest_full_row(spark):
    day = dt.datetime(2016, 3, 1)

    def delivery(account, hour, entries, logins, level):  # made-up counters
        metrics = {f"k{i}": "1" for i in range(entries - 7)} | {"last14_login_daycnt": str(logins), "role_level": str(level)}
        return (account, day.date(), "100001", "account", {"first_login_date": "2016-01-01"}, metrics, day + dt.timedelta(hours=hour))

    rows = spark.createDataFrame(
        [delivery("a", 1, 65, 0, 7), delivery("a", 2, 55, 5, 8), delivery("b", 1, 65, 5, 7), delivery("b", 2, 65, 0, 8), delivery("c", 1, 55, 5, 9)],
        "account_id string, dt date, app_id string, user_type string, attrs map<string,string>, metrics map<string,string>, loaded_at timestamp_ntz")
    assert {r["account_id"] for r in labels.three_state_samples(rows).collect()} == {"a", "c"}
    assert [(r["account_id"], r["counters"][0]) for r in labels.three_state_samples(rows, keys=["role_level"]).collect()] == [("a", 7)]
