"""Reports for winning players back."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same, data_dir, duck

from lapse.operators.drift import feature_drift
from lapse.plans import jobs, outreach

ROOT = data_dir("sf0.01")


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_return_after_absence_matches_plain_sql(spark, name):
    root = data_dir(name)
    assert_same(outreach.return_after_absence(spark, root), duck(root), outreach.RETURN_AFTER_ABSENCE_SQL)


def test_drift_is_the_greatest_difference_of_shares(spark):
    days = {dt.date(2016, 3, 1): [1, 2, 2, 5], dt.date(2016, 3, 2): [7, 1],
            dt.date(2016, 4, 1): [2, 2, 3], dt.date(2016, 4, 2): [9], dt.date(2016, 4, 3): [1, 1, 2, 2, 2, 2, 5, 5, 7, 7, 1, 1]}
    rows = [(d, [float(v), -float(v)]) for d, values in days.items() for v in values]
    samples = spark.createDataFrame(rows, "dt date, features array<double>")
    reference = [v for d, values in days.items() if d.month == 3 for v in values]

    def distance(values, sign):
        share = lambda of, x: sum(sign * v <= x for v in of) / len(of)
        return max(abs(share(values, sign * x) - share(reference, sign * x)) for x in range(-10, 11))

    got = {(r["dt"], r["feature"]): (r["samples"], r["distance"]) for r in feature_drift(samples, ["up", "down"], "2016-03-31").collect()}
    want = {(d, f): (len(v), pytest.approx(distance(v, s))) for d, v in days.items() if d.month == 4 for f, s in (("up", 1), ("down", -1))}
    assert got == want
    alone = feature_drift(samples.where("dt > '2016-03-31'"), ["up", "down"], "2016-03-31").collect()
    assert len(alone) == 6 and all(r["distance"] is None for r in alone)


def test_drift_covers_all_features_of_every_later_day(spark):
    rows = outreach.feature_drift(spark, ROOT).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["dt"], []).append(r)
        assert 0 <= r["distance"] <= 1
    assert min(by_day) == dt.date(2016, 3, 31) and all(len(v) == 18 for v in by_day.values())


def test_thresholds_count_every_sample(spark):
    rows = sorted(outreach.threshold_report(spark, ROOT).collect(), key=lambda r: (r["range"], r["theta"]))
    ranges = jobs.retention_samples(spark, ROOT)
    assert len(rows) == 2 * len(outreach.THETAS)
    assert sum(r["samples"] for r in rows if r["theta"] == 0.5) == ranges.count()
    assert sum(r["leavers"] for r in rows if r["theta"] == 0.5) == ranges.where("label = 0").count()
    for a, b in zip(rows, rows[1:]):
        if a["range"] == b["range"]:
            assert a["flagged"] <= b["flagged"] and a["caught"] <= b["caught"]
        assert a["caught"] <= min(a["flagged"], a["leavers"])


def test_contact_list_holds_the_greatest_values_of_each_server(spark, tmp_path):
    whole = outreach.contact_list(spark, ROOT, top_n=10**6, target=f"{tmp_path}/whole").collect()
    short = outreach.contact_list(spark, ROOT, top_n=3, target=f"{tmp_path}/short").collect()
    servers = {}
    for r in whole:
        assert r["value_at_risk"] == pytest.approx((1 - r["p_retained"]) * r["spent"])
        servers.setdefault(r["server_id"], []).append(r)
    for rows in servers.values():
        rows.sort(key=lambda r: (-r["value_at_risk"], r["p_retained"], r["account_id"]))
        assert [r["place"] for r in rows] == list(range(1, len(rows) + 1))
    assert {r["account_id"] for r in short} == {r["account_id"] for rows in servers.values() for r in rows[:3]}
    outreach.contact_list(spark, ROOT, "2016-05-10", 3, f"{tmp_path}/short")
    stored = spark.read.parquet(f"{tmp_path}/short/lists")
    assert stored.where("dt = '2016-05-16'").count() == len(short) and stored.select("dt").distinct().count() == 2
