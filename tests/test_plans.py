"""Physical plans: filters reach the scans, so work follows the days asked for."""

from __future__ import annotations

import contextlib
import io
import os
import re

from conftest import data_dir
from lapse.operators import neighbors
from lapse.plans import daily, jobs, snapshots
from lapse.streaming.window_labels import window_labels


def _plan(df) -> str:
    """The physical plan as text, with scan filter lists printed in full."""
    conf = df.sparkSession.conf
    key = "spark.sql.maxMetadataStringLength"
    before = conf.get(key)
    conf.set(key, "100000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()
    finally:
        conf.set(key, before)


def test_label_date_bounds_reach_the_snapshot_scans(spark):
    plan = _plan(snapshots.retention_labels(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) >= 2
    for scan in scans:
        pushed = scan[scan.index("PushedFilters"):]
        assert "GreaterThanOrEqual(dt," in pushed and "LessThanOrEqual(dt," in pushed


def test_daily_dedupe_combines_before_its_shuffle(spark):
    # A key with very many rows (the guest account) must shrink map-side.
    plan = _plan(daily.dedupe_account_days(spark, data_dir("sf0.001")))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(account_id" in line)
    assert any("partial_max_by" in line for line in lines[exchange:])


def test_distance_grid_keeps_one_partition_count(spark):
    rows = [(f"a{i}", i % 2, [i % 3, i % 5]) for i in range(40)]
    df = spark.createDataFrame(rows, "account_id string, label int, series array<bigint>")
    plan = _plan(neighbors.nearest_neighbor(df, df, keys=["account_id"], block_rows=8))
    assert plan.count("REPARTITION_BY_NUM") >= 2


def test_samples_and_labels_come_from_one_pass(spark):
    # One aggregation by account and day, one by account, and one expansion to windows.
    for query in (daily.horizon_labels, daily.window_samples, daily.quantized_series_windows, daily.window_funnel):
        plan = _plan(query(spark, data_dir("sf0.001")))
        assert plan.count("FileScan parquet") == 1 and plan.count("Generate explode") == 1
        assert plan.count("hashpartitioning(account_id") == 2 and "Join" not in plan.replace("BroadcastHashJoin [range", "")


def test_map_entries_stay_out_of_the_snapshot_shuffle(spark):
    plan = _plan(snapshots.snapshot_features(spark, data_dir("sf0.001")))
    assert set(re.findall(r"content, (\w+)\(", plan)) == {"xxhash64"}
    assert plan.count("map_entries(") == plan.count("sort_array(map_entries(") == 2 * len(re.findall(r"xxhash64\(sort_array", plan))


def test_snapshot_maps_are_neither_sorted_nor_shuffled(spark):
    for samples in (jobs.retention_samples, jobs.three_state_samples):
        steps = [line for line in _plan(samples(spark, data_dir("sf0.001"))).splitlines() if "Aggregate(" in line]
        assert steps and not any("map_entries" in line for line in steps)


def test_retention_features_come_from_the_pass_that_selects_the_rows(spark):
    plan = _plan(jobs.retention_samples(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 2  # the samples and their outcomes


def test_due_windows_are_labelled_without_a_call_per_account(spark):
    # Millions of accounts would take hours if each were handed to Python on its own.
    plan = _plan(window_labels(daily.days_table(spark, data_dir("sf0.001"))))
    assert "bit_or" in plan and "Pandas" not in plan and "Python" not in plan


def test_three_class_samples_read_the_snapshots_twice(spark):
    plan = _plan(jobs.three_state_samples(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 2  # the samples with their features, and their outcomes


def test_counters_of_rows_that_are_no_samples_are_not_shuffled(spark):
    plan = _plan(jobs.retention_features(spark, data_dir("sf0.001"), "2016-03-01", "2016-03-30"))
    assert re.search(r"CASE WHEN [^\n]*THEN (named_)?struct\([^\n]* AS kept", plan)
