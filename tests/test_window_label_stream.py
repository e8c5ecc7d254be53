"""Labelled window samples from a stream, on made-up rows of a few accounts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lapse.operators import cohorts, windows
from lapse.streaming.account_days import DAY_SCHEMA
from lapse.streaming.window_labels import read_window_labels, run_window_labels_stream, window_labels

START = dt.date(2016, 3, 1)
RULES = {"start": "2016-03-01", "end": "2016-03-03"}


def row(account, day, loaded=None, logins=1, level=30, app="100001", kind="account"):
    """A delivery of day number ``day``, loaded the next morning or on day number ``loaded``."""
    at = dt.datetime.combine(START, dt.time(6)) + dt.timedelta(days=day + 1 if loaded is None else loaded)
    return (account, START + dt.timedelta(days=day), kind, app, None, "m", {}, level, logins, None, 0, -5, at)


def deliver(spark, parts):
    """Samples after each of ``parts`` has arrived, and all rows."""
    base = tempfile.mkdtemp(prefix="window-labels-")
    landing, target, checkpoint = (os.path.join(base, x) for x in ("landing", "samples", "checkpoint"))
    seen = []
    for part in parts:
        spark.createDataFrame(part, DAY_SCHEMA).write.mode("append").parquet(landing)
        run_window_labels_stream(spark, landing, target, checkpoint, **RULES)
        seen.append({(r[0], (r[1] - START).days): r[2] for r in read_window_labels(spark, target).collect()})
        assert len(seen[-1]) == read_window_labels(spark, target).count()
    return seen, spark.read.schema(DAY_SCHEMA).parquet(landing)


def test_samples_are_issued_once_at_their_cut(spark):
    retained = [row("kept", d) for d in (0, 1, 2, 8, 15)]
    lost = [row("lost", d) for d in (0, 1, 2)]
    low = [row("low", 0, level=3), row("low", 1), row("low", 2)]
    elsewhere = [row("moved", 0), row("moved", 1), row("moved", 1, loaded=5, app="other")]
    first, second, third = deliver(spark, [
        retained + lost + low + elsewhere,
        # Corrections in time for the second window, and a row that only shows the time.
        [row("lost", 9, loaded=28), row("x", 0, loaded=28, kind="role")],
        [row("kept", 8, loaded=40, logins=0), row("late", 0, loaded=40), row("late", 1, loaded=40)],
    ])[0]
    assert first == {}
    assert second == {("kept", 0): 2, ("lost", 0): 0}
    assert third == second | {("kept", 1): 2, ("kept", 2): 1, ("lost", 1): 1}


def test_samples_equal_the_batch_labels_when_nothing_is_late(spark):
    rows = [row(f"a{k}", d, logins=(k * d) % 3, level=20 + (k + d) % 40) for k in range(40) for d in range(6 + k % 18) if (k + d * d) % 4]
    rows += [row("a1", 5, logins=n) for n in (3, 9, -2, None)] + [row("end", 0, loaded=60)]
    rows.sort(key=lambda r: r[-1].date())
    cuts = [len(rows) // 3, 2 * len(rows) // 3]
    seen, days = deliver(spark, [rows[: cuts[0]], rows[cuts[0] : cuts[1]], rows[cuts[1] :]])
    batch = windows.is_sample(windows.windows_of(cohorts.account_panel(days), {"": tuple(RULES.values())}))
    want = {(r["account_id"], (r["window_start"] - START).days): r["label"] for r in batch.collect()}
    assert seen[-1] == want and set(want.values()) == {0, 1, 2}


def test_spans_that_do_not_fit_are_refused(spark):
    with pytest.raises(ValueError, match="32 days"):
        window_labels(spark.createDataFrame([], DAY_SCHEMA), horizon=30)
