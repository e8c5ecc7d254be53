"""The jobs from stored tables to their reports, and what they write beside them."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from lapse.functions import decode_map
from lapse.plans import clusters, daily, jobs, samples, snapshots
from lapse.sources.warehouse import MissingDaysError

ROOT = data_dir("sf0.01")
KEYS = ["account_id", "window_start"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("change", [{"n_days": 14}, {"horizon": 30}])
def test_window_panel_reaches_as_far_as_its_labels(spark, change):
    whole = daily.panel(spark, ROOT)
    want = daily.quantized_samples(whole, **change).groupBy("label").count()
    assert rows_of(daily.quantized_series_windows(spark, ROOT, **change).groupBy("label").count()) == rows_of(want)


def test_retention_job_reports_days_with_samples(spark, tmp_path):
    train, evals = ("2016-03-10", "2016-03-20"), ("2016-03-21", "2016-03-28")
    report = jobs.retention_job(spark, ROOT, model_path=f"{tmp_path}/model", train_range=train, eval_range=evals)
    labels = snapshots.retention_labels(spark, ROOT, train[0], evals[1])
    want = {(r["dt"], r["count"]) for r in labels.groupBy("dt").count().collect()}
    got = report.collect()
    assert {(r["dt"], r["samples"]) for r in got} == want
    assert all((r["range"] == "train") == (str(r["dt"]) <= train[1]) for r in got)
    assert "2016-03-27" not in {str(r["dt"]) for r in got}  # its label day has no snapshots
    ranges = spark.read.parquet(f"{tmp_path}/model-ranges").collect()
    assert sum(r["samples"] for r in ranges) == labels.count()
    with pytest.raises(MissingDaysError, match="2016-04-10"):
        jobs.retention_job(spark, ROOT, train_range=train, eval_range=evals, on_missing="stop")


def test_horizon_changes_labels(spark):
    span = ("2016-03-01", "2016-03-10")
    by_week, by_month = (rows_of(jobs.retention_samples(spark, ROOT, *span, horizon=h).select("account_id", "dt", "label"))
                         for h in (7, 30))
    assert by_week != by_month


def test_three_state_job_lists_all_cells(spark):
    report = jobs.three_state_job(spark, ROOT, train_range=("2016-03-01", "2016-03-06"), eval_range=("2016-03-07", "2016-03-09"))
    per_day = report.groupBy("range", "dt").agg(F.count("*").alias("cells"), F.sum("share").alias("share")).collect()
    assert per_day and all(r["cells"] == 9 and abs(r["share"] - 1) < 1e-9 for r in per_day)


def test_class_metrics_agree_with_their_jobs(spark):
    got = jobs.class_metrics_per_range(spark, ROOT).collect()
    assert len({(r["job"], r["range"], r["class"]) for r in got}) == len(got) == 12
    for job in ("cascade", "cluster"):
        for span in ("train", "eval"):
            part = [r for r in got if (r["job"], r["range"]) == (job, span)]
            assert sum(r["support"] for r in part) == sum(r["predicted"] for r in part)
    supports = {r["class"]: r["support"] for r in got if (r["job"], r["range"]) == ("cascade", "train")}
    assert supports == {r["label"]: r["count"] for r in daily.horizon_labels(spark, ROOT).groupBy("label").count().collect()}


def test_default_centres_tell_classes_apart(spark):
    assert clusters.cluster_classify(spark, ROOT).select("prediction").distinct().count() > 1


def test_fitted_clusters_cover_their_class(spark):
    got = clusters.fitted_clusters(spark, ROOT).collect()
    sizes = {r["label"]: r["count"] for r in clusters.samples(spark, ROOT).groupBy("label").count().collect()}
    for label, size in sizes.items():
        part = [r for r in got if r["label"] == label]
        assert sum(r["n"] for r in part) == size and abs(sum(r["share"] for r in part) - 1) < 1e-9


def test_sample_file_job_reports_batches_only(spark, tmp_path):
    got = samples.sample_file_job(spark, ROOT, f"{tmp_path}/model").collect()
    assert got and all(r["split"] == "predict" and r["batch"].startswith("2016-") for r in got)
    assert spark.read.parquet(f"{tmp_path}/model-summary").first()["batches"] == len(got)


def test_tuned_model_report_chooses_greatest_auc(spark):
    got = samples.tuned_model_report(spark, ROOT, grid=(1e-4, 1e-1), folds=2).collect()
    assert [r["chosen"] for r in got].count(True) == 1
    assert next(r["auc"] for r in got if r["chosen"]) == max(r["auc"] for r in got)
    assert all(r["loglik"] <= 0 <= r["accuracy"] <= 1 for r in got)


def test_backtest_ignores_later_snapshots(spark):
    got = jobs.rolling_backtest(spark, ROOT, ["2016-02-10", "2016-03-08", "2016-03-22"]).orderBy("origin").collect()
    assert [r["train_samples"] for r in got] == sorted(r["train_samples"] for r in got)
    assert got[0]["train_samples"] == 0 and got[0]["recall"] is None and got[0]["eval_samples"] > 0
    assert got[2]["auc"] is not None


def test_active_accounts_are_scored_once(spark, tmp_path):
    for _ in range(2):
        got = jobs.score_active_accounts(spark, ROOT, "2016-04-20", target=f"{tmp_path}/active").collect()
        assert got and len({r["account_id"] for r in got}) == len(got)
        assert all(0 <= r["p_retained"] <= 1 and r["prediction"] == (r["p_retained"] > 0.4) for r in got)
    with pytest.raises(MissingDaysError):
        jobs.score_active_accounts(spark, ROOT, "2016-04-10")


def test_cohort_retention_counts_first_days(spark):
    got = jobs.cohort_retention(spark, ROOT)
    assert got.where("active > accounts or (day_no = 0 and accounts = 0)").count() == 0
    assert got.groupBy("cohort").agg(F.count_distinct("accounts").alias("n")).where("n <> 1").count() == 0
    day = got.where("day_no = 3 and active > 0").first()
    panel = daily.panel(spark, ROOT)
    cohort = panel.groupBy("account_id").agg(F.min("first_login_date").alias("c")).where(F.col("c") == day["cohort"])
    active = panel.where((F.col("dt") == F.date_add(F.lit(day["cohort"]), 3)) & (F.col("login_cnt") > 0))
    assert (cohort.count(), active.join(cohort, "account_id").count()) == (day["accounts"], day["active"])


def test_exported_lines_are_the_written_text(spark, tmp_path):
    got = jobs.export_labeled_samples(spark, ROOT, f"{tmp_path}/samples").collect()
    written = [r["value"] for r in spark.read.text(f"{tmp_path}/samples").collect()]
    assert sorted(written) == sorted(r["line"] for r in got)
    assert len({(r["dt"], r["account_id"]) for r in got}) == len(got)
    for r in got:
        fields = r["line"].split("\x01")
        assert len(fields) == 7 and fields[1] == r["account_id"] and fields[6] in ("0", "1")


def test_decode_map_keeps_last_of_repeated_keys(spark):
    text = "\x02".join(["a\x031", "b", "a\x032\x03x", "c\x03", "d\x03 "])
    frame = spark.createDataFrame([(text,), ("k",), (None,)], "t string")
    got = [r[0] for r in frame.select(decode_map("t")).collect()]
    assert got == [{"a": "2\x03x", "b": "\\N", "c": "\\N", "d": " "}, {"k": "\\N"}, None]
