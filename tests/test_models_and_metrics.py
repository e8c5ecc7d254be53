"""Evaluation, scoring and classification rules on hand-computed cases."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lapse.functions import quantize
from lapse.operators import clustering, evaluation, models, neighbors, pivots, score_counts, scoring
from lapse.plans import neighbors as neighbor_plans
from lapse.plans import samples as sample_plans


def test_confusion_and_class_metrics(spark):
    counts = [[1, 2, 3], [4, 4, 4], [5, 5, 5]]
    rows = [("d", a, p) for a in range(3) for p in range(3) for _ in range(counts[a][p])]
    df = spark.createDataFrame(rows, "dt string, label int, prediction int")
    cm = evaluation.confusion_matrix(df, "dt")
    assert cm.count() == 9
    assert abs(sum(r["share"] for r in cm.collect()) - 1.0) < 1e-12
    m = {r["class"]: r for r in evaluation.class_metrics(cm, "dt").collect()}
    assert m[0]["accuracy"] == pytest.approx(10 / 33)
    assert [m[c]["recall"] for c in range(3)] == pytest.approx([1 / 6, 1 / 3, 1 / 3])
    assert [m[c]["precision"] for c in range(3)] == pytest.approx([1 / 10, 4 / 11, 5 / 12])
    assert m[1]["headline"] and not m[0]["headline"]


def test_empty_cells_and_zero_denominators(spark):
    df = spark.createDataFrame([("d", 0, 0)], "dt string, label int, prediction int")
    m = {r["class"]: r for r in evaluation.class_metrics(evaluation.confusion_matrix(df, "dt"), "dt").collect()}
    assert m[1]["recall"] is None and m[1]["precision"] is None and m[0]["recall"] == 1.0


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "p double, label int")
    assert evaluation.auc(df).first()["auc"] == pytest.approx(0.875)
    one_class = spark.createDataFrame([(0.1, 1), (0.4, 1)], "p double, label int")
    assert evaluation.auc(one_class).first()["auc"] is None


def test_auc_bucketed_equals_single_pass(spark):
    rows = [((i * 37 % 101) / 101.0, (i * 7 % 3 == 0) * 1) for i in range(500)]
    df = spark.createDataFrame(rows, "p double, label int")
    exact = evaluation.auc(df).first()["auc"]
    bucketed = evaluation.auc(df, rows_per_bucket=20).first()["auc"]
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert exact == pytest.approx(brute) and bucketed == pytest.approx(brute)


def test_binary_threshold_rules(spark):
    df = spark.createDataFrame([([0.0],)], "features array<double>")
    on1 = scoring.score_binary(df, [0.0], 0.0, 0.5, threshold_on=1).first()
    on0 = scoring.score_binary(df, [0.0], 0.0, 0.5, threshold_on=0).first()
    assert on1["p"] == 0.5 and on1["prediction"] == 0 and on0["prediction"] == 1
    on1 = scoring.score_binary(df, [0.0], 0.0, 0.4, threshold_on=1).first()
    on0 = scoring.score_binary(df, [0.0], 0.0, 0.4, threshold_on=0).first()
    assert on1["prediction"] == 1 and on0["prediction"] == 0


def test_three_state_rule(spark):
    rows = [(0.1, 0.4, 0.5), (0.2, 0.3, 0.5), (0.4, 0.2, 0.4)]
    df = spark.createDataFrame(rows, "p0 double, p1 double, p2 double")
    got = [r[0] for r in df.select(scoring.three_state_decision(F.col("p0"), F.col("p1"), F.col("p2"), 0.4)).collect()]
    assert got == [1, 2, 0]


def test_nearest_neighbor_ties_go_to_smaller_class(spark):
    train = spark.createDataFrame([("t0", 0, [0]), ("t1", 1, [2]), ("t2", 1, [9])],
                                  "account_id string, label int, series array<bigint>")
    q = spark.createDataFrame([("q", 0, [1])], "account_id string, label int, series array<bigint>")
    r = neighbors.nearest_neighbor(q, train, keys=["account_id"]).first()
    assert r["d0"] == 1.0 and r["d1"] == 1.0 and r["prediction"] == 0
    train2 = train.filter("account_id != 't2'")
    assert neighbors.nearest_neighbor(q, train2, keys=["account_id"]).first()["prediction"] == 1


def test_nearest_neighbor_matches_brute_force_across_blocks(spark):
    import random
    rng = random.Random(5)
    train_rows = [(f"t{i}", rng.randint(0, 1), [rng.randint(0, 4) for _ in range(3)]) for i in range(300)]
    query_rows = [(f"q{i}", 0, [rng.randint(0, 4) for _ in range(3)]) for i in range(80)]
    schema = "account_id string, label int, series array<bigint>"
    train, q = spark.createDataFrame(train_rows, schema), spark.createDataFrame(query_rows, schema)
    got = {r["account_id"]: (r["d0"], r["d1"]) for r in
           neighbors.nearest_neighbor(q, train, keys=["account_id"], block_rows=7).collect()}
    for name, _, v in query_rows:
        d = {c: min(math.dist(v, t) for _, lab, t in train_rows if lab == c) for c in (0, 1)}
        assert got[name] == pytest.approx((d[0], d[1]))


def test_strictly_nearest_rule(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (1.0, 5.0, 2.0), (3.0, 5.0, 2.0), (None, 1.0, 2.0)],
                               "a double, b double, c double")
    got = [r[0] for r in df.select(neighbors.strictly_least_rule(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [1, 0, 2, 1]


def test_rare_clusters_and_classify(spark):
    profiles = spark.createDataFrame([(0, 0, 97), (0, 1, 2), (0, 2, 1)], "label int, cluster int, n bigint")
    flags = {r["cluster"]: r["rare"] for r in clustering.flag_rare_clusters(profiles, 0.1).collect()}
    assert flags == {0: False, 1: True, 2: True}
    assert not any(r["rare"] for r in clustering.flag_rare_clusters(profiles, 0.0).collect())
    centres = {0: [[0.0], [2.0]], 1: [[3.0], [100.0]], 2: [[50.0], [60.0]]}
    q = spark.createDataFrame([([1],)], "series array<bigint>")
    assert clustering.cluster_classify(q, centres).first()["prediction"] == 1
    assert clustering.cluster_classify(q, centres, normalize=False).first()["prediction"] == 0


def test_cluster_profiles_population_spread(spark):
    df = spark.createDataFrame([(0, [0, 0]), (0, [2, 4]), (0, [10, 10])], "label int, series array<bigint>")
    prof = {r["cluster"]: r for r in clustering.cluster_profiles(df, {0: [[1.0, 1.0], [10.0, 10.0], [99.0, 99.0]]}).collect()}
    assert prof[0]["n"] == 2 and prof[0]["center"] == [1.0, 2.0] and prof[0]["radius"] == [1.0, 2.0]
    assert prof[2]["n"] == 0 and prof[2]["center"] is None
    avg = clustering.average_radius(clustering.cluster_profiles(df, {0: [[1.0, 1.0], [10.0, 10.0]]})).first()
    assert avg["avg_radius"] == pytest.approx(2 * math.sqrt(5) / 3)


def test_kmeans_recovers_planted_clusters(spark):
    rows = [(0, [0 + i % 2, 0]) for i in range(20)] + [(0, [50 + i % 2, 50]) for i in range(20)]
    df = spark.createDataFrame(rows, "label int, series array<bigint>")
    centres = clustering.fit_class_kmeans(df, k=2, seed=3)
    found = sorted(round(c[0]) for c in centres[0])
    assert found == [0, 50] or found == [1, 50] or found == [0, 51] or found == [1, 51]


def _random_rows(n, prefix, labels, dims, top, seed):
    import random
    rng = random.Random(seed)
    return [(f"{prefix}{i}", rng.choice(labels), [rng.randint(0, top) for _ in range(dims)]) for i in range(n)]


SERIES_SCHEMA = "account_id string, label int, series array<bigint>"


def test_mean_distance_matches_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CHUNK_ROWS", 5)
    train_rows = _random_rows(120, "t", [0, 1, 2], 3, 4, 11)
    query_rows = _random_rows(40, "q", [0], 3, 4, 12)
    train = spark.createDataFrame(train_rows, SERIES_SCHEMA)
    q = spark.createDataFrame(query_rows, SERIES_SCHEMA)
    got = {r["account_id"]: r["prediction"] for r in
           neighbors.mean_distance_classify(q, train, keys=["account_id"], block_rows=7).collect()}
    for name, _, v in query_rows:
        m = {c: sum(math.dist(v, t) for _, lab, t in train_rows if lab == c)
             / sum(1 for _, lab, _ in train_rows if lab == c) for c in (0, 1, 2)}
        want = 0 if m[0] < m[1] and m[0] < m[2] else 2 if m[2] < m[0] and m[2] < m[1] else 1
        assert got[name] == want


def test_class_separation_matches_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CHUNK_ROWS", 3)
    # Repeated vectors and an all-zero one exercise the counts and the 0/0 case.
    rows = _random_rows(60, "t", [0, 1], 2, 3, 21) + [("z1", 0, [0, 0]), ("z2", 0, [0, 0])]
    train = spark.createDataFrame(rows, SERIES_SCHEMA)
    got = {(r["class_a"], r["class_b"]): r for r in neighbors.class_separation(train, block_rows=5).collect()}

    def q(a, b):
        den = sum(x * x for x in a) + sum(x * x for x in b)
        return 0.0 if den == 0 else math.dist(a, b) / den

    for ca, cb in ((0, 0), (0, 1), (1, 1)):
        vals = [q(a, b) for _, la, a in rows if la == ca for _, lb, b in rows if lb == cb]
        r = got[(ca, cb)]
        assert r["pairs"] == len(vals)
        assert (r["min_q"], r["mean_q"], r["max_q"]) == pytest.approx((min(vals), sum(vals) / len(vals), max(vals)))
    assert (1, 0) not in got


def test_approximate_nearest_neighbor_bounds_and_exact_limit(spark):
    schema = "account_id string, label int, features array<double>"
    train_rows = [(a, lab, [float(x) for x in v]) for a, lab, v in _random_rows(200, "t", [0, 1], 4, 50, 31)]
    query_rows = [(a, lab, [float(x) for x in v]) for a, lab, v in _random_rows(60, "q", [0, 1], 4, 50, 32)]
    train = spark.createDataFrame(train_rows, schema)
    q = spark.createDataFrame(query_rows, schema)
    true = {name: {c: min(math.dist(v, t) for _, lab, t in train_rows if lab == c) for c in (0, 1)}
            for name, _, v in query_rows}
    # With every cell searched the result is exact; with few, no distance may lie below the true one.
    whole = {r["account_id"]: r for r in neighbors.approximate_nearest_neighbor(
        q, train, keys=["account_id"], probes=1_000, block_rows=16).collect()}
    some = {r["account_id"]: r for r in neighbors.approximate_nearest_neighbor(
        q, train, keys=["account_id"], probes=1, block_rows=16).collect()}
    assert set(whole) == set(some) == set(true)
    for name, d in true.items():
        assert (whole[name]["d0"], whole[name]["d1"]) == pytest.approx((d[0], d[1]))
        assert some[name]["d0"] >= d[0] - 1e-9 and some[name]["d1"] >= d[1] - 1e-9
        assert some[name]["prediction"] in (0, 1)


def test_searches_compare_few_vectors_and_find_the_nearest(spark):
    train, _ = neighbor_plans._train_and_queries(spark, data_dir("sf0.01"))
    for series, probes in (("series", 4), ("features", 4)):
        vectors = train.where("label in (0, 1)").select(series, "label").distinct().count()
        exact = neighbors.nearest_distances(train, train, series=series)
        some = neighbors.nearest_distances(train, train, series=series, probes=probes, exact=False)
        both = exact.join(some.select("qvec", F.col("d2_0").alias("s0"), F.col("d2_1").alias("s1"), F.col("compared").alias("fewer")), "qvec")
        got = both.agg(F.avg("compared").alias("exact"), F.avg("fewer").alias("some"), F.count("*").alias("n"),
                       F.avg(((F.col("d2_0") == F.col("s0")).cast("int") + (F.col("d2_1") == F.col("s1")).cast("int")) / 2).alias("recall")).first()
        print(series, vectors, got)
        assert got["exact"] < 0.5 * vectors and got["some"] < got["exact"] and got["recall"] >= 0.9


def test_grouped_auc_without_broadcast_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "BROADCAST_CUTS", 0)
    rows = [(f"g{i % 3}", (i * 37 % 101) / 101.0, ((i // 3) * 7 % 4 == 0) * 1) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, p double, label int")
    got = {r["g"]: r["auc"] for r in evaluation.auc(df, "g", rows_per_bucket=20).collect()}
    for g in ("g0", "g1", "g2"):
        pos = [p for gg, p, y in rows if gg == g and y == 1]
        neg = [p for gg, p, y in rows if gg == g and y == 0]
        brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
        assert got[g] == pytest.approx(brute)


def test_great_scores_give_probabilities(spark):
    rows = spark.createDataFrame([([1.0, 0.0],), ([0.0, 1.0],), ([-1.0, -1.0],), ([0.0, 0.0],)], "features array<double>")
    got = [tuple(r)[1:] for r in scoring.score_three_state(rows, [800.0, 700.0], 0.0, [0.0, 900.0], 0.0).collect()]
    want = [(0, 1, 0), (0, math.exp(-200), 1), (1, 0, 0), (1 / 3, 1 / 3, 1 / 3)]
    assert [r[:3] for r in got] == [pytest.approx(w) for w in want]
    assert [r[3] for r in got[:3]] == [1, 2, 0]


def test_absent_class_gets_no_probability(spark):
    rows = spark.createDataFrame([([float(k)], int(k > 4)) for k in range(10)], "features array<double>, label int")
    weights = models.pivot_on_class_zero(models.fit_multinomial(rows))
    got = scoring.score_three_state(rows, *weights).collect()
    assert all(r["p2"] == 0 and abs(r["p0"] + r["p1"] - 1) < 1e-12 for r in got)
    assert got[0]["p0"] > 0.5 > got[9]["p0"]


def test_quantized_values_keep_all_digits(spark):
    values = [2**62 + 1, -(2**62) - 1, 7, -7, 0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert [r[0] for r in rows.select(quantize("v", 2)).collect()] == [2**61, -(2**61), 3, -3, 0, None]


def test_tuned_job_reports_held_out_figures(spark, tmp_path):
    got = sample_plans.tuned_sample_file_job(spark, data_dir("sf0.01"), (1e-4, 1e-1), 2, f"{tmp_path}/tuned").collect()
    tuning = {float(r["batch"]): r["auc"] for r in got if r["split"] == "tuning"}
    held_out = spark.read.parquet(f"{tmp_path}/tuned-held-out").collect()
    assert [r["penalty"] for r in held_out] == [max(tuning, key=tuning.get)]
    assert held_out[0]["rows"] == next(r["rows"] for r in got if r["split"] == "tuning")
    assert 0.5 < held_out[0]["accuracy"] <= 1 and held_out[0]["loglik"] < 0
    assert spark.read.parquet(f"{tmp_path}/tuned-summary").first()["batches"] == sum(r["split"] == "predict" for r in got)


def test_periods_equal_metrics_of_their_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(score_counts, "SCORES_A_BUCKET", 7)
    chance, scored = random.Random(3), []
    rows = [(f"b{k % 5}", chance.randint(0, 30) / 30, chance.randint(0, 1) if k % 5 else 1) for k in range(400)]
    table = spark.createDataFrame(rows, "batch string, p double, label int")

    def score(some):
        scored.append(some.select("batch").distinct().count())
        return some.withColumn("prediction", (F.col("p") > 0.4).cast("int"))

    score_counts.add_batches(table.where("batch < 'b3'"), score, f"{tmp_path}/counts")
    score_counts.add_batches(table, score, f"{tmp_path}/counts")
    assert scored == [3, 2]  # later batches are added without scoring the earlier ones
    got = {(r["first_batch"], r["last_batch"]): tuple(r)[2:] for r in score_counts.period_metrics(spark, f"{tmp_path}/counts").collect()}
    assert len(got) == 15
    for (first, last), values in got.items():
        part = [(p, y) for b, p, y in rows if first <= b <= last]
        pos, neg = [p for p, y in part if y], [p for p, y in part if not y]
        hits, right = sum(p > 0.4 for p in pos), sum((p > 0.4) == y for p, y in part)
        area = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg)) if neg else None
        want = (len(part), hits / len(pos), hits / sum(p > 0.4 for p, _ in part), right / len(part), area)
        assert values == (pytest.approx(want) if neg else want)


def test_single_batches_equal_their_own_report(spark):
    root = data_dir("sf0.01")
    want = {r["batch"]: tuple(r)[2:] for r in sample_plans.evaluate_batches(spark, root).collect()}
    got = sample_plans.metrics_by_period(spark, root).where("first_batch = last_batch").collect()
    assert {r["first_batch"] for r in got} == set(want)
    assert all(tuple(r)[2:] == pytest.approx(want[r["first_batch"]]) for r in got)


def test_squared_distances_are_exact_and_take_no_more_memory_than_their_result():
    rng = np.random.default_rng(5)
    whole = rng.integers(0, 100_000, (600, 29)).astype(np.float64)
    tracemalloc.start()
    got = pivots.squared_distances(whole, whole[:500])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * got.nbytes
    assert got[7, 9] == sum((int(a) - int(b)) ** 2 for a, b in zip(whole[7], whole[9]))
    assert (np.diag(got) == 0).all()
    near = np.array([[1e8 + 0.25], [1e8 + 0.5]])  # a product would lose what tells these apart
    assert pivots.squared_distances(near, near).tolist() == [[0, 0.0625], [0.0625, 0]]
    huge = np.array([[2.0**40], [2.0**40 + 1]])
    assert pivots.squared_distances(huge, huge).tolist() == [[0, 1], [1, 0]]


def test_blocks_grow_before_they_become_many():
    assert [neighbors._blocks(n, 4096) for n in (0, 4096, 4097, 60_000, 1_000_000)] == [1, 1, 2, 15, 16]
    assert neighbors._blocks(3_000_000, 4096) == 46


def test_class_separation_compares_each_pair_of_blocks_once(spark):
    rows = spark.createDataFrame([([float(k), 0.0],) for k in range(40)], "v array<double>")
    cells = neighbors._grid(rows, rows.select(F.col("v").alias("w")), "v", "w", 5, half=True).applyInPandas(
        lambda left, right: left[["_qb", "_tb"]].drop_duplicates(), "_qb int, _tb int").distinct().collect()
    assert cells and all(c["_qb"] <= c["_tb"] for c in cells)
