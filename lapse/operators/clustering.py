"""Behaviour clusters per class, and a soft-membership classifier built on them.

K-means runs as a distributed MLlib fit per class (a handful of classes, so
the loop over classes is a loop over jobs, not over data). Everything after
the fit uses the centres, which are ``classes x k`` small vectors with a
known bound: they are inlined into column expressions, so assigning samples,
profiling clusters and classifying need no join and no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions import squared_distance
from lapse.operators.models import as_vectors
from lapse.session import stored

Centres = Mapping[int, Sequence[Sequence[float]]]


def _lit_vec(v: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in v])


def fit_kmeans(df: DataFrame, k: int, seed: int = 7, max_iter: int = 100, tol: float = 0.001 ** 0.5,
               init_mode: str = "k-means||",
               series: str = "series") -> list[list[float]]:
    """Lloyd's k-means on squared Euclidean distance, seeded from input rows
    (``k-means||`` by default, ``random`` on request; both can find fewer
    than ``k`` centres on data with few distinct vectors). Returns the
    centres found. ``k = 1`` is the element-wise mean."""
    data = as_vectors(df.select(F.col(series).cast("array<double>").alias("series")), "series")
    if k <= 1:
        row = data.select(F.array(*[F.avg(F.col("series")[i]) for i in range(_length(df, series))])).first()
        return [list(row[0])]
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode=init_mode,
                   featuresCol="fv", distanceMeasure="euclidean").fit(data)
    return [[float(x) for x in c] for c in model.clusterCenters()]


def _length(df: DataFrame, series: str) -> int:
    first = df.select(series).first()
    return len(first[0]) if first else 0


def fit_class_kmeans(df: DataFrame, k: int = 3, seed: int = 7, max_iter: int = 100,
                     series: str = "series", label: str = "label",
                     parallelism: int = 4) -> dict[int, list[list[float]]]:
    """One k-means model per class. A class with fewer than ``k`` distinct
    vectors gets as many clusters as it has distinct vectors. The per-class
    fits are independent distributed jobs, submitted up to ``parallelism``
    at a time."""
    distinct = {r[0]: r[1] for r in df.groupBy(label).agg(F.count_distinct(series)).collect()}

    def one(c) -> list[list[float]]:
        return fit_kmeans(df.filter(F.col(label) == c), min(k, distinct[c]), seed, max_iter, series=series)

    classes = sorted(distinct)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(one, classes))
    return {int(c): v for c, v in zip(classes, fitted)}


def centres_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    """The centres as a table ``(label, cluster, center)``."""
    rows = [(int(c), i, [float(x) for x in v]) for c, vs in centres.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "label int, cluster int, center array<double>")


def assign_clusters(df: DataFrame, centres: Centres, series: str = "series", label: str = "label") -> DataFrame:
    """Add ``cluster``: the nearest centre of the sample's own class by
    squared Euclidean distance, ties to the lower number."""
    expr = F.lit(None).cast("int")
    for c, vs in centres.items():
        cands = F.array(*[F.struct(squared_distance(series, _lit_vec(v)).alias("d"), F.lit(i).alias("i"))
                          for i, v in enumerate(vs)])
        expr = F.when(F.col(label) == c, F.array_min(cands)["i"]).otherwise(expr)
    return df.withColumn("cluster", expr)


def cluster_profiles(df: DataFrame, centres: Centres, series: str = "series", label: str = "label") -> DataFrame:
    """Size, member mean and per-slot population standard deviation of every
    ``(class, cluster)``; clusters without members get ``n = 0`` and null
    vectors."""
    n_slots = max((len(v) for vs in centres.values() for v in vs), default=0)
    assigned = assign_clusters(df, centres, series, label)
    slots = [F.col(series)[i].cast("double") for i in range(n_slots)]
    g = assigned.groupBy(F.col(label).alias("label"), "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(s).alias(f"_m{i}") for i, s in enumerate(slots)],
        *[F.stddev_pop(s).alias(f"_s{i}") for i, s in enumerate(slots)],
    ).select("label", "cluster", "n",
             F.array(*[F.col(f"_m{i}") for i in range(n_slots)]).alias("center"),
             F.array(*[F.col(f"_s{i}") for i in range(n_slots)]).alias("radius"))
    grid = centres_frame(df.sparkSession, centres).select("label", "cluster")
    return grid.join(g, ["label", "cluster"], "left").select(
        "label", "cluster", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "center", "radius")


def average_radius(profiles: DataFrame) -> DataFrame:
    """Per class: ``sum(n * |radius|) / sum(n)`` over its non-empty clusters."""
    norm = F.sqrt(F.aggregate("radius", F.lit(0.0), lambda a, x: a + x * x))
    return profiles.filter(F.col("n") > 0).groupBy("label").agg(
        (F.sum(F.col("n") * norm) / F.sum("n")).alias("avg_radius"))


def flag_rare_clusters(profiles: DataFrame, rho: float = 0.1) -> DataFrame:
    """``share = n / class total``; a cluster is rare when ``share < rho / k``,
    ``k`` being the class's number of non-empty clusters."""
    live = profiles.filter(F.col("n") > 0)
    per_class = live.groupBy("label").agg(F.sum("n").alias("_tot"), F.count(F.lit(1)).alias("_k"))
    return live.join(per_class, "label").select(
        "label", "cluster", (F.col("n") / F.col("_tot")).alias("share"),
        ((F.col("n") / F.col("_tot")) < F.lit(rho) / F.col("_k")).alias("rare"))


def cluster_classify(df: DataFrame, centres: Centres, rare: Mapping[tuple[int, int], bool] | None = None,
                     normalize: bool = True, series: str = "series") -> DataFrame:
    """Predict the class whose clusters hold the sample most strongly.

    Membership in a cluster is ``1 / (1 + squared distance)``; with
    ``normalize`` it is divided by the sum over that class's clusters. Rare
    clusters then count 0. A class scores its largest membership; the highest
    score wins, ties to the lowest class."""
    rare = rare or {}
    scored = []
    for c in sorted(centres):
        us = [F.lit(1.0) / (F.lit(1.0) + squared_distance(series, _lit_vec(v))) for v in centres[c]]
        total = us[0]
        for u in us[1:]:
            total = total + u
        vals = [(u / total if normalize else u) for u in us]
        vals = [F.lit(0.0) if rare.get((c, i), False) else v for i, v in enumerate(vals)]
        scored.append(F.struct(F.array_max(F.array(*vals)).alias("s"), F.lit(-c).alias("neg")))
    best = F.array_max(F.array(*scored))
    return df.withColumn("prediction", (-best["neg"]).cast("int"))


def rare_map(flags: DataFrame) -> dict[tuple[int, int], bool]:
    """Rare flags as a small dictionary (one entry per cluster)."""
    return {(r["label"], r["cluster"]): bool(r["rare"]) for r in flags.collect()}


def radius_sweep(df: DataFrame, ks: Sequence[int] = range(2, 10), seed: int = 7,
                 series: str = "series", label: str = "label", parallelism: int = 4) -> DataFrame:
    """Average cluster radius per class for each k, and the clusters found.

    Every ``(class, k)`` fit is its own distributed k-means job; up to
    ``parallelism`` of them are submitted at once from a thread pool, so
    small classes do not leave the cluster idle between fits."""
    spark = df.sparkSession
    df = stored(df, "cluster-samples")
    distinct = {r[0]: r[1] for r in df.groupBy(label).agg(F.count_distinct(series)).collect()}

    def one(c: int, k: int) -> tuple:
        part = df.filter(F.col(label) == c)
        centres = {c: fit_kmeans(part, min(k, distinct[c]), seed, series=series)}
        r = average_radius(cluster_profiles(part, centres, series, label)).first()
        return (int(c), int(k), len(centres[c]), float(r["avg_radius"]) if r else None)

    tasks = [(c, k) for c in sorted(distinct) for k in ks]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(lambda ck: one(*ck), tasks))
    return spark.createDataFrame(rows, "label int, k int, clusters int, avg_radius double")
