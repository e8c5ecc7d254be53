"""Distance-based classifiers and class separation over window series.

Equal vectors are collapsed first (exact): training rows become distinct
``(vector, label)`` with a count, queries become distinct vectors. Integer
login series collapse by orders of magnitude.

* The nearest training vector is found through an index of pivots, which rules out
  most of the others unseen (see ``pivots``).
* Mean distances and class separation need every pair. Distinct query vectors are hashed
  into ``QB`` blocks and training vectors into ``TB`` blocks, each query row
  is sent to the ``TB`` blocks of its row and each training row to the
  ``QB`` blocks of its column, and every ``(query block, training block)``
  cell is co-grouped into one task that reduces its pairs in NumPy to one
  partial row per query (a sum, a count). Block counts follow the
  data size, so a cell never holds more than some ``GROWN`` times ``block_rows`` vectors a
  side; no task sees a whole class and no pair is ever emitted as a row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions import squared_distance
from lapse.operators.pivots import BLOCK_ROWS, CHUNK_ROWS, PivotIndex, block_partitions
from lapse.operators.pivots import matrix as _matrix
from lapse.operators.pivots import squared_distances as _squared_distances


MANY_BLOCKS = 16  # blocks a side that keep a cluster busy
GROWN = 16


def _blocks(n: int, block_rows: int) -> int:
    """Blocks for ``n`` vectors. Every vector is sent to all blocks of the other side, so
    beyond ``MANY_BLOCKS`` the blocks grow first, up to ``GROWN`` times."""
    return max(1, min(math.ceil(n / block_rows), MANY_BLOCKS), math.ceil(n / (GROWN * block_rows)))


def _grid(queries: DataFrame, train: DataFrame, qvec: str, tvec: str, block_rows: int, half: bool = False):
    """Spread distinct queries and training rows over the block grid, or with ``half``
    over its cells on and above the diagonal.

    A cell is light in bytes but heavy in arithmetic, so both sides are
    partitioned by cell with an explicit count: adaptive execution would
    otherwise merge the small cell partitions into a few tasks and run the
    cells one after another."""
    qb = _blocks(queries.count(), block_rows)
    tb = _blocks(train.count(), block_rows)
    n = block_partitions(qb * tb)
    # Cell keys get one type on both sides, so both hash to the same partition.
    q = queries.select("*", F.pmod(F.xxhash64(qvec), F.lit(qb)).cast("int").alias("_qb"),
                       F.explode(F.sequence(F.lit(0), F.lit(tb - 1))).alias("_tb"))
    t = train.select("*", F.pmod(F.xxhash64(tvec), F.lit(tb)).cast("int").alias("_tb"),
                     F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("_qb"))
    if half:
        q, t = q.where("_qb <= _tb"), t.where("_qb <= _tb")
    q, t = q.repartition(n, "_qb", "_tb"), t.repartition(n, "_qb", "_tb")
    return q.groupBy("_qb", "_tb").cogroup(t.groupBy("_qb", "_tb"))


def training_vectors(train: DataFrame, series: str = "series", label: str = "label") -> DataFrame:
    """Distinct ``(vector, label)`` with the number of rows holding them."""
    return train.groupBy(F.col(series).alias("tvec"), F.col(label).alias("tlabel")).agg(
        F.count(F.lit(1)).alias("tn"))


def class_sizes(train: DataFrame, label: str = "label") -> dict[int, int]:
    """Training rows per class (one small row per class)."""
    return {r[0]: r[1] for r in train.groupBy(label).count().collect()}


def nearest_distances(queries: DataFrame, train: DataFrame, classes: Sequence[int] = (0, 1),
                      series: str = "series", label: str = "label", block_rows: int = BLOCK_ROWS,
                      probes: int = 1, exact: bool = True) -> DataFrame:
    """Per distinct query vector ``qvec``: the least squared Euclidean distance
    to a training row of each class, as ``d2_<class>`` (null when the class
    has no training rows), and the number of distances it took (``compared``).
    For ``probes`` and ``exact`` see ``PivotIndex.nearest``."""
    vectors = train.filter(F.col(label).isin(list(classes))).select(
        F.col(series).cast("array<double>").alias("tvec"), F.col(label).alias("tlabel")).distinct()
    distinct = queries.select(F.col(series).cast("array<double>").alias("qvec")).distinct()
    return PivotIndex(vectors, classes).nearest(distinct, block_rows, probes, exact)


def nearest_neighbor(queries: DataFrame, train: DataFrame, series: str = "series", label: str = "label",
                     keys: Sequence[str] = ("account_id", "window_start"),
                     block_rows: int = BLOCK_ROWS, probes: int = 1, exact: bool = True) -> DataFrame:
    """Exact 1-NN between classes 0 and 1 of ``train``.

    ``d0``/``d1`` are the least Euclidean distances to each class (a query
    may match itself). Prediction 0 when ``d0 < d1``, 1 when ``d1 < d0``; a
    tie goes to the class with fewer training rows, class 1 when equal.
    Equal vectors always get equal results."""
    sizes = class_sizes(train.filter(F.col(label).isin(0, 1)), label)
    tie = 0 if sizes.get(0, 0) < sizes.get(1, 0) else 1
    dist = nearest_distances(queries, train, (0, 1), series, label, block_rows, probes, exact)
    q = queries.select(*keys, label, F.col(series).cast("array<double>").alias("qvec"))
    joined = q.join(dist, "qvec", "left")
    d0, d1 = F.col("d2_0"), F.col("d2_1")
    pred = (
        F.when(d0.isNull() & d1.isNull(), F.lit(None))
        .when(d1.isNull() | (d0 < d1), 0)
        .when(d0.isNull() | (d1 < d0), 1)
        .otherwise(tie)
    )
    return joined.select(*keys, label, F.sqrt(d0).alias("d0"), F.sqrt(d1).alias("d1"),
                         pred.cast("int").alias("prediction"))


def approximate_nearest_neighbor(queries: DataFrame, train: DataFrame, features: str = "features",
                                 label: str = "label", keys: Sequence[str] = ("account_id", "window_start"),
                                 probes: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``nearest_neighbor`` on continuous features, searching for each class only the
    cells of the ``probes`` nearest pivots that have vectors of it. Distances are never
    too small; with more probes fewer are too great."""
    return nearest_neighbor(queries, train, features, label, keys, block_rows, probes, exact=False)


def mean_distances(queries: DataFrame, train: DataFrame, classes: Sequence[int] = (0, 1, 2),
                   series: str = "series", label: str = "label",
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per distinct query vector: the mean Euclidean distance to all training
    rows of each class (repeats counted), as ``m_<class>``."""
    t = training_vectors(train, series, label)
    q = queries.select(F.col(series).alias("qvec")).distinct()
    classes = [int(c) for c in classes]

    sum_cols = [f"s_{c}" for c in classes]
    n_cols = [f"n_{c}" for c in classes]

    def cell(qpdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty:
            return pd.DataFrame({"qvec": pd.Series([], dtype=object),
                                 **{c: [] for c in sum_cols + n_cols}})
        qm = _matrix(qpdf["qvec"])
        res = {"qvec": list(qpdf["qvec"])}
        for c in classes:
            sel = tpdf[tpdf["tlabel"] == c] if not tpdf.empty else tpdf
            if sel.empty:
                res[f"s_{c}"] = [None] * len(qm)
                res[f"n_{c}"] = [0] * len(qm)
                continue
            tm = _matrix(sel["tvec"])
            w = sel["tn"].to_numpy(dtype=np.float64)
            total = np.zeros(len(qm))
            for lo in range(0, len(tm), CHUNK_ROWS):
                for first in range(0, len(qm), BLOCK_ROWS):
                    d = _squared_distances(qm[first:first + BLOCK_ROWS], tm[lo:lo + CHUNK_ROWS])
                    total[first:first + BLOCK_ROWS] += np.sqrt(d, out=d) @ w[lo:lo + CHUNK_ROWS]
            res[f"s_{c}"] = total
            res[f"n_{c}"] = [int(w.sum())] * len(qm)
        return pd.DataFrame(res)

    qd = q.select(F.col("qvec").cast("array<double>").alias("qvec"))
    td = t.select(F.col("tvec").cast("array<double>").alias("tvec"), "tlabel", "tn")
    schema = "qvec array<double>, " + ", ".join([f"{c} double" for c in sum_cols] + [f"{c} bigint" for c in n_cols])
    parts = _grid(qd, td, "qvec", "tvec", block_rows).applyInPandas(cell, schema)
    return parts.groupBy("qvec").agg(*[
        F.try_divide(F.sum(f"s_{c}"), F.sum(f"n_{c}")).alias(f"m_{c}") for c in classes])


def strictly_least_rule(d0: Column, d1: Column, d2: Column) -> Column:
    """0 when ``d0`` is strictly least, 2 when ``d2`` is, otherwise 1; a null
    distance (a class without samples) counts as infinitely far."""
    inf = F.lit(float("inf"))
    a, b, c = F.coalesce(d0, inf), F.coalesce(d1, inf), F.coalesce(d2, inf)
    return F.when((a < b) & (a < c), 0).when((c < a) & (c < b), 2).otherwise(1)


def mean_distance_classify(queries: DataFrame, train: DataFrame, series: str = "series",
                           label: str = "label", keys: Sequence[str] = ("account_id", "window_start"),
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Classify by the mean distance to all training rows of each class."""
    m = mean_distances(queries, train, (0, 1, 2), series, label, block_rows)
    q = queries.select(*keys, label, F.col(series).cast("array<double>").alias("qvec"))
    joined = q.join(m, "qvec", "left")
    return joined.select(*keys, label,
                         strictly_least_rule(F.col("m_0"), F.col("m_1"), F.col("m_2")).alias("prediction"))


def class_centroids(train: DataFrame, series: str = "series", label: str = "label") -> DataFrame:
    """Rows per class and the element-wise mean of their vectors."""
    first = train.select(series).first()
    n = len(first[0]) if first else 0
    aggs = [F.avg(F.col(series)[i].cast("double")).alias(f"_c{i}") for i in range(n)]
    g = train.groupBy(label).agg(F.count(F.lit(1)).alias("samples"), *aggs)
    return g.select(label, "samples", F.array(*[F.col(f"_c{i}") for i in range(n)]).alias("center"))


def nearest_centroid(queries: DataFrame, centroids: DataFrame, series: str = "series",
                     label: str = "label", keys: Sequence[str] = ("account_id", "window_start")) -> DataFrame:
    """Predict 0 or 2 only when that class's centroid is strictly nearest,
    otherwise 1. The centroids (one per class) are inlined as literals."""
    cents = {r[label]: r["center"] for r in centroids.collect()}
    q = queries.select(*keys, label, series)

    def dist(c: int) -> Column:
        if c not in cents:
            return F.lit(None).cast("double")
        return F.sqrt(squared_distance(series, F.array(*[F.lit(float(x)) for x in cents[c]])))

    return q.select(*keys, label, strictly_least_rule(dist(0), dist(1), dist(2)).alias("prediction"))


def class_separation(train: DataFrame, series: str = "series", label: str = "label",
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For classes ``i <= j`` and every ordered pair ``(a in i, b in j)``,
    self-pairs included: count, min, mean and max of
    ``q = |a - b| / (|a|^2 + |b|^2)`` (0 when both vectors are zero)."""
    t = training_vectors(train, series, label).select(
        F.col("tvec").cast("array<double>").alias("tvec"), "tlabel", "tn")
    q = t.select(F.col("tvec").alias("qvec"), F.col("tlabel").alias("qlabel"), F.col("tn").alias("qn"))

    def compare(left: np.ndarray, left_n: np.ndarray, right: np.ndarray, right_n: np.ndarray) -> tuple[float, float, float]:
        """Sum, least and greatest ``q`` over all pairs."""
        # Two zero vectors divide 0 by the least number there is; it changes no other sum.
        left_squares = np.maximum((left ** 2).sum(axis=1), np.finfo(np.float64).tiny)[:, None]
        right_squares = (right ** 2).sum(axis=1)[None, :]
        total, least, greatest = 0.0, np.inf, -np.inf
        for first in range(0, len(left), BLOCK_ROWS):
            some = slice(first, first + BLOCK_ROWS)
            for lo in range(0, len(right), CHUNK_ROWS):
                chunk = slice(lo, lo + CHUNK_ROWS)
                q = _squared_distances(left[some], right[chunk])
                np.sqrt(q, out=q)
                q /= left_squares[some] + right_squares[:, chunk]
                total += float(left_n[some] @ (q @ right_n[chunk]))
                least, greatest = min(least, float(q.min())), max(greatest, float(q.max()))
        return total, least, greatest

    def by_class(rows: pd.DataFrame, vector: str, label: str, n: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {int(c): (_matrix(some[vector]), some[n].to_numpy(dtype=np.int64)) for c, some in rows.groupby(label)}

    def cell(qpdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(qpdf) and len(tpdf):
            diagonal = qpdf["_qb"].iloc[0] == qpdf["_tb"].iloc[0]
            right = by_class(tpdf, "tvec", "tlabel", "tn")
            for ca, (am, an) in by_class(qpdf, "qvec", "qlabel", "qn").items():
                for cb, (bm, bn) in right.items():
                    if diagonal and cb < ca:
                        continue
                    # Off the diagonal, a cell also stands for its mirror image.
                    times = 2 if ca == cb and not diagonal else 1
                    total, least, greatest = compare(am, an.astype(np.float64), bm, bn.astype(np.float64))
                    out.append((min(ca, cb), max(ca, cb), times * int(an.sum()) * int(bn.sum()), times * total, least, greatest))
        return pd.DataFrame(out, columns=["a", "b", "pairs", "s", "lo", "hi"])

    parts = _grid(q, t, "qvec", "tvec", block_rows, half=True).applyInPandas(
        cell, "a int, b int, pairs bigint, s double, lo double, hi double")
    return parts.groupBy(F.col("a").alias("class_a"), F.col("b").alias("class_b")).agg(
        F.sum("pairs").alias("pairs"), F.min("lo").alias("min_q"),
        (F.sum("s") / F.sum("pairs")).alias("mean_q"), F.max("hi").alias("max_q"))
