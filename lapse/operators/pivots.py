"""Nearest-neighbour search that leaves out most of the training vectors.

Some training vectors serve as pivots, and the training vectors of a class that have the
same nearest pivot form a cell. For each cell, the least and greatest distance to the
pivot are known, and the least and greatest value of every coordinate. The triangle
inequality and this box bound from below how near any vector of the cell can be.

A query first searches, for each class, the cells of its nearest pivots. What it finds there rules out
nearly all other cells; the few that could hold something nearer are searched next, so
the result is exact. Stopping after the first cells gives an approximate search.

Cells and queries are grouped by Spark; a cell with many vectors or visitors is split
over several tasks. The pivots and their bounds are few, whatever the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.session import stored

MAX_PIVOTS = 1024
BLOCK_ROWS = 4096
# Training rows compared with a block's queries at a time; with BLOCK_ROWS
# queries this bounds a task's distance matrix to 4 MiB of doubles.
CHUNK_ROWS = 128
EXACT_SQUARES = 2.0**51  # sums of squares up to which products of whole numbers lose no digit
PAIRS_A_PARTITION = 20_000_000  # distances that a task of a search takes
# Partitions per block (hash spreading), and the count beyond which blocks share tasks evenly.
BLOCK_SPREAD = 4
MAX_BLOCK_PARTITIONS = 20_000
SLACK = 1e-9  # distances this close to a bound are searched, so that rounding never hides one


def matrix(values: pd.Series) -> np.ndarray:
    """Rows of an array column as one matrix of doubles."""
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two matrices.

    Whole numbers take one matrix product, ``|a|^2 - 2ab + |b|^2``, which is exact for
    them. That form would cost other values digits, so these are summed one coordinate
    at a time."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)))
    left_squares, right_squares = (left * left).sum(axis=1), (right * right).sum(axis=1)
    if left_squares.max() + right_squares.max() <= EXACT_SQUARES and (left == np.rint(left)).all() and (right == np.rint(right)).all():
        return np.column_stack([left, left_squares, np.ones(len(left))]) @ np.vstack([-2 * right.T, np.ones(len(right)), right_squares])
    out = np.zeros((len(left), len(right)))
    for k in range(left.shape[1]):
        diff = left[:, k, None] - right[None, :, k]
        out += diff * diff
    return out


def block_partitions(blocks: int) -> int:
    """Partitions for ``blocks`` blocks: a few per block, so that hashing
    rarely puts two in one task, up to ``MAX_BLOCK_PARTITIONS``."""
    return max(1, min(blocks * BLOCK_SPREAD, MAX_BLOCK_PARTITIONS))


@dataclass(frozen=True)
class Bounds:
    """Pivots and, for each of them and each class, how many vectors its cell has,
    their least and greatest distance to it, and the corners of their box."""

    pivots: np.ndarray
    sizes: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def first_cells(self, away: np.ndarray, probes: int) -> np.ndarray:
        """For distances of queries to all pivots: which cells (by pivot and class) to search
        first, the ``probes`` nearest ones of each class."""
        chosen = np.zeros((*away.shape, self.sizes.shape[1]), dtype=bool)
        for c in range(self.sizes.shape[1]):
            with_class = np.flatnonzero(self.sizes[:, c])
            order = np.argsort(away[:, with_class], axis=1, kind="stable")[:, :probes]
            np.put_along_axis(chosen[:, :, c], with_class[order], True, axis=1)
        return chosen

    def further_cells(self, queries: np.ndarray, away: np.ndarray, found: np.ndarray, probes: int) -> np.ndarray:
        """Which other cells could hold something nearer than what was ``found`` of their class."""
        between = (away - away.min(axis=1, keepdims=True)) / 2  # a vector is no nearer to another pivot
        chosen = np.zeros((*away.shape, self.sizes.shape[1]), dtype=bool)
        for c in range(self.sizes.shape[1]):
            outside = np.zeros(away.shape)
            for k in range(queries.shape[1]):
                value = queries[:, k, None]
                outside += np.maximum(0, np.maximum(self.low[:, c, k] - value, value - self.high[:, c, k])) ** 2
            least = np.maximum(np.sqrt(outside), np.maximum(between, np.maximum(away - self.farthest[:, c], self.nearest[:, c] - away)))
            chosen[:, :, c] = (self.sizes[:, c] > 0) & (least <= found[:, c, None] * (1 + SLACK) + SLACK) & (found[:, c, None] > 0)
        return chosen & ~self.first_cells(away, probes)


def _by_chunk(vectors: np.ndarray, pivots: np.ndarray):
    """Places of some vectors at a time, with their distances to all pivots."""
    for first in range(0, len(vectors), CHUNK_ROWS):
        some = slice(first, first + CHUNK_ROWS)
        yield some, np.sqrt(squared_distances(vectors[some], pivots))


class PivotIndex:
    """Training vectors of the given classes in the cells of their nearest pivots.

    ``train`` has distinct rows of ``tvec`` (an array of doubles) and ``tlabel``.
    """

    def __init__(self, train: DataFrame, classes: Sequence[int], most: int = MAX_PIVOTS):
        self.classes = [int(c) for c in classes]
        vectors = train.select("tvec").distinct()
        wanted = min(most, math.ceil(2 * math.sqrt(vectors.count())))
        rows = vectors.orderBy(F.xxhash64("tvec"), "tvec").limit(wanted).collect()
        pivots = np.array([r[0] for r in rows], dtype=np.float64).reshape(len(rows), -1)

        @F.pandas_udf("cell int, away double")
        def place(vectors: pd.Series) -> pd.DataFrame:
            cell, away = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
            for some, distances in _by_chunk(matrix(vectors), pivots):
                cell[some] = distances.argmin(axis=1)
                away[some] = distances.min(axis=1)
            return pd.DataFrame({"cell": cell, "away": away})

        shape = (len(rows), len(self.classes))
        sizes, nearest, farthest = np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
        dims = pivots.shape[1] if len(rows) else 0
        low, high = np.full((*shape, dims), np.inf), np.full((*shape, dims), -np.inf)
        self.cells = train
        if len(rows):
            of_class = F.array_position(F.array(*map(F.lit, self.classes)), F.col("tlabel").cast("int")) - 1
            cell = (F.col("p.cell") * len(self.classes) + of_class).cast("int").alias("cell")
            self.cells = stored(train.select("tvec", "tlabel", place("tvec").alias("p")).select("tvec", "tlabel", cell, "p.away"), "pivot-cells")
            spans = self.cells.groupBy("cell").agg(F.count("*").alias("n"), F.min("away").alias("lo"), F.max("away").alias("hi"),
                F.array(*(F.min(F.col("tvec")[k]) for k in range(dims))).alias("low"),
                F.array(*(F.max(F.col("tvec")[k]) for k in range(dims))).alias("high"))
            for r in spans.collect():
                at = divmod(r["cell"], len(self.classes))
                sizes[at], nearest[at], farthest[at], low[at], high[at] = r["n"], r["lo"], r["hi"], r["low"], r["high"]
        self.bounds = Bounds(pivots, sizes, nearest, farthest, low, high)

    def _search(self, visits: DataFrame, block_rows: int) -> DataFrame:
        """Least squared distance per query and class within the visited cells, from rows
        of ``qvec`` and ``cell``, and how many distances that took."""
        visitors = {r["cell"]: r["count"] for r in visits.groupBy("cell").count().collect()}
        held = self.bounds.sizes.ravel()
        split = [(c, math.ceil(n / block_rows), math.ceil(int(held[c]) / block_rows)) for c, n in visitors.items()]
        blocks = F.broadcast(visits.sparkSession.createDataFrame(split, "cell int, qs int, ts int"))
        pairs = sum(n * int(held[c]) for c, n in visitors.items())
        keys = ["cell", "q", "t"]
        parts = min(block_partitions(sum(qs * ts for _, qs, ts in split)),
                    max(visits.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_A_PARTITION)))

        def own(vector: str, count: str) -> Column:
            return F.pmod(F.xxhash64(vector), F.col(count)).cast("int")

        def each(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

        queries = visits.join(blocks, "cell").select("qvec", "cell", own("qvec", "qs").alias("q"), each("ts").alias("t"))
        train = self.cells.join(blocks, "cell").select("tvec", "tlabel", "cell", own("tvec", "ts").alias("t"), each("qs").alias("q"))
        classes, names = self.classes, [f"d2_{c}" for c in self.classes]

        def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            out = {"qvec": list(left["qvec"]), "compared": [len(right)] * len(left)}
            vectors = matrix(left["qvec"])
            for c, name in zip(classes, names):
                others = matrix(right["tvec"][right["tlabel"] == c])
                best = np.full(len(left), np.inf)
                for first in range(0, len(others) if len(left) else 0, CHUNK_ROWS):
                    best = np.minimum(best, squared_distances(vectors, others[first : first + CHUNK_ROWS]).min(axis=1))
                out[name] = np.where(np.isinf(best), None, best)
            return pd.DataFrame(out)

        schema = ", ".join(["qvec array<double>, compared bigint", *(f"{name} double" for name in names)])
        return queries.repartition(parts, *keys).groupBy(*keys).cogroup(train.repartition(parts, *keys).groupBy(*keys)).applyInPandas(
            compare, schema)

    def _least(self, found: DataFrame) -> DataFrame:
        return found.groupBy("qvec").agg(*(F.min(f"d2_{c}").alias(f"d2_{c}") for c in self.classes), F.sum("compared").alias("compared"))

    def nearest(self, queries: DataFrame, block_rows: int = BLOCK_ROWS, probes: int = 1, exact: bool = True) -> DataFrame:
        """Per distinct vector of ``queries`` (``qvec``): the least squared distance to a
        training vector of each class, as ``d2_<class>`` (null when the class has none),
        and the number of distances taken, as ``compared``.

        Without ``exact``, only the cells of the ``probes`` nearest pivots with vectors of a
        class are searched for it."""
        if not len(self.bounds.pivots):
            nothing = [F.lit(None).cast("double").alias(f"d2_{c}") for c in self.classes]
            return queries.select("qvec", *nothing, F.lit(0).cast("bigint").alias("compared"))
        bounds = self.bounds

        def listed(chosen: np.ndarray) -> list[np.ndarray]:
            return [np.flatnonzero(cells).astype(np.int32) for cells in chosen]

        @F.pandas_udf("array<int>")
        def first_cells(vectors: pd.Series) -> pd.Series:
            out: list[np.ndarray] = []
            for _, away in _by_chunk(matrix(vectors), bounds.pivots):
                out += listed(bounds.first_cells(away, probes))
            return pd.Series(out, dtype=object)

        @F.pandas_udf("array<int>")
        def further_cells(vectors: pd.Series, found: pd.Series) -> pd.Series:
            out: list[np.ndarray] = []
            least = np.sqrt(np.nan_to_num(matrix(found), nan=0.0))  # a class without vectors has no cells
            queries = matrix(vectors)
            for some, away in _by_chunk(queries, bounds.pivots):
                out += listed(bounds.further_cells(queries[some], away, least[some], probes))
            return pd.Series(out, dtype=object)

        visits = stored(queries.select("qvec", F.explode(first_cells("qvec")).alias("cell")), "first-visits")
        found = self._least(self._search(visits, block_rows)).withColumn("compared", F.col("compared") + len(bounds.pivots))
        if not exact:
            return found
        found = stored(found, "first-found")
        least = F.array(*(f"d2_{c}" for c in self.classes))
        visits = stored(found.select("qvec", F.explode(further_cells("qvec", least)).alias("cell")), "further-visits")
        return self._least(found.unionByName(self._search(visits, block_rows)))
