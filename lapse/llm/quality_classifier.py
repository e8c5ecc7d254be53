"""Quality classifier: a factorisation machine on words, structure and metadata.

A document is a set of features: its hashed words (weighted by one over the root
of their number), one bin for each structure statistic, and one for each metadata
column. Each feature has a weight and a short vector, and each pair of features
adds the product of their vectors. With ``s`` the weighted sum of the vectors and
``q`` that of their squares, all pairs together add ``(s**2 - q) / 2``, so a text
is scored in one pass over its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from lapse.llm.features import BINS, STATISTICS, structure_bins, training_sample, word_slots
from lapse.llm.text_arrays import TextBytes, chunks, in_small_batches
from lapse.session import read_table

WORD_SLOTS = 1 << 16
METADATA = ("n_chars",)
RANK = 8
PER_CLASS = 3_000  # labelled documents of each class that the model is fitted on
EPOCHS = 12
FOLDS = 5  # documents whose id hashes to fold 0 are held out
ACCEPT_FROM = 0.3

_FEATURES = StructType([StructField("words", ArrayType(IntegerType())), StructField("bins", ArrayType(IntegerType()))])


def _bins(part: pa.Array, batch: TextBytes, metadata: list[np.ndarray]) -> np.ndarray:
    """Feature numbers, after those of the words, of the statistics and metadata."""
    columns = [*structure_bins(part, batch).T, *metadata]
    return np.stack([WORD_SLOTS + k * 2 * BINS + c for k, c in enumerate(columns)], axis=1).astype(np.int32)


def _metadata_bins(column: pa.Array) -> np.ndarray:
    """Bin of a number by its power of two, the last bin for null and others."""
    values = np.asarray(column.cast(pa.float64()).fill_null(-1), dtype=float)
    bins = np.where(values >= 0, np.minimum(2 * BINS - 2, np.log2(np.maximum(values, 0) + 1)), 2 * BINS - 1)
    return bins.astype(np.int32)


def _prepared(texts: pa.Array, metadata: tuple[pa.Array, ...]):
    """For each chunk: word slots, their texts, and the other features."""
    done, extra = 0, [_metadata_bins(m) for m in metadata]
    for part in chunks(texts):
        batch = TextBytes(part, fold_case=True)
        slots, owners = word_slots(batch, WORD_SLOTS)
        yield slots, owners, _bins(part, TextBytes(part), [m[done : done + len(part)] for m in extra])
        done += len(part)


@F.arrow_udf(_FEATURES)
def _features(text: pa.Array, *metadata: pa.Array) -> pa.Array:
    words, bins = [], []
    for slots, owners, other in _prepared(text, metadata):
        words += np.split(slots, np.searchsorted(owners, np.arange(1, len(other))))
        bins += list(other)
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array(words, kind), pa.array(bins, kind)], ["words", "bins"])


@dataclass
class FactorisationMachine:
    """Weight and vector of each feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, features: np.ndarray, values: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
        """Log-odds of ``size`` texts whose features are listed with their texts."""
        out = self.bias + np.bincount(owners, self.weights[features] * values, minlength=size)
        for v in self.vectors.T:
            part = v[features] * values
            out += (np.bincount(owners, part, minlength=size) ** 2 - np.bincount(owners, part * part, minlength=size)) / 2
        return out


def _listed(slots: np.ndarray, owners: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, values and texts of a batch in one list."""
    counts = np.bincount(owners, minlength=len(bins))
    values = 1 / np.sqrt(np.maximum(1, counts))[owners]
    return (np.concatenate([slots, bins.ravel()]), np.concatenate([values, np.ones(bins.size)]),
            np.concatenate([owners, np.repeat(np.arange(len(bins)), bins.shape[1])]))


def fit(words: list[np.ndarray], bins: np.ndarray, labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Fit by small batches with per-weight step sizes; both classes weigh the same.

    Without examples of both classes the model gives every text even odds.
    """
    size = WORD_SLOTS + 2 * BINS * (bins.shape[1] if bins.ndim == 2 else 1)
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(size), np.zeros((size, RANK)))
    if len(np.unique(labels)) < 2:
        return model
    model.vectors = rng.normal(0, 0.05, (size, RANK))
    class_weight = len(labels) / 2 / np.bincount(labels, minlength=2)
    steps = np.full((size, RANK + 1), 1e-2)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            owners = np.repeat(np.arange(len(rows)), [len(words[r]) for r in rows])
            features, values, owners = _listed(np.concatenate([words[r] for r in rows]), owners, bins[rows])
            odds = model.margins(features, values, owners, len(rows))
            slope = (1 / (1 + np.exp(-odds)) - labels[rows]) * class_weight[labels[rows]] / len(rows)
            model.bias -= 0.5 * slope.sum()
            used, at = np.unique(features, return_inverse=True)
            own = model.vectors[features] * values[:, None]
            sums = np.stack([np.bincount(owners, own[:, k], minlength=len(rows)) for k in range(RANK)], axis=1)
            change = np.column_stack([values, values[:, None] * (sums[owners] - own)]) * slope[owners, None]
            gradient = np.stack([np.bincount(at, change[:, k], minlength=len(used)) for k in range(RANK + 1)], axis=1)
            gradient += 1e-5 * np.column_stack([model.weights[used], model.vectors[used]])
            steps[used] += gradient**2
            update = 0.1 * gradient / np.sqrt(steps[used])
            model.weights[used] -= update[:, 0]
            model.vectors[used] -= update[:, 1:]
    return model


def learn(docs: DataFrame, labels: DataFrame, fold: Column, per_class: int = PER_CLASS) -> FactorisationMachine:
    """Fit on at most ``per_class`` labelled documents of each class within ``fold``."""
    rows = (
        training_sample(in_small_batches(docs).select("doc_id", "text", *METADATA), labels, "quality", fold, per_class)
        .select("doc_id", "label", _features("text", *METADATA).alias("f")).select("doc_id", "label", "f.*").toArrow()
        .sort_by("doc_id")
    )
    bins = np.array(rows["bins"].to_pylist(), np.int32).reshape(len(rows), len(STATISTICS) + len(METADATA))
    return fit([w.values.to_numpy() for w in rows["words"]], bins, rows["label"].to_numpy().astype(np.int64))


def score_column(model: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = METADATA) -> Column:
    """Column of the chance that a text is of good quality."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        odds = [shared.value.margins(*_listed(slots, owners, bins), len(bins))
                for slots, owners, bins in _prepared(texts, columns)]
        return pa.array(1 / (1 + np.exp(-np.concatenate([*odds, np.zeros(0)]))))

    return score(text, *metadata)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document from a model fitted on the labelled ones.

    Returns ``doc_id``, ``held_out`` (its label was not used), ``score`` and
    ``predicted``. Null texts score as empty ones, null metadata as a value of its
    own. Repeated rows each give a row; without labels of both classes all scores
    are one half.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    model = learn(docs, labels, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), score_column(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; see ``score_quality``."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
