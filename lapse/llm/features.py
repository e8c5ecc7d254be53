"""Hashed text features and bounded training samples for the text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.quality_rules import count_text
from lapse.llm.text_arrays import TextBytes

PREFIXES = (4, 5, 6, 7)  # bytes at the start of a word that stand for its inflected forms
STATISTICS = ("symbols", "capitals", "repeated_words", "duplicate_lines", "word_length", "marks", "digits", "distinct_words", "doubled_words")
BINS = 16

_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?.,;:\"'()-/\\_=+[]{}~^@`", np.uint8))
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)


def word_slots(batch: TextBytes, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and owning text of every word."""
    starts, ends = batch.words()
    return (batch.hashes(starts, ends) % np.uint64(slots)).astype(np.int32), batch.owner(starts)


def word_and_prefix_slots(batch: TextBytes, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and owning text of every word and of its openings of ``PREFIXES`` bytes."""
    starts, ends = batch.words()
    owners = batch.owner(starts)
    found, texts = [batch.hashes(starts, ends)], [owners]
    for length in PREFIXES:
        long_enough = ends - starts >= length
        opening = starts[long_enough]
        found.append(batch.hashes(opening, opening + length) ^ np.uint64(0x9E3779B97F4A7C15))
        texts.append(owners[long_enough])
    return (np.concatenate(found) % np.uint64(slots)).astype(np.int32), np.concatenate(texts)


def structure_bins(texts: pa.Array, batch: TextBytes) -> np.ndarray:
    """For each text of a chunk, the bin (0 to ``BINS - 1``) of each of ``STATISTICS``."""
    counts = count_text(texts)
    chars, words = np.maximum(1, counts["word_chars"]), np.maximum(1, counts["n_words"])
    slots, owners = word_slots(batch, 1 << 31)
    doubled = owners[1:][(slots[1:] == slots[:-1]) & (owners[1:] == owners[:-1])]
    distinct = np.bincount(np.unique(owners.astype(np.int64) << 31 | slots) >> 31, minlength=len(batch))
    shares = np.stack([
        counts["n_symbols"] / chars,
        counts["n_capitals"] / chars,
        counts["n_repeat_words"] / words,
        counts["n_dup_lines"] / np.maximum(1, counts["n_lines"]),
        np.minimum(1, chars / words / BINS),
        batch.per_text(_MARKS[batch.data]) / chars,
        batch.per_text(_DIGITS[batch.data]) / chars,
        distinct / words,
        np.bincount(doubled, minlength=len(batch)) / words,
    ], axis=1)
    return np.minimum(BINS - 1, shares * BINS).astype(np.int32)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, fold: Column, per_class: int) -> DataFrame:
    """Rows of ``docs`` with a 0/1 ``label``, at most ``per_class`` labels of each class.

    ``fold`` is a condition on ``doc_id`` that training labels must meet. The
    labels are taken in the order of a hash of their ``doc_id``, so a run repeats
    itself. The sample is broadcast, being bounded by ``2 * per_class`` ids.
    """
    known = labels.where(fold).select("doc_id", F.col(label).alias("label"))
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    texts = docs.select([c for c in docs.columns if c != "label"])
    return texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
