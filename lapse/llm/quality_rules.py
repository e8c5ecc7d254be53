"""Rules that reject low-quality documents, with cutoffs that bound false rejections.

A document fails outright if it has few words or repeats itself. Beyond that,
four statistics are compared with cutoffs. The cutoffs come in levels from lenient
to strict; each stratum (language) gets one level, chosen on labelled holdouts:

1. count, per stratum and level, the labelled good documents it would reject;
2. keep the levels for which an exact binomial test shows that at most
   ``max_false_rejection`` of good documents are rejected. The tests share one
   ``error`` between all strata (Bonferroni), so that with confidence ``1 - error``
   no stratum exceeds the limit. Levels need no share of their own: a stricter one
   rejects all that a lenient one does, so a wrong choice takes a wrong test of the
   first level above the limit;
3. of those, take the level that rejects most low-quality documents, where a
   rejected good one weighs ``GOOD_WEIGHT`` times as much.

In strata with too few holdouts for any level to pass, or none, only the outright
rules apply: what holds for other languages says nothing about their good documents.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lapse.llm.text_arrays import TextBytes, chunks, in_small_batches, mix, word_ngrams
from lapse.session import fresh_path, read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_FALSE_REJECTION = 0.02
ERROR = 0.05
GOOD_WEIGHT = 10

#: Highest share that each level still accepts, from lenient to strict.
LEVELS = {
    "symbols": [0.40, 0.30, 0.20, 0.15, 0.10, 0.07, 0.05, 0.03],  # of the characters in words
    "capitals": [0.90, 0.80, 0.70, 0.60, 0.55, 0.50, 0.45, 0.40],  # A-Z, of the characters in words
    "duplicate_lines": [0.95, 0.90, 0.80, 0.70, 0.60, 0.55, 0.50, 0.45],  # of the lines with words
    "repeated_words": [0.48, 0.46, 0.44, 0.42, 0.40, 0.38, 0.36, 0.34],  # of the words
}
N_LEVELS = 8

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a chunk."""
    batch = TextBytes(texts)
    starts, ends = batch.words()
    owners, size = batch.owner(starts), len(batch)
    in_word = np.zeros(len(batch.data) + 1, dtype=np.int8)
    in_word[starts] = 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    repeated = np.zeros(len(starts), dtype=bool)
    windows, window_owner = word_ngrams(batch.hashes(starts, ends), owners, 3)
    first_word = np.flatnonzero(owners[: max(0, len(owners) - 2)] == owners[2:])
    for at in _seen_before(windows, window_owner, first_too=True):
        repeated[first_word[at]] = repeated[first_word[at] + 1] = repeated[first_word[at] + 2] = True

    line_starts, line_ends = batch.spans(batch.data != 10)
    words_until = np.searchsorted(starts, np.stack([line_starts, line_ends]))
    with_words = words_until[1] > words_until[0]
    line_starts, line_ends = line_starts[with_words], line_ends[with_words]
    line_owner = batch.owner(line_starts)
    again = np.concatenate(_seen_before(batch.hashes(line_starts, line_ends), line_owner) or [np.zeros(0, int)])
    return {
        "n_words": np.bincount(owners, minlength=size),
        "word_chars": batch.per_text(in_word & _STARTS_CHARACTER[batch.data]),
        "n_symbols": batch.per_text(_SYMBOLS[batch.data]),
        "n_dup_lines": np.bincount(line_owner[again], minlength=size),
        "n_repeat_words": np.bincount(owners[repeated], minlength=size),
        "n_capitals": batch.per_text(_CAPITALS[batch.data]),
        "n_lines": np.bincount(line_owner, minlength=size),
    }


def _seen_before(hashes: np.ndarray, owners: np.ndarray, first_too: bool = False) -> list[np.ndarray]:
    """Positions whose hash stood earlier in the same text, and with ``first_too``
    also the positions where such hashes stood first."""
    keys = mix(hashes + mix(owners.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    return [order[1:][same], order[:-1][same]] if first_too else [order[1:][same]]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    parts = [count_text(part) for part in chunks(texts)]
    columns = [np.concatenate([p[c] for p in parts] or [np.zeros(0)]).astype(np.int64) for c in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(COUNTS))


def text_counts(text: Column | str) -> Column:
    """Struct of the counts in ``COUNTS`` for a text column; null counts as empty."""
    return _counts(text)


def fails_outright(counts: Column) -> Column:
    """Too few words, or too large a part of them in repeated three-word windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def rejecting_level(counts: Column) -> Column:
    """Index of the most lenient level that rejects a document; ``N_LEVELS`` if none does."""
    shares = {
        "symbols": counts["n_symbols"] / F.greatest(counts["word_chars"], F.lit(1)),
        "capitals": counts["n_capitals"] / F.greatest(counts["word_chars"], F.lit(1)),
        "duplicate_lines": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeated_words": counts["n_repeat_words"] / F.greatest(counts["n_words"], F.lit(1)),
    }
    accepted_by = [sum((shares[rule] <= cutoff).cast("int") for cutoff in cutoffs) for rule, cutoffs in LEVELS.items()]
    return F.least(*accepted_by)


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    logs = n * log(1 - p) + np.concatenate([[0.0], np.cumsum(np.log((n - i + 1) / i) + log(p / (1 - p)))])
    return float(min(1.0, np.exp(logs).sum()))


def choose_levels(
    holdouts: dict[tuple[str, int, int], int],
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error: float = ERROR,
) -> dict[str | None, int]:
    """Level of each stratum, from counts of labelled documents by
    ``(stratum, quality, rejecting level)``.

    ``None`` stands for all strata that are not listed. The value ``-1``, which they
    always have, means that no level is known to be safe.
    """
    def by_level(stratum: str, quality: int) -> np.ndarray:
        return np.array([holdouts.get((stratum, quality, k), 0) for k in range(N_LEVELS + 1)])

    strata = {s: int(by_level(s, 1).sum()) for s in sorted({s for s, _, _ in holdouts})}
    # The smallest strata are left out until the others can pass a test without one
    # rejection. That depends on their sizes only, so the tests that count are those below.
    while strata and (1 - max_false_rejection) ** (least := min(strata.values())) > error / len(strata):
        strata = {s: size for s, size in strata.items() if size > least}
    levels: dict[str | None, int] = {None: -1}
    for stratum in strata:
        good, bad = by_level(stratum, 1), by_level(stratum, 0)
        levels[stratum], best = -1, 0.0
        for level in range(N_LEVELS):
            lost, caught = good[: level + 1].sum(), bad[: level + 1].sum()
            worth = caught / max(1, bad.sum()) - GOOD_WEIGHT * lost / max(1, good.sum())
            if worth > best and binomial_tail(int(lost), int(good.sum()), max_false_rejection) <= error / len(strata):
                levels[stratum], best = level, worth
    return levels


def learn_levels(measured: DataFrame, labels: DataFrame) -> dict[str | None, int]:
    """``choose_levels`` on the labelled documents of ``doc_id, lang, counts`` that
    pass the outright rules. Rows without a quality label are left out."""
    counted = (
        measured.where(~fails_outright(F.col("counts")))
        .select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), rejecting_level(F.col("counts")).alias("level"))
        .join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
        .groupBy("stratum", "quality", "level")
        .count()
    )
    return choose_levels({(r["stratum"], r["quality"], r["level"]): r["count"] for r in counted.collect()})


def accepted(counts: Column, stratum: Column, levels: dict[str | None, int]) -> Column:
    """Whether a document passes the outright rules and its stratum's level."""
    limit = F.lit(levels.get(None, -1))
    own = [F.lit(x) for pair in levels.items() if pair[0] is not None for x in pair]
    if own:
        limit = F.coalesce(F.try_element_at(F.create_map(*own), F.coalesce(stratum, F.lit(""))), limit)
    return ~fails_outright(counts) & (rejecting_level(counts) > limit)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per document.

    Returns ``doc_id``, five counts, ``base_failed`` (the outright rules) and
    ``kept``. Null texts have no words and fail. Repeated rows each give a row; a
    null language is a stratum of its own; without labels only the outright rules
    apply; other columns are ignored.
    """
    path = fresh_path(docs.sparkSession, "text-counts")
    in_small_batches(docs).select("doc_id", "lang", text_counts("text").alias("counts")).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    levels = learn_levels(measured, labels)
    counts = F.col("counts")
    return measured.select(
        "doc_id", *(counts[c].alias(c) for c in COUNTS[:5]),
        fails_outright(counts).alias("base_failed"), accepted(counts, F.col("lang"), levels).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules accept, with all their columns.

    The texts are read twice, once to choose the levels and once to apply them,
    so they never go through a shuffle.
    """
    levels = learn_levels(in_small_batches(docs).select("doc_id", "lang", text_counts("text").alias("counts")), labels)
    return docs.where(accepted(text_counts("text"), F.col("lang"), levels))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document; see ``judge_documents``."""
    return judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
