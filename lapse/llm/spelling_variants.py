"""Spelling variants: words one letter apart, grouped under their commonest form.

Letters are dealt into a few groups, and each word is described by its number of
letters of every group. One inserted, deleted or replaced letter changes these counts
by at most one more in one group and one less in another. Words are arranged in a trie
by their successive counts; a search goes down it depth first with one surplus and one
deficit to spend, and only words at the leaves it reaches are compared letter by letter.

Spark deals out the trie by its upper levels. A word goes to the subtree of its own
counts and, as a visitor, to the lower neighbouring ones within the budget, so that
every pair meets in exactly one subtree. The number of levels follows the vocabulary, so
that subtrees stay of a size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.session import fresh_path

LEAST_LENGTH = 7
LEAST_COUNT = 2
FORM_RATIO = 10  # a form occurs at least so many times as often as its variant
LETTER_GROUPS = 13  # e with r, f with s, and so on
SUBTREE_WORDS = 8_000
LEAF_WORDS = 4  # so few are compared without going further down
PAIRS_AT_ONCE = 1 << 18

RUNS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column | str) -> Column:
    """Array of the longest runs of letters in a text, with A-Z in lower case."""
    lower = F.transform(F.regexp_extract_all(text, F.lit(RUNS), F.lit(0)),
                        lambda run: F.when(run.rlike("[A-Z]"), F.translate(run, _UPPER, _LOWER)).otherwise(run))
    return F.coalesce(lower, F.array().cast("array<string>"))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of each word in a row, filled up with zeros."""
    width = max(map(len, words), default=1)
    codes = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.uint8) if codes.size and codes.max() < 256 else codes


def letter_counts(words: list[str]) -> np.ndarray:
    """Number of letters of every group, for each word."""
    counts = np.zeros((len(words), LETTER_GROUPS), dtype=np.int32)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    owners = np.repeat(np.arange(len(words)), [len(w) for w in words])
    np.add.at(counts, (owners, (letters - ord("e")) % LETTER_GROUPS), 1)
    return counts


def _places(levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function for ``mapInArrow``: the subtrees that each word of a vocabulary goes to.

    A subtree is named by its words' length and first ``levels`` counts. Of two words
    within the budget, the one with the greater name visits the other's subtree.
    """
    steps = [(0, np.zeros(levels, np.int32), False), (1, np.zeros(levels, np.int32), True)]
    for j in range(levels):
        less = np.zeros(levels, np.int32)
        less[j] = -1
        steps += [(1, less, True), (0, less, True)]
        for i in range(j + 1, levels):
            swap = less.copy()
            swap[i] = 1
            steps.append((0, swap, True))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            top = letter_counts(words)[:, :levels]
            lengths = np.array([len(w) for w in words], dtype=np.int32)
            for shorter, change, visitor in steps:
                names = np.column_stack([lengths - shorter, top + change]).astype("<i4")
                there = np.flatnonzero((names >= 0).all(axis=1))
                yield pa.record_batch(
                    [pa.array([names[k].tobytes() for k in there], pa.binary()), batch["word"].take(pa.array(there)),
                     batch["n"].take(pa.array(there)), pa.array(np.full(len(there), visitor))],
                    names=["subtree", "word", "n", "visitor"])

    return places


def one_letter_apart(left: np.ndarray, right: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each pair of code rows differs by one letter replaced or, where the left
    word is ``longer`` by one, by one letter left out."""
    same = left == right
    near = same.sum(axis=1) == left.shape[1] - 1
    rows = np.flatnonzero(longer)
    if len(rows):
        length = left.shape[1] - 1  # of the right word
        before = np.where(same[rows].all(axis=1), length, np.argmin(same[rows], axis=1))
        shifted = (left[rows, 1:] == right[rows, :-1])[:, ::-1]
        after = np.where(shifted.all(axis=1), length, np.argmin(shifted, axis=1))
        near[rows] = before + after >= length
    return near


def near_pairs(words: list[str], visitors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words of a subtree that are one letter apart, as two arrays of places.

    Words that are no visitors have one length and form the trie; visitors have that
    length or one letter more. Pairs of visitors are another subtree's.
    """
    members = np.flatnonzero(~visitors)
    if not len(members):
        return members, members
    codes, counts = _codes(words), letter_counts(words)
    longer = np.array([len(w) for w in words]) > len(words[members[0]])
    if not longer.any():
        codes = np.pad(codes, ((0, 0), (0, 1)))
    members = members[np.lexsort(counts[members].T[::-1])]
    levels = counts[members]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    n_waiting = 0

    def compare() -> None:
        nonlocal n_waiting
        if waiting:
            a, b = (np.concatenate(side) for side in zip(*waiting))
            fits = one_letter_apart(codes[a], codes[b], longer[a])
            found.append((a[fits], b[fits]))
        waiting.clear()
        n_waiting = 0

    queries = np.arange(len(words))
    # Node: level, its members from and to, the words that reach it, surplus and deficit left.
    stack = [(0, 0, len(members), queries, np.where(longer, 0, 1), np.ones(len(words), dtype=np.int64))]
    while stack:
        level, first, last, queries, surplus, deficit = stack.pop()
        if level == LETTER_GROUPS or last - first <= LEAF_WORDS:
            for some in np.array_split(queries, 1 + len(queries) * (last - first) // PAIRS_AT_ONCE):
                a, b = np.repeat(some, last - first), np.tile(members[first:last], len(some))
                new = visitors[a] | (a < b)  # two members meet twice
                waiting.append((a[new], b[new]))
                n_waiting += len(a)
                if n_waiting >= PAIRS_AT_ONCE:
                    compare()
            continue
        column, own = levels[first:last, level], counts[queries, level]
        cuts = np.flatnonzero(np.diff(column)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), last - first]):
            more = column[start] - own
            reach = np.flatnonzero(((more <= surplus) & (-more <= deficit)))
            if len(reach):
                spent = more[reach]
                stack.append((level + 1, first + start, first + end, queries[reach],
                              surplus[reach] - np.maximum(spent, 0), deficit[reach] - np.maximum(-spent, 0)))
    compare()
    none = np.zeros(0, dtype=np.int64)
    return tuple(np.concatenate([none, *(pair[k] for pair in found)]) for k in (0, 1))


def _near_words(subtree: pa.Table) -> pa.Table:
    """For each word of a subtree with near words there: their number and the best of them."""
    subtree = subtree.sort_by([("n", "descending"), ("word", "ascending")])  # the best have the first places
    words = subtree["word"].to_pylist()
    a, b = near_pairs(words, subtree["visitor"].to_numpy())
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    n_near, best = np.bincount(a, minlength=len(words)), np.full(len(words), len(words))
    np.minimum.at(best, a, b)
    some = np.flatnonzero(n_near)
    rows = pa.array(best[some])
    return pa.table({"word": subtree["word"].take(pa.array(some)), "n_near": pa.array(n_near[some], pa.int64()),
                     "near": subtree["word"].take(rows), "near_n": subtree["n"].take(rows)})


def _subtree_levels(vocabulary: DataFrame) -> int:
    """Fewest levels of counts that leave no subtree with over ``SUBTREE_WORDS`` words."""

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            rows = np.column_stack([[len(w) for w in words], letter_counts(words)]).astype("<i4")
            yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary())], names=["counts"])

    path = fresh_path(vocabulary.sparkSession, "letter-counts")
    vocabulary.select("word").mapInArrow(histogram, "counts binary").groupBy("counts").agg(
        F.count("*").alias("n")).write.parquet(path)
    counts = vocabulary.sparkSession.read.parquet(path)
    for levels in range(1, LETTER_GROUPS):
        sizes = counts.groupBy(F.substring("counts", 1, 4 * (levels + 1))).agg(F.sum("n").alias("n"))
        if (sizes.agg(F.max("n")).first()[0] or 0) <= SUBTREE_WORDS:
            return levels
    return LETTER_GROUPS


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word with a form: where following forms ends.

    Each round doubles the steps taken. Forms are ever more frequent, so few suffice.
    """
    spark = forms.sparkSession
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        path = fresh_path(spark, "spelling-roots")
        reached.write.parquet(path)
        reached = spark.read.parquet(path)
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(words: DataFrame) -> DataFrame:
    """Group words by their likely spelling.

    ``words`` has one row per occurrence of a ``word``. Words of at least
    ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times are returned as ``word,
    form, root, n, n_near, form_n``: how often each occurs, how many words are one
    letter (inserted, left out or replaced) apart, and the commonest of these, if it
    occurs at least ``FORM_RATIO`` times as often (``form``, else null; ties go to the
    first in code-point order). ``root`` is where following the forms ends, the word
    itself if it has none. Null words are left out; other columns are ignored; an empty
    table gives no rows.
    """
    spark = words.sparkSession
    path = fresh_path(spark, "vocabulary")
    words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= LEAST_COUNT).write.parquet(path)
    vocabulary = spark.read.parquet(path)
    placed = vocabulary.mapInArrow(_places(_subtree_levels(vocabulary)), "subtree binary, word string, n bigint, visitor boolean")
    near = placed.groupBy("subtree").applyInArrow(_near_words, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    path = fresh_path(spark, "near-words")
    vocabulary.join(near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= FORM_RATIO * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("f"),
    ).select("word", "n", "n_near", "f.form", "f.form_n").write.parquet(path)
    judged = spark.read.parquet(path)
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
