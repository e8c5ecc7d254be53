"""What each text filter removes, in every order that the filters could run in.

Each filter keeps sorted lists of the ids that fail it, one list per part of the
corpus and range of ids. A merge of a range's lists leaps over stretches that only one
of them has and counts the ids of every combination of lists. Summed over the ranges,
these few counts give the size of every union and difference, and with them the
report: no document is filtered twice, and texts are read but never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.session import read_table

IDS_A_RANGE = 1 << 16
WORD_BREAK = r"[\x20\x09-\x0D]+"

#: Lists besides those of the filters: all ids, first documents of each text, labelled good or toxic.
ALL, FIRST, GOOD, TOXIC = "all", "first", "good", "toxic"
REPEATED = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Condition under which a text fails each filter: few words (A), repeated words
    (B), many capitals (C) and symbols (D). A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _listed(rows: DataFrame, *keys: str) -> DataFrame:
    """Sorted ids by range of ids, part and name of the list."""
    id_range = F.floor(F.col("doc_id") / IDS_A_RANGE).alias("id_range")
    return rows.where("doc_id is not null").groupBy(id_range, *keys).agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))


def posting_lists(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``id_range, part, name, ids``: the lists of every filter and part, and those that
    hold for all parts (``part`` is null): first documents of each text, and labels."""
    part = F.coalesce("lang", F.lit("")).alias("part")
    names = F.array(F.lit(ALL), *(F.when(fails, F.lit(name)) for name, fails in text_failures(F.col("text")).items()))
    by_part = _listed(docs.select("doc_id", part, F.explode(F.array_compact(names)).alias("name")), "part", "name")
    firsts = docs.groupBy(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))).agg(F.min("doc_id").alias("doc_id"))
    shared = _listed(firsts, F.lit(None).cast("string").alias("part"), F.lit(FIRST).alias("name"))
    marks = F.array(F.when(F.col("quality") == 1, F.lit(GOOD)), F.when(F.col("toxic") == 1, F.lit(TOXIC)))
    marked = labels.select("doc_id", F.lit(None).cast("string").alias("part"), F.explode(F.array_compact(marks)).alias("name"))
    return by_part.unionByName(shared).unionByName(_listed(marked, "part", "name"))


def leap(ids: list[int], at: int, target: int) -> int:
    """First place from ``at`` on whose id is not below ``target``, by doubling steps."""
    step = 1
    while at + step < len(ids) and ids[at + step] < target:
        at += step
        step *= 2
    return bisect_left(ids, target, at, min(at + step + 1, len(ids)))


def count_combinations(lists: dict[str, list[int]]) -> Counter[frozenset[str]]:
    """Number of ids that lie in exactly the named lists; lists are sorted, without repeats."""
    counts: Counter[frozenset[str]] = Counter()
    combined: dict[tuple[str, ...], int] = {}
    left = [[ids[0], name, ids, 0] for name, ids in lists.items() if ids]
    while left:
        least = min(entry[0] for entry in left)
        holders = [entry for entry in left if entry[0] == least]
        if len(holders) == 1:  # leap to where the next list begins
            _, _, ids, at = holders[0]
            others = [entry[0] for entry in left if entry[0] != least]
            after = leap(ids, at, min(others)) if others else len(ids)
        key = tuple(entry[1] for entry in holders)
        combined[key] = combined.get(key, 0) + (after - at if len(holders) == 1 else 1)
        for entry in holders:
            place = entry[3] = after if len(holders) == 1 else entry[3] + 1
            entry[0] = entry[2][place] if place < len(entry[2]) else None
        if any(entry[0] is None for entry in holders):
            left = [entry for entry in left if entry[0] is not None]
    for names, n in combined.items():
        counts[frozenset(names)] += n
    return counts


def _merge_range(lists: pa.Table) -> pa.Table:
    """Combinations of the lists of one range of ids, for each part."""
    parts: dict[str | None, dict[str, list[int]]] = {}
    for row in lists.select(["part", "name", "ids"]).to_pylist():
        parts.setdefault(row["part"], {})[row["name"]] = row["ids"]
    shared = parts.pop(None, {})
    out = []
    for part, own in parts.items():
        for names, n in count_combinations(own | shared).items():
            if ALL in names:  # else it is another part's
                failed = names - {ALL, FIRST, GOOD, TOXIC} | (set() if FIRST in names else {REPEATED})
                out.append((part, "".join(sorted(failed)), GOOD in names, TOXIC in names, n))
    columns = list(zip(*out)) or [()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.bool_(), pa.bool_(), pa.int64()])],
                    names=["part", "failed", "good", "toxic", "n"])


def _report(part: pa.Table) -> pa.Table:
    """All orders of the filters for one part, from its counts by combination."""
    counts = [(set(r["failed"]), r["good"], r["toxic"], r["n"]) for r in part.to_pylist()]
    documents = sum(n for *_, n in counts)

    def removed(name: str, earlier: frozenset[str]) -> tuple[int, int, int]:
        here = [(good, toxic, n) for failed, good, toxic, n in counts if name in failed and earlier.isdisjoint(failed)]
        return sum(n for *_, n in here), sum(n for good, _, n in here if good), sum(n for _, toxic, n in here if toxic)

    filters = "ABCDE"
    found: dict[tuple[str, frozenset[str]], tuple[int, int, int]] = {}
    shapley: Counter[str] = Counter()
    for order in permutations(filters):
        for k, name in enumerate(order):
            key = (name, frozenset(order[:k]))
            if key not in found:
                found[key] = removed(*key)
            shapley[name] += found[key][0]
    rows = []
    for order in permutations(filters):
        kept = documents
        for k, name in enumerate(order):
            here, good, toxic = found[name, frozenset(order[:k])]
            kept -= here
            rows.append({
                "part": part["part"][0].as_py(), "filter_order": "".join(order), "step": k + 1, "kept": kept, "removed": here,
                "redundant": found[name, frozenset()][0] - here, "unique_fails": found[name, frozenset(filters) - {name}][0],
                "good_lost": good, "toxic_lost": toxic, "shapley": shapley[name]})
    return pa.Table.from_pylist(rows, schema=pa.schema(
        [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in _COUNTS)]))


_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each of five filters in each of their 120 orders, by language.

    A to D are those of ``text_failures``; E fails a document whose text a smaller
    ``doc_id`` has anywhere in the table. Returns, for every ``part`` (the language, an
    empty string for null), ``filter_order`` and ``step`` (1 to 5), the documents kept
    after the step and removed in it, those that fail its filter but were removed
    before (``redundant``) or fail no other (``unique_fails``), the labelled good and
    toxic ones among the removed, and the sum of ``removed`` of its filter over all orders.

    Rows of a part that share a ``doc_id`` are one document, which fails A to D if one of
    its texts does and E if none is a first one. Rows without an id have no place in
    the lists and are left out. Other columns are ignored; an empty table gives no rows.
    """
    merged = posting_lists(docs, labels).groupBy("id_range").applyInArrow(
        _merge_range, "part string, failed string, good boolean, toxic boolean, n bigint")
    counts = merged.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
    schema = ", ".join(["part string, filter_order string, step int", *(f"{c} bigint" for c in _COUNTS)])
    return counts.groupBy("part").applyInArrow(_report, schema)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Effect of the five filters on all documents; see ``audit_filters``."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
