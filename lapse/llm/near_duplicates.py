"""Near-duplicate documents: an exact Jaccard join on word n-grams.

All sets are put into one order, rare shingles first. Two sets of similarity ``t``
share so many shingles that their openings in that order must meet: of a set of
``n`` shingles, the first ``n - ceil(t * n) + 1`` hold a shared one, and each
further shingle of the opening adds another. Candidates cost more the larger the
sets are, so openings are lengthened in proportion to a set's size, and a pair must
share correspondingly more opening shingles before it is verified.

1. Frequencies are estimated in a table of hashed counts over all documents. Its
   size is fixed; a poor estimate costs time, not results.
2. Documents with equal sets become one.
3. Documents that share too few opening shingles with all others together drop out,
   as most of those do that merely quote a common passage.
4. The others meet in groups, named for the smallest of them with a shared shingle. To
   meet, the shortest openings will do, those that hold one shared shingle: the longer
   ones only add more frequent shingles. Copies of one text share nearly all their
   shingles and so meet in few groups; large groups are dealt out in blocks.
5. A group counts shared opening shingles, verifies the pairs with enough of them
   on their whole sets, and returns links that connect what is connected, not all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lapse.llm import bloom
from lapse.llm.components import connected_components
from lapse.llm.text_arrays import TextBytes, chunks, in_small_batches, mix, word_ngrams
from lapse.session import fresh_path, read_table

COUNT_SLOTS = 1 << 20
BLOCK = 1_000  # documents of a group that are compared at once with as many others
REQUIRED_PERCENT = 10  # of a set's shingles that a pair's openings must share before verification


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles link from ``percent`` per cent of their union."""

    words: int = 5
    percent: int = 80

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Shingles that a set of each size shares at least with any set it links to."""
        return -(-self.percent * sizes // 100)

    def required(self, sizes: np.ndarray) -> np.ndarray:
        """Opening shingles that a set of each size shares with one at least as large."""
        return -(-REQUIRED_PERCENT * sizes // 100)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a chunk of texts, and their texts in order.

    Texts of fewer words have their whole sequence as one shingle; those without
    words have none.
    """
    batch = TextBytes(texts, fold_case=True)
    starts, ends = batch.words()
    hashes, owners = batch.hashes(starts, ends), batch.owner(starts)
    found, texts_of = word_ngrams(hashes, owners, words)
    counts = np.bincount(owners, minlength=len(batch))
    first = np.searchsorted(owners, np.arange(len(batch)))
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = np.array([_sequence(hashes[first[t] : first[t] + counts[t]]) for t in short], dtype=np.uint64)
    found, texts_of = np.concatenate([found, whole]), np.concatenate([texts_of, short])
    order = np.lexsort((found, texts_of))
    found, texts_of = found[order], texts_of[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (texts_of[1:] != texts_of[:-1])
    return found[new], texts_of[new]


def _sequence(hashes: np.ndarray) -> np.uint64:
    return word_ngrams(hashes, np.zeros(len(hashes), np.int64), len(hashes))[0][0]


def count_shingles(docs: DataFrame, rule: Similarity) -> np.ndarray:
    """Number of documents by hashed shingle, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, dtype=np.int64)
        for batch in batches:
            for part in chunks(batch["text"]):
                shingles, _ = shingle_sets(part, rule.words)
                total += np.bincount((shingles % np.uint64(COUNT_SLOTS)).astype(np.int64), minlength=COUNT_SLOTS)
        slots = np.flatnonzero(total)
        for some in np.array_split(slots, 1 + len(slots) // 50_000):
            yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNT_SLOTS, dtype=np.int64)
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out


def _ordered(texts: pa.Array, rule: Similarity, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles with their texts, rare ones first within a text."""
    shingles, owners = shingle_sets(texts, rule.words)
    often = frequency[(shingles % np.uint64(len(frequency))).astype(np.int64)]
    order = np.lexsort((shingles, often, owners))
    return shingles[order], owners[order]


_OPENING = StructType([
    StructField("n_shingles", LongType()), StructField("set_id", LongType()), StructField("least", LongType()),
    StructField("lead", IntegerType()), StructField("opening", ArrayType(IntegerType()))])


def _openings(text: Column | str, rule: Similarity, frequency) -> Column:
    """Size and hash of each text's set, its opening, how many of the opening's shingles
    any set that it links to shares at least (``least``), and among how many of the first
    ones such a set shares one (``lead``). Half of each hash will do here, as pairs are
    verified later."""

    @F.arrow_udf(_OPENING)
    def openings(texts: pa.Array) -> pa.Array:
        sizes, sets, needs, leads, opened = [], [], [], [], []
        for part in chunks(texts):
            shingles, owners = _ordered(part, rule, frequency.value)
            size = np.bincount(owners, minlength=len(part))
            starts = np.concatenate([[0], np.cumsum(size)])
            place = np.arange(len(shingles)) - starts[owners]
            inside = place < (size - rule.least_shared(size) + rule.required(size))[owners]
            short = shingles[inside].astype(np.uint32).view(np.int32)
            opened += np.split(short, np.cumsum(np.bincount(owners[inside], minlength=len(part)))[:-1])
            running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
            sets.append(mix(running[starts[1:]] - running[starts[:-1]] + size.astype(np.uint64)).view(np.int64))
            sizes.append(size)
            needs.append(rule.required(rule.least_shared(size)))
            leads.append(size - rule.least_shared(size) + 1)
        none = np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([
            pa.array(np.concatenate([*sizes, none])), pa.array(np.concatenate([*sets, none])),
            pa.array(np.concatenate([*needs, none])), pa.array(np.concatenate([*leads, none]), pa.int32()), pa.array(opened, pa.list_(pa.int32()))], _OPENING.names)

    return openings(text)


def _sets(rule: Similarity, frequency, members) -> Callable:
    """Function for ``mapInArrow``: whole sets, in order, of the documents that the
    Bloom filter ``members`` may hold."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = pa.array(bloom.may_hold(members.value, np.asarray(batch["id_hash"])))
            some = batch.filter(kept)
            done = 0
            for part in chunks(some["text"]):
                shingles, owners = _ordered(part, rule, frequency.value)
                cuts = np.searchsorted(owners, np.arange(len(part) + 1)).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(cuts), pa.array(shingles.view(np.int64)))
                yield pa.record_batch([some["doc_id"].slice(done, len(part)), listed], names=["doc_id", "shingles"])
                done += len(part)

    return sets


def _shared(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Number of shared values of each row set with each column set."""
    out = np.zeros((len(rows), len(columns)), dtype=np.float32)
    left, right = np.concatenate(rows), np.concatenate(columns)
    common = np.intersect1d(left, right)
    at = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (rows, columns)]
    place = [np.searchsorted(common, v) for v in (left, right)]
    known = [(p < len(common)) & (common[np.minimum(p, len(common) - 1)] == v) if len(common) else np.zeros(len(v), bool)
             for p, v in zip(place, (left, right))]
    for first in range(0, len(common), 4096):
        parts = []
        for side, size in ((0, len(rows)), (1, len(columns))):
            inside = known[side] & (place[side] >= first) & (place[side] < first + 4096)
            matrix = np.zeros((size, min(4096, len(common) - first)), dtype=np.float32)
            matrix[at[side][inside], place[side][inside] - first] = 1
            parts.append(matrix)
        out += parts[0] @ parts[1].T
    return out


def link_block(rows: pa.Table, rule: Similarity) -> list[tuple[int, int]]:
    """Links among the documents of a block, or between its two halves.

    ``rows`` has ``doc_id, shingles, side``, where a block of one half has
    ``side`` 0 throughout. Of the links within a component only those of a tree are
    returned, each as ``(document, smaller document)``.
    """
    ids, side = rows["doc_id"].to_numpy(), rows["side"].to_numpy()
    sets = [s for part in rows["shingles"].chunks for s in np.split(
        part.flatten().to_numpy(), np.cumsum(part.value_lengths().to_numpy())[:-1]) if len(part)]
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    if not len(left) or not len(right):
        return []
    sizes = np.array([len(s) for s in sets])
    required = rule.required(sizes)
    opening = [s[: n + r] for s, n, r in zip(sets, sizes - rule.least_shared(sizes), required)]
    a, b = sizes[left][:, None], sizes[right]
    enough = _shared([opening[k] for k in left], [opening[k] for k in right]) >= np.minimum(required[left][:, None], required[right])
    enough &= 100 * np.minimum(a, b) >= rule.percent * np.maximum(a, b)
    enough &= ids[left][:, None] != ids[right]
    if not enough.any():
        return []
    rows_used, columns_used = np.flatnonzero(enough.any(axis=1)), np.flatnonzero(enough.any(axis=0))
    shared = _shared([sets[left[k]] for k in rows_used], [sets[right[k]] for k in columns_used]).astype(np.int64)
    union = sizes[left[rows_used]][:, None] + sizes[right[columns_used]] - shared
    linked = enough[np.ix_(rows_used, columns_used)] & (100 * shared >= rule.percent * union)
    root = {int(i): int(i) for i in ids}

    def find(node: int) -> int:
        while root[node] != node:
            root[node] = node = root[root[node]]
        return node

    for i, j in zip(*np.nonzero(linked)):
        x, y = find(int(ids[left[rows_used[i]]])), find(int(ids[right[columns_used[j]]]))
        root[max(x, y)] = min(x, y)
    return [(node, find(node)) for node in root if find(node) != node]


def _postings(opened: DataFrame, shingles: Column) -> DataFrame:
    return opened.select("doc_id", F.explode(shingles).alias("shingle")).repartition("shingle")


def _shared_shingles(postings: DataFrame) -> DataFrame:
    """Shingles of several documents, with the smallest of these as ``group``."""
    found = postings.groupBy("shingle").agg(F.min("doc_id").alias("group"), F.max("doc_id").alias("last"))
    return found.where("group < last").select("shingle", "group")


def near_duplicate_groups(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Group of every document whose set links it, directly or over others.

    Returns ``doc_id, n_shingles, component_id``, the last being the smallest
    ``doc_id`` of the group. Null and empty texts have no shingles and stand alone.
    Rows that repeat a ``doc_id`` count as further documents of that id. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    docs = in_small_batches(docs).select("doc_id", "text")
    frequency = share(count_shingles(docs, rule))

    path = fresh_path(spark, "openings")
    docs.select("doc_id", _openings("text", rule, frequency).alias("o")).select("doc_id", "o.*").write.parquet(path)
    opened = spark.read.parquet(path)
    classes = opened.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first"))
    path = fresh_path(spark, "distinct-sets")
    opened.select("doc_id", "set_id", "n_shingles").join(classes, ["set_id", "n_shingles"], "left").write.parquet(path)
    classed = spark.read.parquet(path)

    distinct = opened.join(classed.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    postings = _postings(distinct, F.col("opening"))
    path = fresh_path(spark, "candidates")
    (
        postings.join(_shared_shingles(postings), "shingle", "left_semi").groupBy("doc_id").agg(F.count("*").alias("n"))
        .join(distinct.groupBy("doc_id").agg(F.min("least").alias("least")), "doc_id")
        .where("n >= least").select("doc_id").write.parquet(path)
    )
    candidates = distinct.join(spark.read.parquet(path), "doc_id", "left_semi")
    postings = _postings(candidates, F.slice("opening", F.lit(1), F.col("lead")))
    path = fresh_path(spark, "group-members")
    postings.join(_shared_shingles(postings), "shingle").select("group", "doc_id").distinct().write.parquet(path)
    members = spark.read.parquet(path)

    member_ids = members.select(F.xxhash64("doc_id").alias("id_hash")).distinct()
    sets = docs.withColumn("id_hash", F.xxhash64("doc_id")).mapInArrow(
        _sets(rule, frequency, share(bloom.build(member_ids, "id_hash"))), "doc_id bigint, shingles array<bigint>")
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = (
        members.join(blocks, "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "group", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                (F.col("own") > F.col("other")).cast("int").alias("side"))
    )

    def links(rows: pa.Table) -> pa.Table:
        found = link_block(rows, rule)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    joined = placed.join(sets, "doc_id").groupBy("group", "first", "second").applyInArrow(links, "a bigint, b bigint")
    components = connected_components(joined)
    node = F.coalesce("first", "doc_id")
    return (
        classed.withColumn("node", node)
        .join(components, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )


def keep_one_of_each_group(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` without those near-duplicates that have a smaller ``doc_id``
    in their group, with all their columns."""
    path = fresh_path(docs.sparkSession, "near-duplicates")
    near_duplicate_groups(docs, rule).where("doc_id <> component_id").select("doc_id").write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, linked from 85 per
    cent of their union; see ``near_duplicate_groups``."""
    return near_duplicate_groups(read_table(spark, root, "documents"), Similarity(words=4, percent=85))
