"""Shards of at most a given size by extendible hashing.

The bits of a document's hash lead to its shard. All documents start in one bucket;
a bucket that is too large splits on the next bit, and only such buckets do, so
shards have as many bits as their part of the data needs. A shard is named by its
bits: with more data it may split, but documents never move between other shards.

The sizes of all buckets down to some depth come from one histogram of the hashes'
first bits. Buckets still too large at that depth, which are few, go another round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.session import fresh_path, read_table

SHARD_BYTES = 64 << 20
HASH_BITS = 128
BROADCAST_SHARDS = 500_000  # names of shards that are broadcast at most, some 50 MB
MOST_TASKS = 100_000
BITS_AHEAD = 6  # levels that a round looks beyond the depth of evenly filled shards


def _first(bits: Column | str, depth: int | Column) -> Column:
    return F.substring(bits, 1, depth)


def _hash_bits(column: str) -> Column:
    return F.lpad(F.bin(F.xxhash64(column)), HASH_BITS // 2, "0")


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _leaves(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """Shard of every ``depth``-bit prefix: its shortest opening whose bucket fits.

    Returns ``prefix, shard, shard_bytes``; ``shard`` is null where even the whole
    prefix is too large and holds several documents.
    """
    histogram = rows.groupBy(_first("bits", depth).alias("prefix")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"))
    levels = histogram.select("prefix", "n_bytes", "n_docs", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth"))
    buckets = (
        levels.groupBy(_first("prefix", F.col("depth")).alias("bucket"), "depth")
        .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("n_docs"))
        .where((F.col("shard_bytes") <= limit) | (F.col("n_docs") == 1) | (F.col("depth") == HASH_BITS))
    )
    fitting = F.struct("depth", F.col("bucket").alias("shard"), "shard_bytes")
    return (
        levels.withColumn("bucket", _first("prefix", F.col("depth")))
        .join(buckets.drop("n_docs"), ["bucket", "depth"], "left")
        .groupBy("prefix")
        .agg(F.min(F.when(F.col("shard_bytes").isNotNull(), fitting)).alias("leaf"))
        .select("prefix", "leaf.shard", "leaf.shard_bytes")
    )


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Shard of every document, so that no shard holds more than ``limit`` bytes of text.

    Returns ``doc_id, n_bytes, shard, shard_bytes``. ``shard`` is a string of bits,
    empty if all documents fit into one shard. A single text above the limit has a
    shard of its own. Null texts have no bytes. Rows with the same ``doc_id`` share
    a shard while they fit and part on further bits if not. Other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "sizes")
    docs.select(
        "doc_id", _text_bytes().alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(path)  # so that row numbers stay as they are

    rows = spark.read.parquet(path).withColumn("bits", F.concat(_hash_bits("doc_id"), _hash_bits("row"))).drop("row")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(HASH_BITS, math.ceil(math.log2(max(1, total / limit))) + BITS_AHEAD)
    placed = None
    while True:
        path = fresh_path(spark, "shard-leaves")
        _leaves(rows, depth, limit).write.parquet(path)
        leaves = spark.read.parquet(path)
        found = rows.withColumn("prefix", _first("bits", depth)).join(leaves, "prefix").drop("prefix")
        done = found.where(F.col("shard").isNotNull()).drop("bits")
        placed = done if placed is None else placed.unionByName(done)
        if leaves.where(F.col("shard").isNull()).isEmpty():
            return placed
        rows = found.where(F.col("shard").isNull()).drop("shard", "shard_bytes")
        depth = min(HASH_BITS, depth + BITS_AHEAD)


def _by_bits(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Rows with the ``shard`` that the bits of their ``doc_id`` lead to, null where only a
    row's own bits decide. The names of shards are broadcast, one join for each length."""
    shard, looked_up = F.lit(None).cast("string"), []
    for length in sorted(r[0] for r in shards.select(F.length("shard")).distinct().collect()):
        if length <= HASH_BITS // 2:
            own = f"_shard_of_{length}_bits"
            looked_up.append(own)
            names = shards.where(F.length("shard") == length).select(F.col("shard").alias(own))
            rows = rows.join(F.broadcast(names), _first("_bits", length) == F.col(own), "left")
            shard = F.coalesce(shard, F.col(own))
    return rows.withColumn("shard", shard).drop("_bits", *looked_up)


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as one Parquet file a shard, in folders ``shard=<bits>``
    (``shard=all`` if one shard holds everything); see ``assign_shards``.

    A column of ``docs`` named ``shard`` is left out. Texts move once, to their shard: its
    name follows from the hash of ``doc_id``. Only where more than ``BROADCAST_SHARDS`` names
    exist do documents meet them in a join of their own."""
    spark = docs.sparkSession
    path = fresh_path(spark, "shard-places")
    key = F.xxhash64("doc_id").alias("_key")  # not null, whatever the id
    assign_shards(docs, limit).select(key, F.col("n_bytes").alias("_bytes"), "shard").write.parquet(path)
    places = spark.read.parquet(path)
    shards = places.select("shard").distinct()
    count = shards.count()
    rows = docs.drop("shard").withColumn("_key", key)
    own = F.length("shard") > HASH_BITS // 2  # copies of one id that parted
    if count <= BROADCAST_SHARDS:
        placed = _by_bits(rows.withColumn("_bits", _hash_bits("doc_id")), shards)
    else:
        placed = rows.join(places.where(~own).groupBy("_key").agg(F.min("shard").alias("shard")), "_key", "left")
    parted = places.where(own)
    if not parted.isEmpty():  # the n-th row of an id and a size takes the n-th place of that size
        keys = ["_key", "_bytes"]
        by_content = Window.partitionBy(*keys).orderBy(F.xxhash64(F.to_json(F.struct(*docs.drop("shard").columns))))
        repeated = placed.where("shard is null").drop("shard").withColumn("_bytes", _text_bytes()).withColumn(
            "_nth", F.row_number().over(by_content))
        slots = parted.withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy("shard")))
        placed = placed.where("shard is not null").unionByName(repeated.join(slots, [*keys, "_nth"]).drop("_bytes", "_nth"))
    named = placed.drop("_key").withColumn("shard", F.when(F.col("shard") == "", "all").otherwise(F.col("shard")))
    named.repartition(max(1, min(count, MOST_TASKS)), "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write every document to its shard, in a new folder under the shared one.

    Returns ``doc_id, n_bytes, shard, shard_bytes`` as read from the written shards;
    see ``assign_shards``.
    """
    docs = read_table(spark, root, "documents")
    folder = fresh_path(spark, "shards")
    write_shards(docs, folder)
    schema = docs.select("doc_id", "text").withColumn("shard", F.lit("")).schema  # bits are no number
    shard = F.when(F.col("shard") == "all", "").otherwise(F.col("shard")).alias("shard")
    written = spark.read.schema(schema).parquet(folder).select("doc_id", _text_bytes().alias("n_bytes"), shard)
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return written.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")
