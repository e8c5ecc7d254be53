"""URL filter: a list of hosts and path openings to allow or block.

A rule like ``block example.com/en/`` fits the host ``example.com`` and all its
subdomains wherever the path starts with ``/en/``; the longest fitting rule wins.

Each URL has a few candidate keys: every ending of its host joined with its path's
openings, of the lengths that occur in the list. A blocked Bloom filter of the
listed keys rules nearly all of them out within the scan. The keys that pass go
through an exact hash join with the list, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lapse.llm import bloom
from lapse.session import read_table

#: Verdict, host and path opening of each listed URL.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case;
    empty without ``://`` and for null."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _possible(filter_words: np.ndarray) -> Callable[[Column], Column]:
    """Function that gives, for arrays of key hashes, the positions of possible hits."""
    shared = SparkSession.active().sparkContext.broadcast(filter_words)

    @F.arrow_udf(ArrayType(IntegerType()))
    def positions(hashes: pa.Array) -> pa.Array:
        owners = np.asarray(hashes.value_parent_indices())
        starts = np.searchsorted(owners, np.arange(len(hashes)))
        hits = np.flatnonzero(bloom.may_hold(shared.value, np.asarray(hashes.flatten())))
        cuts = np.searchsorted(owners[hits], np.arange(len(hashes) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array((hits - starts[owners[hits]]).astype(np.int32)))

    return positions


def _candidates(rules: DataFrame) -> Column:
    """Array of the keys under which the list could hold a page's host and path.

    Listed hosts have a greatest number of labels and listed paths a few lengths;
    only such endings and openings are made.
    """
    labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 0
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    parts = F.split("host", r"\.")
    shortest = F.greatest(F.lit(1), F.size(parts) - labels + 1)
    endings = F.transform(F.sequence(shortest, F.size(parts)),
                          lambda at: F.array_join(F.slice(parts, at, F.size(parts) - at + 1), "."))
    openings = F.filter(F.array(*(F.struct(F.lit(n).alias("n"), F.substring("path", 1, n).alias("path")) for n in lengths)),
                        lambda o: F.length(o["path"]) == o["n"])
    return F.flatten(F.transform(endings, lambda e: F.transform(openings, lambda o: F.concat(e, o["path"]))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Verdict on each page's URL.

    ``rules`` has ``verdict``, ``rule_host`` (lower case) and ``rule_path`` (starting
    with ``/`` or empty). Returns ``page_id, host, path, rule, verdict``; without a
    fitting rule, ``rule`` is null and the verdict is ``default``. Where two rules
    are the same but for the verdict, block wins. Pages without a host fit no rule.
    Repeated pages each give a row; an empty list leaves every page at the default.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rules = (
        rules.where("rule_host is not null and rule_path is not null and verdict is not null")
        .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("key_hash", F.xxhash64("rule"))
    )
    if rules.isEmpty():
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    possible = _possible(bloom.build(rules, "key_hash"))
    keys = F.when(F.col("host") != "", _candidates(rules)).otherwise(F.array().cast("array<string>"))
    judged = judged.withColumn("row", F.monotonically_increasing_id())
    hits = judged.withColumn("keys", keys).withColumn("hits", possible(F.transform("keys", lambda k: F.xxhash64(k))))
    keyed = hits.select(
        "row", "page_id", "host", "path",
        F.explode_outer(F.transform("hits", lambda at: F.get("keys", at))).alias("rule"))
    # The rows of a page leave its task as one, being summed up before the shuffle.
    fitting = F.when(F.col("verdict").isNotNull(), F.struct(
        F.length("rule").alias("length"), F.length("rule_host").alias("host_length"), "rule", "verdict"))
    return (
        keyed.join(rules.select("rule", "rule_host", "verdict"), "rule", "left")
        .groupBy("row", "page_id", "host", "path")
        .agg(F.max(fitting).alias("best"))
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def listed_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """The rules as a table for ``judge_urls``."""
    return spark.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page by the listed ``RULES``; see ``judge_urls``."""
    return judge_urls(read_table(spark, root, "pages"), listed_rules(spark))
