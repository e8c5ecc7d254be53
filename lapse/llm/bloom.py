"""Blocked Bloom filter: each key sets and tests bits of one 64-bit word."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_A_KEY = 16
MAX_BYTES = 64 << 20  # beyond about 33 million keys more others pass as well
_BITS_SET = 4


def build(keys: DataFrame, key_hash: str) -> np.ndarray:
    """Filter of a column of 64-bit hashes, as an array of words.

    The words are put together on the cluster; what comes to the driver is at most
    ``MAX_BYTES`` large, whatever the number of keys.
    """
    words = max(1, min(MAX_BYTES // 8, math.ceil(keys.count() * BITS_A_KEY / 64)))
    mask = F.lit(0).cast("bigint")
    for k in range(_BITS_SET):
        at = F.shiftrightunsigned(key_hash, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), at))
    word = F.pmod(F.shiftrightunsigned(key_hash, 24), F.lit(words)).cast("bigint")
    found = keys.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("mask")).toArrow()
    out = np.zeros(words, dtype=np.uint64)
    out[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return out


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each hash; false is certain."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    masks = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return (words[(hashes >> np.uint64(24)) % np.uint64(len(words))] & masks) == masks
