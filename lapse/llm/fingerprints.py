"""Fingerprints whose difference tells how much of two texts is shared.

Every byte forms a triplet with two later ones, and the triplets are counted in
hashed buckets. A fingerprint writes, for each bucket, the quartile that its
count falls into (two bits), after one byte for the text's length. The bytes of a
triplet stand apart, so that triplets depend little on the letter habits of a
language, which all its texts share, and much on the text itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from lapse.llm.text_arrays import TextBytes, chunks, mix

BUCKETS = 512
SECOND, THIRD = 7, 16  # distance of a triplet's later bytes from its first
LENGTH_STEP = 1.1  # texts this many times longer differ by one in the length byte
_LENGTH_WEIGHT, _LENGTH_MOST = 0.02, 0.3
_KEYS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


def text_fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text as lowercase hex; null counts as empty.

    Equal texts have equal fingerprints. The empty text has all zeros; in texts of up
    to ``THIRD`` bytes, triplets go on from the end to the beginning.
    """
    out: list[str] = []
    for part in chunks(texts):
        batch = TextBytes(part)
        data = batch.data.astype(np.uint64) + np.uint64(1)
        count = max(0, len(data) - THIRD)
        triplets = data[:count] * _KEYS[0] ^ data[SECOND : SECOND + count] * _KEYS[1]
        buckets = (mix(triplets ^ data[THIRD:] * _KEYS[2]) % np.uint64(BUCKETS)).astype(np.int16)
        for start, end in zip(batch.bounds[:-1], batch.bounds[1:]):
            inside = buckets[start : end - THIRD] if end - start > THIRD else _around(data[start:end])
            counts = np.bincount(inside, minlength=BUCKETS)
            quarters = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])
            limits = quarters[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
            level = (counts[:, None] > limits).sum(axis=1).reshape(-1, 4)
            body = (level << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
            length = 0 if end == start else 1 + min(254, round(np.log(end - start) / np.log(LENGTH_STEP)))
            out.append(bytes([length]).hex() + body.tobytes().hex())
    return out


def _around(data: np.ndarray) -> np.ndarray:
    """Buckets of the triplets of a short text, read in a circle."""
    later = [data[(np.arange(len(data)) + step) % max(1, len(data))] for step in (SECOND, THIRD)]
    triplets = data * _KEYS[0] ^ later[0] * _KEYS[1] ^ later[1] * _KEYS[2]
    return (mix(triplets) % np.uint64(BUCKETS)).astype(np.int16)


def fingerprint_likeness(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Likeness of fingerprints, pair by pair: 1 for equal ones, about 0 for those
    of unrelated texts. Null where either is null.

    The difference between two fingerprints is that of their bucket levels, as a
    share of what shuffled levels would differ by, plus a bounded part for length.
    """
    known = np.array([a.is_valid and b.is_valid for a, b in zip(left, right)], dtype=bool)
    out = np.full(len(known), np.nan)
    if not known.any():
        return out
    size = 1 + BUCKETS // 4
    both = [np.frombuffer(bytes.fromhex("".join(side.filter(pa.array(known)).to_pylist())), np.uint8).reshape(-1, size)
            for side in (left, right)]
    levels = [(b[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).reshape(len(b), -1).astype(np.int8) for b in both]
    shares = [np.stack([(v == k).mean(axis=1) for k in range(4)], axis=1) for v in levels]
    apart = np.abs(np.subtract.outer(np.arange(4), np.arange(4)))
    expected = np.einsum("ni,nj,ij->n", *shares, apart)
    found = np.abs(levels[0] - levels[1]).mean(axis=1)
    difference = np.divide(found, expected, out=(found > 0).astype(float), where=expected > 0)
    steps = np.abs(both[0][:, 0].astype(int) - both[1][:, 0])
    difference += np.minimum(_LENGTH_MOST, _LENGTH_WEIGHT * steps)
    out[known] = np.clip(1 - difference, 0, 1)
    return out


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(text_fingerprints(texts), pa.string())


@F.arrow_udf(DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(fingerprint_likeness(left, right), pa.float64(), from_pandas=True)


def fingerprint(text: Column | str) -> Column:
    """Column of the fingerprints of a text column; see ``text_fingerprints``."""
    return _fingerprint(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Column of the likeness of two fingerprint columns; see ``fingerprint_likeness``."""
    return _likeness(left, right)
