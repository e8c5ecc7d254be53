"""Words, lines and word n-grams of a batch of texts as numpy arrays.

The functions read the UTF-8 bytes of an Arrow string column directly, so no
Python string is made per text or per word. A word is a run of characters
other than space, tab and the line and page breaks (``\\x20``, ``\\x09-\\x0D``).
Words and lines are identified by 64-bit polynomial hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20160201).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next batch."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 18), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows. From here on, this session hands its Python functions at most
    ``BATCH_BYTES`` at a time, since 10,000 long texts would not fit a worker."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def chunks(texts: pa.Array, max_bytes: int = 1 << 18) -> Iterator[pa.Array]:
    """Slices of a string column of about ``max_bytes`` each (one text at least),
    nulls read as empty, so that work arrays stay small whatever the batch size."""
    texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    offsets = _offsets(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = max(first + 1, min(last, len(texts)))
        yield texts.slice(first, last - first)
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(texts.buffers()[1], dtype=np.int32)
    return raw[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts and the last ends."""
    offsets = _offsets(texts)
    body = texts.buffers()[2] if len(texts) else None
    data = np.zeros(0, dtype=np.uint8) if body is None else np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class TextBytes:
    """Bytes of a chunk of texts with running hashes over them.

    ``data`` holds the texts end to end, ``bounds[i]:bounds[i + 1]`` is text i.
    With ``fold_case``, A-Z hash like a-z.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, self.bounds = joined_bytes(texts)
        values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        self._running = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * _power_table(_BASE, len(self.data)), out=self._running[1:])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range; equal bytes hash alike wherever they stand."""
        unshift = _power_table(_UNBASE, len(self.data) + 1)
        return mix((self._running[ends] - self._running[starts]) * unshift[starts] + (ends - starts).astype(np.uint64))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set byte flags in each text."""
        running = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(flags, out=running[1:])
        return running[self.bounds[1:]] - running[self.bounds[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of set byte flags; runs end with their text."""
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        heads = self.bounds[:-1][self.bounds[:-1] < len(inside)]
        tails = self.bounds[1:][self.bounds[1:] > 0] - 1
        opens[heads] = inside[heads]
        closes[tails] = inside[tails]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in reading order."""
        return self.spans(~_IS_SPACE[self.data])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def word_ngrams(hashes: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and owning text of every run of ``n`` words within one text.

    The i-th result starts at the i-th of those words that ``n - 1`` more words
    of the same text follow.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0], owners[:0]
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    whole = owners[:count] == owners[n - 1 :]
    return mix(total[whole]), owners[:count][whole]
