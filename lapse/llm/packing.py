"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only documents longer than a sequence are cut. Each partition packs its pieces
best-fit: longest first, each into the fullest sequence that still takes it. The
sequences that are nearly full are done. The others become items themselves: they
meet those of other partitions and are packed best-fit again, round after round
with fewer partitions. A round's items are few, since two underfull sequences that
fit together do not both remain. The pieces with their ids stay where they are until
the places are known.
"""

from __future__ import annotations

import os
import string
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from lapse.llm.text_arrays import chunks, in_small_batches, joined_bytes
from lapse.session import fresh_path, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 1
DONE_FROM = 0.995  # of a sequence's length
ITEMS_A_TASK = 50_000
FAN_IN = 8
CHUNK_BYTES = 1 << 20  # of text whose words are looked up together
PIECES_A_BATCH = 2_048  # so that the ids of a very long text leave Python bit by bit

_WORDS_KEPT = 200_000
_MARK = "|"
_WORD_END = "</w>"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"  # one code point each in either case, whatever is done to their accents
_WORD = f"^[{_LETTERS}]+$"


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_IS_SPACE = _bytes_in(" \t\n\r\f\v")
_IS_LETTER = _bytes_in(string.ascii_letters)
_IS_PUNCTUATION = _bytes_in(".,;:!?%$&*#|)")


def _stretches(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without a change to their ids: after white space, and between
    a letter and punctuation, but not within a special token such as ``<|endoftext|>``."""
    space, letter, punctuation = _IS_SPACE[data], _IS_LETTER[data], _IS_PUNCTUATION[data]
    punctuation[:-1] &= (data[:-1] != ord("|")) | (data[1:] != ord(">"))
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ but × and ÷
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = (space[:-1] & ~space[1:]) | (letter[:-1] & punctuation[1:])
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def _strings(kind: pa.DataType, data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Neighbouring parts of ``data`` as an Arrow column, without a copy."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


class WordTokenizer:
    """Ids of a tokenizer that treats words and the punctuation after them one by one.

    Each distinct word of a chunk of texts is tokenised once, and not again while it is
    among the words kept. Ids are bytes (unsigned, little-endian, 32 bits).
    """

    def __init__(self, file: str):
        self.forget()
        self._tokenizer = Tokenizer.from_file(file)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._mark_id = self._ids(_MARK)
        # Small letters between spaces need neither normalising nor a search for word bounds.
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        words = "the straße où être naïve señor þing ÿ internationalisation s t re ve"
        if not np.array_equal(self._ids(words), self._ids(words, self._plain)):
            self._plain = self._tokenizer
        probe = "It's 12 o'clock,\tsaid A-b.\n¿Qué?  Σας ΣΑΣ end.Of it...'s"
        if len(self._mark_id) != 1 or self.encode([probe]) != [self._ids(probe).tobytes()]:
            raise ValueError("this tokenizer joins words with others or with punctuation")

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        found = (tokenizer or self._tokenizer).encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, dtype="<u4")

    def _tokenise_words(self, words: pa.Array) -> pa.Array:
        """Ids of words in small letters: each ends where a token ends a word."""
        ids = self._ids(" ".join(words.to_pylist()), self._plain)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._tokenise_others(words)
        return _strings(pa.binary(), ids, 4 * np.append(0, ends))

    def _tokenise_others(self, items: pa.Array) -> pa.Array:
        """Ids of any stretches, told apart by a mark between them."""
        items = items.to_pylist()
        unmarked = [i for i in items if _MARK not in i]
        ids = self._ids(f" {_MARK} ".join(unmarked))
        marks, raw = np.flatnonzero(ids == self._mark_id[0]).tolist(), ids.tobytes()
        found = dict(zip(unmarked, (raw[4 * a : 4 * b] for a, b in zip([0, *(m + 1 for m in marks)], [*marks, len(ids)]))))
        return pa.array([found[i] if i in found else self._ids(i).tobytes() for i in items], pa.binary())

    def _look_up(self, items: pa.Array) -> pa.Array:
        """Ids of distinct stretches; those not known are tokenised in one go."""
        items = pc.ascii_trim_whitespace(items)
        is_word = pc.match_substring_regex(items, _WORD)
        coded = pc.if_else(is_word, pc.utf8_lower(items), items).dictionary_encode()
        items = coded.dictionary
        new = items.filter(pc.invert(pc.is_in(items, value_set=self._known)))
        is_word = pc.match_substring_regex(new, _WORD)
        words, others = new.filter(is_word), new.filter(pc.invert(is_word))
        self._known = pa.concat_arrays([self._known, words, others])
        self._known_ids = pa.concat_arrays([self._known_ids, self._tokenise_words(words), self._tokenise_others(others)])
        ids = self._known_ids.take(pc.index_in(items, value_set=self._known))
        if len(self._known) > _WORDS_KEPT:
            self._known, self._known_ids = items, ids
        return ids.take(coded.indices)

    def forget(self) -> None:
        """Drop all words, so that an idle Python process holds none."""
        self._known, self._known_ids = pa.array([], pa.string()), pa.array([], pa.binary())
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        data, bounds = joined_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        if not len(data):
            return [b""] * len(texts)
        starts = _stretches(data, bounds)
        coded = _strings(pa.string(), data, np.append(starts, len(data))).dictionary_encode()
        ids = self._look_up(coded.dictionary).take(coded.indices)
        _, ends, raw = ids.buffers()
        at = np.frombuffer(ends, np.int32)[np.searchsorted(starts, bounds)].tolist()
        raw = memoryview(raw)
        return [bytes(raw[a:b]) for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of a file, made once in each Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(file)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and place of each item, longest first into the fullest fit."""
    order = np.argsort(-lengths, kind="stable")
    number, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by room left
    rooms: list[int] = []  # the rooms that occur, in order
    count = 0
    for item in order:
        length = int(lengths[item])
        at = bisect_left(rooms, length)
        if at == len(rooms):
            room, sequence, count = capacity, count, count + 1
        else:
            room = rooms[at]
            sequence = free[room].pop()
            if not free[room]:
                del rooms[at]
        number[item], place[item] = sequence, capacity - room
        left = room - length
        if left:
            if not free[left]:
                insort(rooms, left)
            free[left].append(sequence)
    return number, place


def pack_pieces(docs: DataFrame, tokenizer_file: str | None, length: int) -> DataFrame:
    """Pieces of every document, packed within each partition.

    Returns ``doc_id, piece, start, length, task, bin, offset, filled, ids``, where
    ``task`` and ``bin`` name a sequence and ``filled`` is its length.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens = word_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end, width = np.array([END_ID], "<u4").tobytes(), 4 * length
        task, bins = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, pieces, done = [], [], 0
            for part in chunks(batch["text"], CHUNK_BYTES):
                for doc, ids in zip(batch["doc_id"].slice(done, len(part)).to_pylist(), tokens.encode(part)):
                    ids += end
                    cuts = range(0, len(ids), width)
                    rows += [(doc, k, at // 4, min(width, len(ids) - at) // 4) for k, at in enumerate(cuts)]
                    pieces += [ids[at : at + width] for at in cuts]
                done += len(part)
            if not rows:
                continue
            columns = [np.array(c, dtype=np.int64) for c in zip(*rows)]
            number, place = best_fit(columns[3], length)
            filled = np.bincount(number, columns[3]).astype(np.int64)
            columns += [np.full(len(rows), task), number + bins, place, filled[number]]
            bins += len(filled)
            for at in range(0, len(rows), PIECES_A_BATCH):
                some = slice(at, at + PIECES_A_BATCH)
                yield pa.record_batch([*(pa.array(c[some], pa.int64()) for c in columns), pa.array(pieces[some], pa.binary())],
                                      names=[*_PLACES, "ids"])
        tokens.forget()

    schema = ", ".join([*(f"{c} bigint" for c in _PLACES), "ids binary"])
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(pack, schema)


_PLACES = ["doc_id", "piece", "start", "length", "task", "bin", "offset", "filled"]


def merge_underfull(bins: DataFrame, length: int) -> DataFrame:
    """Pack underfull sequences, given as ``id, filled``, into fewer ones.

    Returns ``id, sequence_id, shift``: where each of them goes in the end.
    """
    spark = bins.sparkSession

    def again(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("id", kind="stable", ignore_index=True)
        number, place = best_fit(items["filled"].to_numpy(), length)
        first = np.full(number.max() + 1, -1, dtype=np.int64)
        leads = np.flatnonzero(place == 0)
        first[number[leads]] = items["id"].to_numpy()[leads]
        filled = np.bincount(number, items["filled"], minlength=len(first)).astype(np.int64)
        return pd.DataFrame({"id": items["id"], "into": first[number], "place": place, "total": filled[number]})

    moves = bins.select("id", F.col("id").alias("sequence_id"), F.lit(0).cast("bigint").alias("shift"), "filled")
    count = bins.count()
    parts = max(1, count // ITEMS_A_TASK)
    while count > 1:
        open_bins = moves.where((F.col("id") == F.col("sequence_id")) & (F.col("filled") < int(DONE_FROM * length)))
        group = F.pmod(F.xxhash64("id", F.lit(parts)), F.lit(parts))
        packed = open_bins.select("id", "filled", group.alias("part")).groupBy("part").applyInPandas(
            lambda items: again(items), "id bigint, into bigint, place bigint, total bigint")
        path = fresh_path(spark, "packing-round")
        moves.join(packed.withColumnRenamed("id", "sequence_id"), "sequence_id", "left").select(
            "id", F.coalesce("into", "sequence_id").alias("sequence_id"),
            (F.col("shift") + F.coalesce("place", F.lit(0))).alias("shift"),
            F.coalesce("total", "filled").alias("filled"),
        ).write.parquet(path)
        moves = spark.read.parquet(path)
        if parts == 1:
            break
        left = moves.where((F.col("id") == F.col("sequence_id")) & (F.col("filled") < int(DONE_FROM * length))).count()
        # Sequences that stay apart however they meet need no single task at the end.
        if left > 0.98 * count and left > ITEMS_A_TASK:
            break
        count, parts = left, max(1, min(parts // FAN_IN, left // ITEMS_A_TASK))
    return moves.select("id", "sequence_id", "shift")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece of every document with its place in sequences of at most ``length`` ids.

    A document is its ids and an end id; a null text is empty, so it is the end id
    alone. Returns ``doc_id, piece, start, length, ids, sequence_id, offset``. ``ids``
    holds the piece's ids as bytes (unsigned, little-endian, 32 bits); those of a
    sequence's pieces, joined by ``offset``, are the sequence. Repeated rows are packed
    as often as they occur; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "packed-pieces")
    pack_pieces(docs, tokenizer_file, length).withColumn("id", F.col("task") * (1 << 32) + F.col("bin")).write.parquet(path)
    pieces = spark.read.parquet(path)
    underfull = F.col("filled") < int(DONE_FROM * length)
    moves = merge_underfull(pieces.where(underfull & (F.col("offset") == 0)).select("id", "filled"), length)
    # Only pieces of underfull sequences meet the moves, so the ids of the others are not shuffled.
    done = pieces.where(~underfull).withColumns({"sequence_id": F.col("id"), "shift": F.lit(0).cast("bigint")})
    moved = pieces.where(underfull).join(moves, "id")
    return done.unionByName(moved).select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids", "sequence_id",
        (F.col("offset") + F.col("shift")).alias("offset"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document, with a checksum in place of its ids;
    see ``pack_documents``."""
    packed = pack_documents(read_table(spark, root, "documents"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
