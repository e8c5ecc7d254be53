"""SentencePiece encoding and decoding by a table of last tokens.

Every prefix of a text has one encoding, and cutting that encoding's last token
leaves the encoding of the shorter prefix. So it is enough to store, for each
prefix, its last token. Going through the text once, an Aho-Corasick automaton
lists the vocabulary pieces that end at each character; the right one is the
piece that stays separate from the last token before it when the two are merged
on their own. The ids are then read off backwards, from the end of the text.

Work is linear in the length of a text, with or without spaces. Pieces never
reach over the start of a word, so each distinct word is encoded once and its
result is reused.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.text_arrays import chunks, in_small_batches
from lapse.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space within pieces

_WORDS_KEPT = 250_000
_PAIRS_KEPT = 1_000_000
_LONGEST_KEPT = 48


class PieceCodec:
    """Encoder and decoder for a merge-type model with byte fallback.

    The model must leave text as it is apart from writing spaces as U+2581 and
    putting one in front; others are refused.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.unknown = model.unk_id()
        self._silent = {i for i in range(size) if model.is_control(i)}
        self._byte_of = {i: int(self.pieces[i][3:5], 16) for i in range(size) if model.is_byte(i)}
        special = self._silent | self._byte_of.keys() | {self.unknown}
        self._ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self._score = {p: model.get_score(i) for p, i in self._ids.items()}
        probe = " a  ÅÅﬁ "
        if len(self._byte_of) != 256 or model.decode(model.encode(probe)) != probe:
            raise ValueError("only models with byte fallback that do not normalise text are supported")
        if any(SPACE in p.lstrip(SPACE) for p in self._ids):
            raise ValueError("a piece of this model reaches over the start of a word")
        self._byte_id = {b: i for i, b in self._byte_of.items()}
        self._segment = self._segment_pattern()
        self._plain = {i: p.replace(SPACE, " ") for p, i in self._ids.items()}
        self._endings = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            self._endings.add_word(piece, i)
        self._endings.make_automaton()
        self._lengths = [len(p) for p in self.pieces]
        self._separate: dict[int, bool] = {}
        self._words = _Words(self)

    def _segment_pattern(self) -> re.Pattern:
        """Pattern of the shortest stretches that no piece reaches out of.

        A stretch starts at a run of spaces, after a word at punctuation that no
        piece has after a letter or digit, and at line breaks that no longer
        piece has.
        """
        follows = {b for p in self._ids for a, b in zip(p, p[1:]) if re.match(r"\w", a)}
        joined = {c for p in self._ids if len(p) > 1 for c in p}
        marks = re.escape("".join(c for c in string.punctuation if c not in follows))
        alone = re.escape("".join(c for c in "\n\t\v\f" if c not in joined))
        if not alone:
            return re.compile(f"{SPACE}+\\w++(?=[{marks}{SPACE}]|$)|{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(f"{SPACE}+\\w++(?=[{marks}{alone}{SPACE}]|$)|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]")

    def _merge(self, text: str) -> list[str]:
        """Merge a short string pair by pair: best score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self._score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_separate(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what merging their text gives."""
        parts = [self.pieces[left], self.pieces[right]] if left >= 0 else [self.pieces[right]]
        if len(self._separate) >= _PAIRS_KEPT:
            self._separate.clear()
        found = self._separate[(left << 32) + right] = self._merge("".join(parts)) == parts
        return found

    def encode_segment(self, text: str) -> list[int]:
        # Last token of each prefix; -1 where that is a character without a piece,
        # which nothing merges with, as at the start of the text.
        last = [-1] * (len(text) + 1)
        lengths, separate, done = self._lengths, self._separate, 0
        for end, token in self._endings.iter(text):
            if end < done:
                continue
            left = last[end + 1 - lengths[token]]
            fits = separate.get((left << 32) + token)
            if fits is None:
                fits = self._stay_separate(left, token)
            if fits:
                done = end + 1
                last[done] = token
        out: list[int] = []
        end = len(text)
        while end:
            token = last[end]
            if token < 0:
                end -= 1
                out.extend(self._byte_id[b] for b in reversed(text[end].encode()))
            else:
                out.append(token)
                end -= lengths[token]
        out.reverse()
        return out

    def _segments(self, text: str) -> list[str]:
        return self._segment.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin and end ids."""
        return [i for s in self._segments(text) for i in self.encode_segment(s)]

    def text_of(self, ids: list[int]) -> str:
        plain = [self._plain.get(i) for i in ids]
        if None not in plain:
            return "".join(plain)
        out: list[str] = []
        pending = bytearray()
        for i in ids:
            if i in self._byte_of:
                pending.append(self._byte_of[i])
                continue
            if pending:
                out.append(_characters(pending))
                pending.clear()
            if i == self.unknown:
                out.append(" ⁇ ")
            elif i not in self._silent:
                out.append(self._plain[i])
        out.append(_characters(pending))
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; bytes that form no character become U+FFFD."""
        first = next((k for k, i in enumerate(ids) if i not in self._silent), len(ids))
        text = self.text_of(ids[first:])
        opens_with_space = first < len(ids) and self.pieces[ids[first]].startswith(SPACE)
        return text[1:] if opens_with_space else text

    def round_trip(self, text: str) -> tuple[str, str]:
        """The ids in decimal joined by commas, and the text they decode to."""
        segments = self._segments(text)
        listed = ",".join(map(self._words.__getitem__, segments))
        changed = self._words.changed
        if changed and not changed.keys().isdisjoint(segments):
            return listed, "".join([changed.get(s, s) for s in segments]).replace(SPACE, " ")[1:]
        return listed, text.replace(SPACE, " ")


class _Words(dict):
    """Segment -> its ids in decimal, worked out when first asked for.

    ``changed`` holds the decoded text of segments that decoding does not give
    back as they were.
    """

    def __init__(self, pieces: PieceCodec):
        super().__init__()
        self._pieces = pieces
        self._older: dict[str, str] = {}
        self.changed: dict[str, str] = {}

    def __missing__(self, segment: str) -> str:
        listed = self._older.get(segment)
        if listed is None:
            ids = self._pieces.encode_segment(segment)
            listed = ",".join(map(str, ids))
            back = self._pieces.text_of(ids)
            if back != segment.replace(SPACE, " "):
                self.changed[segment] = back
        if len(segment) <= _LONGEST_KEPT:
            if len(self) >= _WORDS_KEPT:  # segments not met since the last change go
                self._older = dict(self)
                self.clear()
            self[segment] = listed
        return listed


def _characters(raw: bytearray) -> str:
    """Decode bytes; each byte that is not part of a character gives one U+FFFD."""
    out, at = [], 0
    while at < len(raw):
        try:
            out.append(raw[at:].decode())
            break
        except UnicodeDecodeError as e:
            out.append(raw[at : at + e.start].decode() + "�")
            at += e.start + 1
    return "".join(out)


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, made once in each Python process."""
    return PieceCodec(model_file)


def encode_column(text, model_file: str | None = None):
    """Column of the token ids (``array<int>``) of a text column; null counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = codec(model_file or default_model_file())
        for batch in batches:
            yield pa.array([pieces.encode(t or "") for t in batch.to_pylist()], pa.list_(pa.int32()))

    return ids(text)


def decode_column(ids, model_file: str | None = None):
    """Column of the texts that arrays of token ids stand for; null counts as empty."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = codec(model_file or default_model_file())
        for batch in batches:
            yield pa.array([pieces.decode(i or []) for i in batch.to_pylist()], pa.string())

    return texts(ids)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


_DIGEST = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


def encoding_digest(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text per document.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``. A null text counts as empty: no ids, and the
    checksums of the empty string. Repeated rows each give a row; other columns
    are ignored; an empty table gives no rows.
    """

    @F.arrow_udf(_DIGEST)
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = codec(model_file or default_model_file())
        for batch in batches:
            counts, ids, back = [], [], []
            for part in chunks(batch):
                for text in part.to_pylist():
                    listed, decoded = pieces.round_trip(text)
                    counts.append(listed.count(",") + 1 if listed else 0)
                    ids.append(hashlib.sha256(listed.encode()).hexdigest())
                    back.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(back, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return in_small_batches(docs).select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; see ``encoding_digest``."""
    return encoding_digest(read_table(spark, root, "documents"))
