"""Encoding, packing and sharding against the tokenizer libraries and by their invariants."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from conftest import data_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapse.llm import packing, piece_encoding, sharding
from lapse.session import read_table

DOCS = "doc_id bigint, text string, lang string, id_hash string, n_bytes string"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  spaces ", "tab\tand\nline", "Ünïcode 😀 𝄞 İß ½", "▁a ▁", "x" * 30_000,
             "word " * 9_000, "<|endoftext|> <s> <0x41>", "same", "same"]


def odd_documents(spark):
    rows = [(k, t, None, "clash", "clash") for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[4]], DOCS)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_encoding.default_model_file())


def test_codec_matches_library_on_random_texts(library):
    codec = piece_encoding.codec(piece_encoding.default_model_file())
    chance = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "20", "▁", "😀", "𝄞", "\r", "{", ";", ")", "ing", "er", "中", "́", "\0", "==", "."]
    for _ in range(5_000):
        text = "".join(chance.choices(parts, k=chance.randint(0, 14)))
        ids = library.encode(text)
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids), text
        assert codec.round_trip(text) == (",".join(map(str, ids)), library.decode(ids)), text


def test_codec_decodes_any_ids_like_library(library):
    codec = piece_encoding.codec(piece_encoding.default_model_file())
    chance = random.Random(5)
    for _ in range(5_000):
        ids = [chance.choice([0, 1, 2, chance.randint(3, 258), chance.randint(259, 31_999)]) for _ in range(chance.randint(0, 6))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_encoding_digest(spark, library):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for k, text in [*enumerate(ODD_TEXTS), (4, ODD_TEXTS[4])]:
        ids = library.encode(text or "")
        want.append((k, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    got = piece_encoding.encoding_digest(odd_documents(spark)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert piece_encoding.encoding_digest(odd_documents(spark).limit(0)).count() == 0


def test_encode_and_decode_columns(spark):
    docs = odd_documents(spark).where("doc_id in (5, 6, 7)")
    back = docs.select("text", piece_encoding.decode_column(piece_encoding.encode_column("text")).alias("back"))
    assert all(r["text"] == r["back"] for r in back.collect())


def test_best_fit_fills_fullest_sequence_first():
    number, place = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert number.tolist() == [0, 1, 0, 1, 1]
    assert place.tolist() == [0, 0, 6, 5, 8]


def test_words_tokenised_once_give_the_librarys_ids(monkeypatch):
    monkeypatch.setattr(packing, "_WORDS_KEPT", 50)  # so that words are forgotten and met again
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    library, words = Tokenizer.from_file(file), packing.WordTokenizer(file)
    codes = [c for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = [t or "" for t in ODD_TEXTS] + [f"a{chr(c)}b, C{chr(c)} it's|{c}" for c in codes]
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in some]
        assert words.encode(some) == want


def test_any_mix_of_words_and_marks_gives_the_librarys_ids():
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    library, words, chance = Tokenizer.from_file(file), packing.WordTokenizer(file), random.Random(7)
    parts = ["a", "The", "word", "é", "É", "İ", "ß", "×", "Σ", "中", "H", "\u0331", "20", "'s", "'", "|", "|>", "<|endoftext|>", ".", ",", " ", "\n", "\xa0", "😀"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 12))) for _ in range(5_000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert words.encode(pa.array(texts)) == want


def assert_packed(rows, texts, length):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    want = []
    for doc, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        want += [(doc, k, at, len(ids[at : at + length]), ids[at : at + length].tobytes())
                 for k, at in enumerate(range(0, len(ids), length))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= length
    return len(filled), -(-sum(filled.values()) // length)


def test_packing_keeps_every_token(spark):
    rows = packing.pack_documents(odd_documents(spark)).collect()
    used, least = assert_packed(rows, [*enumerate(ODD_TEXTS), (4, ODD_TEXTS[4])], packing.SEQUENCE_LENGTH)
    assert used == least
    assert packing.pack_documents(odd_documents(spark).limit(0)).count() == 0


def test_packing_merges_over_partitions_and_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_A_TASK", 4)
    chance = random.Random(1)
    texts = [(k, "a " * chance.randint(1, 60)) for k in range(300)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(8)
    used, least = assert_packed(packing.pack_documents(docs, length=64).collect(), texts, 64)
    assert used <= 1.1 * least


def test_packed_documents_sum_up_the_ids(spark):
    root = data_dir("sf0.001")
    pieces = packing.pack_documents(read_table(spark, root, "documents")).collect()
    sums = packing.packed_documents(spark, root).select("doc_id", "piece", "ids_crc32").collect()
    assert sorted(map(tuple, sums)) == sorted((r["doc_id"], r["piece"], zlib.crc32(r["ids"])) for r in pieces)


def test_shards_split_only_when_too_large(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('x', cast(id % 90 as int)) as text")
    rows = sharding.assign_shards(docs, 1_000).collect()
    assert len(rows) == 500
    size = {}
    for r in rows:
        size[r["shard"]] = size.get(r["shard"], 0) + r["n_bytes"]
    assert all(r["shard_bytes"] == size[r["shard"]] <= 1_000 for r in rows)
    for shard in size:  # the bucket that a shard was split from was too large
        assert sum(n for s, n in size.items() if s.startswith(shard[:-1])) > 1_000
    for a in size:
        assert not any(b != a and b.startswith(a) for b in size)


def test_shards_of_odd_rows(spark):
    rows = sharding.assign_shards(odd_documents(spark), 10_000).collect()
    alone = [r for r in rows if r["n_bytes"] > 10_000]
    assert len(rows) == len(ODD_TEXTS) + 1 and len(alone) == 2
    assert all(sum(o["shard"] == r["shard"] and o["n_bytes"] > 0 for o in rows) == 1 for r in alone)
    same = spark.range(60).selectExpr("1L as doc_id", "repeat('x', 100) as text")
    assert max(r["shard_bytes"] for r in sharding.assign_shards(same, 1_000).collect()) <= 1_000
    assert sharding.assign_shards(same.limit(0)).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.range(50).selectExpr("id as doc_id", "repeat('x', 100) as text", "'a' as source")
    sharding.write_shards(docs, f"{tmp_path}/shards", 1_000)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, back.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))


@pytest.mark.parametrize("names", [500_000, 0])
def test_written_shards_hold_repeated_rows_once(spark, tmp_path, monkeypatch, names):
    monkeypatch.setattr(sharding, "BROADCAST_SHARDS", names)
    docs = spark.range(60).selectExpr("if(id < 40, 1L, if(id < 50, null, id)) as doc_id", "repeat('x', 100 + cast(id % 2 as int)) as text", "id as row")
    sharding.write_shards(docs, f"{tmp_path}/shards", 1_000)
    back = spark.read.schema(docs.withColumn("shard", F.lit("")).schema).parquet(f"{tmp_path}/shards")
    assert sorted(r["row"] for r in back.collect()) == list(range(60))
    assert max(r["size"] for r in back.groupBy("shard").agg(F.sum(F.length("text")).alias("size")).collect()) <= 1_000


def test_document_shards_are_those_written(spark, monkeypatch):
    root, folders = data_dir("sf0.001"), []
    write = sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda docs, folder: (folders.append(folder), write(docs, folder, 20_000)))
    got = sharding.document_shards(spark, root).collect()
    want = sharding.assign_shards(read_table(spark, root, "documents"), 20_000).collect()
    assert sorted(map(tuple, got)) == sorted(tuple(r[c] for c in ("doc_id", "n_bytes", "shard", "shard_bytes")) for r in want)
    assert spark.read.parquet(*folders).count() == len(got)
