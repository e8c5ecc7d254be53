"""Near duplicates and fingerprints against brute force on small texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapse.llm import bloom, fingerprints, near_duplicates
from lapse.llm.components import connected_components
from lapse.llm.near_duplicates import Similarity


def plain_groups(texts, rule):
    sets = {}
    for doc, text in texts:
        words = (text or "").lower().split()
        n = min(rule.words, len(words))
        sets[doc] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= rule.percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return sorted((doc, len(sets[doc]), group[doc]) for doc in sets)


def edited_texts(seed, copies, edits):
    chance = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    shared = chance.choices(words, k=30)
    texts = []
    for _ in range(12):
        base = chance.choices(words, k=chance.randint(3, 90)) + shared * chance.randint(0, 1)
        for _ in range(chance.randint(1, copies)):
            copy = list(base)
            for _ in range(chance.randint(0, edits)):
                copy[chance.randrange(len(copy))] = chance.choice(words)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.mark.parametrize("rule", [Similarity(4, 85), Similarity(5, 80)])
def test_groups_match_brute_force(spark, rule, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)  # so that groups spread over several blocks
    texts = edited_texts(rule.words, copies=14, edits=4)
    texts += [(1_000 + k, t) for k, t in enumerate([None, "", " ", "one", "One", "two words", "two  WORDS", "É É É É É", "é é é é é"])]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("shingles", F.lit("clash"))
    got = near_duplicates.near_duplicate_groups(docs, rule).collect()
    want = plain_groups([(d, t.replace("É", "\N{GREEK CAPITAL LETTER XI}") if t else t) for d, t in texts], rule)
    assert sorted(map(tuple, got)) == want
    kept = near_duplicates.keep_one_of_each_group(docs, rule)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [d for d, _, g in want if d == g]


def test_groups_of_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, None)], "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 0, 2)]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_paths_and_rings(spark):
    chance = random.Random(4)
    ids = chance.sample(range(1_000), 200)
    links = list(zip(ids[:60], ids[1:60])) + list(zip(ids[60:100], ids[61:101])) + [(ids[100], ids[60]), (ids[150], ids[150])]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: min(part) for part in (ids[:60], ids[60:101]) for i in part}


def test_bloom_filter_holds_its_keys(spark):
    keys = spark.range(2_000).select(F.xxhash64("id").alias("h"))
    words = bloom.build(keys, "h")
    others = np.array([r[0] for r in spark.range(10_000, 20_000).select(F.xxhash64("id")).collect()])
    assert bloom.may_hold(words, np.array([r[0] for r in keys.collect()])).all()
    assert bloom.may_hold(words, others).mean() < 0.05


def test_fingerprints_tell_edits_from_other_texts(spark):
    chance = random.Random(6)
    texts = ["".join(chance.choices("abcdefgh ", k=1_500)) for _ in range(40)]
    edited = [a[:1_000] + b[:500] for a, b in zip(texts, texts[1:] + texts[:1])]
    prints, edited_prints = (fingerprints.text_fingerprints(pa.array(t)) for t in (texts, edited))
    near = fingerprints.fingerprint_likeness(pa.array(prints), pa.array(edited_prints))
    far = fingerprints.fingerprint_likeness(pa.array(prints), pa.array(prints[1:] + prints[:1]))
    assert near.min() > far.max()
    odd = ["", None, "a", "a", "é" * 30, "x" * 50_000]
    frame = spark.createDataFrame(list(enumerate(odd)), "doc_id bigint, text string").select(
        "doc_id", fingerprints.fingerprint("text").alias("f")).withColumn("same", fingerprints.likeness("f", "f"))
    rows = sorted(frame.collect())
    assert [r["same"] for r in rows] == [1.0] * 6
    assert rows[0]["f"] == rows[1]["f"] and rows[2]["f"] == rows[3]["f"] and len({r["f"] for r in rows}) == 4


def test_fingerprints_of_short_texts_tell_them_apart():
    chance = random.Random(8)
    for length in (2, 5, 9, 16):
        texts = ["".join(chance.sample("abcdefghijklmnopqrstuvwxyz", length)) for _ in range(60)]
        prints = pa.array(fingerprints.text_fingerprints(pa.array(texts)))
        assert fingerprints.fingerprint_likeness(prints, prints).min() == 1
        other = fingerprints.fingerprint_likeness(prints[:-1], prints[1:])
        assert np.median(other) < 0.2 and other[[a != b for a, b in zip(texts, texts[1:])]].max() < 1
