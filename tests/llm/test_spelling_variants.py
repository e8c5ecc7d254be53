"""Spelling variants against comparing every word with every other."""

import random
from collections import Counter

import pytest

from lapse.llm import spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: sorted((x for x in counts if one_apart(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: found[0] if found and counts[found[0]] >= 10 * counts[w] else None for w, found in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words():
    """Words of few letters, so that many are close, at very different frequencies."""
    chance = random.Random(11)
    some = ["".join(chance.choices("aeénr", k=chance.randint(6, 9))) for _ in range(300)]
    close = [w[:k] + chance.choice(["", "a", "z", "nn"]) + w[k + 1 :] for w in some for k in chance.sample(range(len(w)), 2)]
    chain = ["aaaaaaaa"] * 2 + ["aaaaaaab"] * 25 + ["aaaaaabb"] * 260 + ["aaaaabbb"] * 2_700
    words = [w for w in some + close for _ in range(int(chance.paretovariate(0.6)) % 500)]
    return [*words, *chain, None, "", "short", "x" * 5_000, "x" * 5_000, "x" * 5_001, "x" * 5_001, "日本語日本語日", "日本語日本語日"]


@pytest.mark.parametrize("subtree_words", [8_000, 40, 1])
def test_groups_equal_comparing_all_words(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling_variants, "SUBTREE_WORDS", subtree_words)
    words = made_up_words()
    table = spark.createDataFrame([(w, "clash", 1) for w in words], "word string, near string, n int")
    got = spelling_variants.group_spellings(table).collect()
    assert {tuple(r) for r in got} == plain_groups(words) and len(got) == len({r["word"] for r in got})
    assert ("aaaaaaaa", "aaaaaaab", "aaaaabbb") in {tuple(r)[:3] for r in got}


def test_empty_table(spark):
    assert spelling_variants.group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Ab cÉd's 12éÿ_x",), ("",), (None,), ("123",)], "text string")
    got = [r[0] for r in texts.select(spelling_variants.letter_runs("text")).collect()]
    assert got == [["ab", "cÉd", "s", "éÿ", "x"], [], [], []]
