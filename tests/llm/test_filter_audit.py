"""The filter audit against filtering in every order."""

import random
import re
from itertools import permutations

from conftest import data_dir

from lapse.llm import filter_audit
from lapse.session import read_table


def plain_audit(docs, labels):
    """Apply the filters one after the other, in every order."""
    first, fails, parts = {}, {}, {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc] = {name for name, failed in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), first[text] < doc]) if failed}
        parts.setdefault(lang or "", set()).add(doc)
    good, toxic = ({doc for doc, *marks in labels if marks[k] == 1} for k in (0, 1))
    rows = set()
    for part, members in parts.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            kept = members
            for step, name in enumerate(order, 1):
                failing = {d for d in members if name in fails[d]}
                removed, kept = kept & failing, kept - failing
                shapley[name] += len(removed)
                steps.append((order, step, name, len(kept), len(removed), len(failing - removed),
                              sum(fails[d] == {name} for d in members), len(removed & good), len(removed & toxic)))
        rows |= {(part, "".join(order), step, *counts, shapley[name]) for order, step, name, *counts in steps}
    return rows


def test_audit_equals_filtering_in_every_order(spark):
    for name in ("sf0.001", "odd"):
        docs, labels = (read_table(spark, data_dir(name), t) for t in ("documents", "labels"))
        docs = docs.dropDuplicates(["doc_id"])
        want = plain_audit(docs.select("doc_id", "text", "lang").collect(), labels.select("doc_id", "quality", "toxic").collect())
        assert {tuple(r) for r in filter_audit.audit_filters(docs, labels).collect()} == want


def test_ranges_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "IDS_A_RANGE", 7)
    chance = random.Random(5)
    texts = [None, "", " ", "A", "a # b", "WORD " * 120, "w " * 5_000, " ".join(map(str, range(150)))]
    docs = [(k * k - 50, chance.choice(texts), chance.choice([None, "", "en", "zz"])) for k in range(80)]
    labels = [(chance.choice(docs)[0], chance.choice([None, 0, 1]), chance.choice([None, 0, 1])) for _ in range(60)]
    docs_table = spark.createDataFrame([(*d, "clash", 1, "x") for d in docs],
                                       "doc_id bigint, text string, lang string, part string, ids int, name string")
    labels_table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(docs_table, labels_table).collect()
    assert {tuple(r) for r in got} == plain_audit(docs, labels) and len(got) == 3 * 600
    repeated = filter_audit.audit_filters(docs_table.union(docs_table), labels_table)
    assert {tuple(r) for r in repeated.collect()} == {tuple(r) for r in got}
    assert filter_audit.audit_filters(docs_table.limit(0), labels_table).count() == 0


def test_merge_counts_every_combination():
    chance = random.Random(7)
    for _ in range(200):
        lists = {name: sorted(chance.sample(range(60), chance.randint(0, 40))) for name in "abcd"}
        lists["e"] = list(range(chance.randint(0, 60)))
        want = {}
        for value in range(60):
            names = frozenset(name for name, ids in lists.items() if value in ids)
            if names:
                want[names] = want.get(names, 0) + 1
        assert filter_audit.count_combinations(lists) == want
