"""Benchmark passages in documents against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from eventpulse.llm import decontamination as D
from eventpulse.llm.rows import content_key
from tests.llm.helpers import ODD_ROWS, documents

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    w, hit, ids = words(text), set(), set()
    for i, item in items:
        v = words(item)
        for k in range(max(1, len(v) - 9) if v else 0):
            part = v[k:k + 10]
            for s in range(len(w) - len(part) + 1):
                if w[s:s + len(part)] == part:
                    hit |= set(range(s, s + len(part)))
                    ids.add(i)
    return hit, ids


@pytest.mark.parametrize("part_windows", [2, 500_000])
def test_matches_a_plain_search(spark, monkeypatch, part_windows):
    monkeypatch.setattr(D, "PART_WINDOWS", part_windows)
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["The", "of", "é", "x1", "lo-ng", "a"]) for _ in range(n))
    items = [(1, some(14)), (2, "Rare"), (3, "two words"), (4, some(10)), (5, ""), (6, None), (4, some(11)), (7, "é é é")]
    rows = ODD_ROWS + [(100, f"{some(5)}, {items[0][1]} {some(30)}"), (101, items[3][1].upper()),
                       (102, "so rare two. words"), (103, f"{items[0][1]} {items[0][1]}"), (104, some(400))]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", "text", content_key("doc_id", "text").alias("_key")).join(
        D.contamination(docs, benchmark), "_key", "left").collect()
    assert len(found) == len(rows)
    for r in found:
        hit, ids = plain(r["text"], items)
        assert {i for a, b in r["spans"] or [] for i in range(a, b)} == hit
        assert sum(b - a for a, b in r["spans"] or []) == len(hit)
        assert set(r["item_ids"] or []) == ids
    kept = D.without_contaminated(docs, benchmark)
    assert kept.count() == sum(not plain(t, items)[0] for _, t in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert D.without_contaminated(documents(spark, ODD_ROWS), none).count() == len(ODD_ROWS)
    assert D.contamination(documents(spark, []), none).count() == 0
