"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from eventpulse.llm import ngram_join as J
from tests.llm.helpers import ODD_ROWS, documents


def plain_groups(rows, n, percent):
    sets, group = {}, {i: i for i, _ in rows}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a] and sets[b]
                if same and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("block", [4096, 5])
def test_matches_all_pairs(spark, block):
    rng = random.Random(2)
    rows = [(i, t) for i, t in dict(ODD_ROWS).items() if i is not None and i != 7]
    passage = " ".join(f"p{k}" for k in range(40))
    for family in range(6):
        words = [f"w{rng.randrange(200)}" for _ in range(60)]
        for _ in range(8):
            words[rng.randrange(60)] = f"x{rng.randrange(1000)}"  # a chain: each differs from the last
            rows.append((100 + len(rows), " ".join(words) + (" " + passage if family > 3 else "")))
    got = {r["doc_id"]: r["component_id"] for r in J.similar_groups(documents(spark, rows), 3, 90, block).collect()}
    assert got == plain_groups(rows, 3, 90)


def test_short_texts_that_differ_by_one_ngram_are_linked(spark):
    rows = []
    for k in range(0, 300, 2):  # four and five n-grams, at 80% exactly
        words = [f"w{k}_{i}" for i in range(9)]
        rows += [(k, " ".join(words[:8])), (k + 1, " ".join(words))]
    got = {r["doc_id"]: r["component_id"] for r in J.similar_groups(documents(spark, rows), 5, 80).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_pages_with_the_same_menu_never_meet(spark, monkeypatch):
    rng = random.Random(5)
    menu = " ".join(f"m{k}" for k in range(60))
    page = lambda: menu + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    rows = [(i, page()) for i in range(300)]
    rows += [(1000 + i, rows[i][1] + " more") for i in range(5)]
    placed, deal = [], J._in_blocks
    monkeypatch.setattr(J, "_in_blocks", lambda *a: placed.append(deal(*a)) or placed[-1])
    got = {r["doc_id"]: r["component_id"] for r in J.similar_groups(documents(spark, rows), 3, 80, 16).collect()}
    assert got == {i: i % 1000 for i, _ in rows}
    families, met = placed
    assert families.where("blocks > 1").count() > 100 and met.count() == 10


def test_small_families_are_compared_without_joining_texts_again(spark, monkeypatch):
    plans, store = {}, J.stored
    monkeypatch.setattr(J, "stored", lambda df, name: plans.update(
        {name: df._jdf.queryExecution().optimizedPlan().toString()}) or store(df, name))
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abc"]
    rows = [(i, t + " more" * (i > 2)) for i, t in enumerate(texts * 2)]
    got = {r["doc_id"]: r["component_id"] for r in J.similar_groups(documents(spark, rows)).collect()}
    assert got == {i: i % 3 for i, _ in rows}
    assert "Join" in plans["ngram_join/texts"] and "Join" not in plans["ngram_join/links"]


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, ODD_ROWS)
    kept = J.one_of_each_group(docs).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"]) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert sum(r["doc_id"] is None for r in kept) == 1
    assert J.one_of_each_group(documents(spark, [])).count() == 0


def test_groups_without_ids_of_their_own_stay_apart(spark):
    texts = [" ".join(f"{name}{k}" for k in range(20)) for name in "abcdef"]
    rows = [(None, t) for t in texts[:3]] + [(7, t) for t in texts[3:]] + [(None, texts[0]), (8, texts[5])]
    kept = J.one_of_each_group(documents(spark, rows)).collect()
    assert sorted(r["text"] for r in kept) == texts
