"""Targets of sources and rounding of copies."""

from __future__ import annotations

import re

import numpy as np
import pytest

from eventpulse.llm import mixing as M
from tests.llm.helpers import ODD_ROWS, documents


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, again and again, among the sources that are not full."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_ for s in order}
        over = {s for s in order if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        full |= over


def test_targets_and_taken_words(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(1, 60)), None, s)
            for i, s in enumerate(["a"] * 300 + ["b"] * 20 + ["B"] * 40 + [None] * 60 + ["é"] * 5)]
    docs = documents(spark, rows)
    got = docs.select("source", M.content_key("doc_id", "source", "text").alias("_key")).join(M.mix(docs), "_key").collect()
    sizes = {}
    for _, text, _, s in rows:
        sizes[s] = sizes.get(s, 0) + len(text.split())
    want = plain_targets(sizes)
    for s, target in want.items():
        own = [r for r in got if r["source"] == s]
        assert own[0]["target"] == pytest.approx(target) and own[0]["source_size"] == sizes[s]
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 60
        assert max(r["copies"] for r in own) <= 3
    again = M.mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r)[:1] + tuple(r[c] for c in ("size", "source_size", "target", "copies")) for r in got)


def test_rounding_keeps_the_sum_and_the_chances():
    sizes = np.array([50, 30, 20, 20, 10, 5, 1, 1], float)
    taken = np.zeros(len(sizes))
    runs = 4000
    for seed in range(runs):
        units = np.random.default_rng(seed).integers(-2**62, 2**62, len(sizes))
        p = M.settle(units, sizes, np.full(len(sizes), 0.4), final=True)
        assert set(p) <= {0.0, 1.0}
        assert abs((p * sizes).sum() - 0.4 * sizes.sum()) < 50  # the longest
        taken += p
    assert np.abs(taken / runs - 0.4).max() < 0.04


def test_odd_rows_and_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(M, "BUCKET_ROWS", 2)
    monkeypatch.setattr(M, "FAN_IN", 2)
    docs = documents(spark, ODD_ROWS)
    mixed = M.mixed_documents(docs, weights=(1,))
    assert mixed.columns == docs.columns
    assert all(re.search(r"\S", r["text"]) for r in mixed.collect())
    assert M.mixed_documents(documents(spark, [])).count() == 0
    assert M.mixed_documents(documents(spark, [(1, None)])).count() == 0
