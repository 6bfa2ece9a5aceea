"""Hard negatives against a comparison of all rows in one process."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from eventpulse.llm import hard_negatives as H


def plain(rows, every):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}

    def score(a, b):
        return sum(x * y for x, y in zip(whole[a][1], whole[b][1]))

    out = []
    for anchor in (i for i in whole if i % every == 0):
        ranked = sorted((-score(anchor, i), i) for i in whole if i != anchor)
        for p, positive in [x for x in ranked if whole[x[1]][0] == whole[anchor][0]][:5]:
            fits = [(n, i) for n, i in ranked if whole[i][0] != whole[anchor][0] and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(fits[:10], 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)


def test_equals_a_comparison_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 60)
    monkeypatch.setattr(H, "ANCHOR_ROWS", 20)
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0.1, 0.2) * 64) / 64 for _ in range(20)], rng.randrange(3)) for i in range(400)]
    rows += [(i, rows[5][1], i % 3) for i in range(400, 440)]  # copies of one vector: ties
    rows += [(440, [0.0] * 20, 1), (441, [0.5] * 7 + [0.0] * 13, 2)]
    got = sorted(tuple(r) for r in H.mine(table(spark, rows), F.col("vec_id") % 10 == 0).collect())
    assert got == plain(rows, 10) and len(got) > 500


def test_rows_without_a_sound_vector_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.7, 0.1], 2), (2, [0.7, 0.1], 2), (5, [0.6], 2)]
    odd = [(3, None, 2), (4, [0.7, None], 2), (6, [0.7, float("nan")], 2), (7, [float("inf"), 0.1], 2),
           (8, [0.7, 0.1], None), (10, [], 3), (None, [0.7, 0.1], 2)]
    got = H.mine(table(spark, rows + odd), F.col("vec_id") % 10 == 0).collect()
    assert [(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"]) for r in got] == [(0, 1, 1, 2), (0, 1, 2, 5)]
    assert H.mine(table(spark, []), F.col("vec_id") % 10 == 0).count() == 0
