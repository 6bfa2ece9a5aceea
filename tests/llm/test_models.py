"""Language, toxicity, quality and likelihood of small made-up texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventpulse.llm import fertility, language_id, language_model, toxicity
from tests.llm.helpers import ODD_ROWS, documents

WORDS = {"en": "the of and house water stone with".split(), "de": "der und das haus wasser stein mit".split()}


def text(rng, words, n=30):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    train = documents(spark, [(i, text(rng, WORDS[lang]), lang) for i in range(40) for lang in WORDS])
    model = language_id.fit(train, min_count=1)
    docs = documents(spark, [*ODD_ROWS, (20, "houses waters"), (21, "Häuser und Wasserstein"), (22, "THE")])
    got = {r["doc_id"]: r["f"] for r in docs.withColumn("f", language_id.identify(docs, model)).collect()}
    assert [got[i]["lang"] for i in (1, 2, 3, 9, 20, 21, 22)] == ["und"] * 4 + ["en", "de", "en"]
    assert all(0 <= f["score"] <= 1 for f in got.values())
    nothing = language_id.fit(documents(spark, ODD_ROWS))
    assert {r["f"]["lang"] for r in docs.select(language_id.identify(docs, nothing).alias("f")).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)  # insults below are made up for the test
    rows = [(text(rng, WORDS["en"], 25) + (f" you {rng.choice(['grobnik', 'zarfhead', 'grobber'])} " if i % 3 == 0 else " ")
             + text(rng, WORDS["en"], 9), int(i % 3 == 0)) for i in range(700)]
    model = toxicity.fit(spark.createDataFrame(rows[:600], "text string, toxic int"))
    scored = toxicity.score(spark.createDataFrame(rows[600:], "text string, toxic int"), model).collect()
    assert sum((r["toxicity"] >= 0.5) == r["toxic"] for r in scored) >= 95
    odd = toxicity.score(documents(spark, ODD_ROWS), model).collect()
    assert len(odd) == len(ODD_ROWS) and all(0 <= r["toxicity"] <= 1 for r in odd)
    unlabelled = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert {r["toxicity"] for r in toxicity.score(documents(spark, ODD_ROWS), unlabelled).collect()} == {0.0}


def test_quality_counts_and_bands(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    rng = random.Random(6)
    junk = "".join(rng.choice("ᚠᚱ☃") for _ in range(90))
    rows = [*ODD_ROWS, (19, "a b c\n\na b c\n# x"), *((i, text(rng, WORDS["en"])) for i in range(100, 160)), (99, junk)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    measured = fertility.fitness(documents(spark, rows).select(
        "doc_id", F.lit("en").alias("writing"), fertility.measure(path).alias("m")).select("doc_id", "writing", "m.*"))
    measured = measured.withColumn("length_class", F.lit(0)).cache()
    got = {r["doc_id"]: r for r in fertility.judge(measured, fertility.bands(measured)).collect()}
    assert not got[99]["fits"] and got[1]["fits"] and all(got[i]["fits"] for i in range(100, 160))
    assert [got[19][c] for c in fertility.COUNTS[:5]] == [8, 8, 1, 1, 6]
    assert got[1]["n_tokens"] == got[2]["n_tokens"] == 0


def test_copies_of_one_text_leave_the_bands_as_they_are(spark):
    rows = [(i, 3.0 + i / 50, i) for i in range(100)]
    measured = spark.createDataFrame(rows + [(1000 + i, 4.0, 50) for i in range(900)], "doc_id long, chars_per_token double, text_key long")
    measured = measured.withColumns({
        "writing": F.lit("en"), "length_class": F.lit(9), "byte_share": F.lit(0.0), "evenness": F.lit(0.8)})
    assert fertility.judge(measured, fertility.bands(measured)).where("not fits").count() == 0


def test_likelihood_matches_the_formula(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    rows = [r for r in ODD_ROWS if r[0] not in (None, 6)] + [(i, f"the cat {i % 3} the dog") for i in range(20, 40)]
    docs = documents(spark, rows).withColumn("learn", F.col("doc_id") % 4 != 0)
    texts = {i: [*(t or "").lower().split(), None] for i, t in rows}
    word, pair, triple, starts = Counter(), Counter(), Counter(), 0
    for i, w in texts.items():
        if i % 4:
            word.update(w)
            pair.update(zip(["<", *w], w))
            triple.update(zip(["<", *w], w, w[1:]))
            starts += 1
    n, once = sum(word.values()), sum(c == 1 for c in word.values())
    chance = lambda w: (word[w] - once / len(word)) / n if word[w] else once / n
    for r in language_model.score_documents(docs, 5.0).collect():
        w = texts[r["doc_id"]]
        after_one = [(pair[h, x] + 5 * chance(x)) / ((starts if h == "<" else word[h]) + 5) for h, x in zip(["<", *w], w)]
        after_two = [(triple[g, h, x] + 5 * p) / (pair[g, h] + 5) for g, h, x, p in zip(["<", *w], w, w[1:], after_one[1:])]
        want = sum(map(math.log10, after_one[:1] + after_two))
        assert r["score"] == pytest.approx(want) and (r["n_tokens"], r["train_tokens"]) == (len(w), n)
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_hashes_travel_in_order():
    keys = np.sort(np.random.default_rng(2).integers(0, 1 << 59, 5000).astype(np.uint64)) + np.uint64(3 << 59)
    kept = language_model._unpacked(language_model._packed(keys, 5), len(keys))
    assert (kept == keys << np.uint64(5) >> np.uint64(17)).all()
    counts = np.array([0, 1, 254, 255, 256, 10**12, 3])
    assert language_model._long(language_model._short(counts), len(counts)).tolist() == counts.tolist()
