"""The corpus pipeline on a small made-up corpus, with input columns named like its own."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import ODD_ROWS, documents

WORDS = {"en": "the of and house water stone with river cloud lamp".split(),
         "de": "der und das haus wasser stein mit fluss wolke lampe".split()}


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    rng = random.Random(8)

    def text(lang, n=40):
        return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(30)) * (i % 3 == 0) for i in range(n))

    clean = [(i, text(lang), lang, "web") for i in range(100, 160) for lang in [rng.choice(["en", "de"])]]
    item = text("en", 20)
    copies = [(i, clean[0][1], clean[0][2], "web") for i in range(200, 230)]
    leaked = [(300, f"{text('en')} {item} {text('en')}", "en", "web")]
    docs = documents(spark, ODD_ROWS + clean + copies + leaked).withColumns(
        {c: F.col("doc_id") * 2 for c in ("copies", "_key", "_times", "virtual", "root", "found")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    rows = out.collect()
    assert {r["doc_id"] for r in rows} >= {r[0] for r in clean}
    assert not {r["doc_id"] for r in rows} & {300, *range(200, 230), 1, 2, 3}
    assert set(docs.columns) < set(out.columns)
    assert all(r[c] == r["doc_id"] * 2 for r in rows if r["doc_id"] for c in ("copies", "_key", "_times", "root"))
