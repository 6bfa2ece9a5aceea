"""Graph, regression and learning jobs against brute-force single-process versions."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import functions as F

from eventpulse.functions.parse import ratio_at_least
from eventpulse.operators.graph import connected
from eventpulse.plans import jobs


def test_ratios_compare_exactly_at_any_count(spark):
    rows = [("5000000.000000000001", 10**7, "5000000", 10**7), ("1", 2 * 10**10, "1", 2 * 10**10 - 1),
            ("-1", 3, "-1", 4), ("2", 6, "1", 3)]
    df = spark.createDataFrame(rows, "a string, m long, b string, n long").select(
        *[F.col(c).cast("decimal(28,12)") for c in "ab"], "m", "n")
    got = df.select(ratio_at_least(F.col("a"), F.col("m"), F.col("b"), F.col("n")),
                    ratio_at_least(F.col("b"), F.col("n"), F.col("a"), F.col("m"))).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, True), (False, True), (True, True)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["node"], r["root"]) for r in connected(chain).collect()} == {(i, 0) for i in range(1, 301)}
