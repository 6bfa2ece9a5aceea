"""Hand-written rows that pin every cleaning test, both rules, the merge and verdicts."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from eventpulse.functions import parse as P
from eventpulse.operators.aggregate import merge_additive, monthly_summary
from eventpulse.operators.report import trend_verdicts
from eventpulse.rules import BACKFILL, UPDATE
from eventpulse.schemas import ARCHIVE_FIELDS, ARCHIVE_SCHEMA

# id, month, Actor1Code, role, actor country, action country, region, score
EDGE_ROWS = [
    ("1", "201902", "USA", "GOV", "US", "US", "USCA", "10.0"),      # upper bound
    ("2", "201902", "USA", "GOV", "US", "US", "USCA", "-10.0"),     # lower bound
    ("3", "201902", "USA", "GOV", "US", "US", "USCA", "4.0"),       # ordinary row
    ("3", "201902", "USA", "GOV", "US", "US", "USCA", "4.0"),       # repeated id
    ("4", "201902", "GBR", "BUS", "UK", "US", "USNY", "0.0"),       # backfill only
    ("5", "201902", "USA", "MED", "US", "ZZ", "ZZTX", "2.0"),       # update only
    ("6", "201902", "USA", "GOV", "US", "CA", "CA08", "1.0"),       # foreign numeric region
    ("7", "201902", "USA", "COP", "US", "US", "US00", "-5.0"),      # backfill only (digits)
    ("8", "201902", "USA", "GOV", "US", "US", "US", "1.0"),         # no state
    ("9", "201902", "USA", "GOV", "US", "US", None, "1.0"),         # no region
    ("10", "201902", "null", "GOV", "US", "US", "USCA", "1.0"),     # actor is the text null
    ("11", "201902", None, "GOV", "US", "US", "USCA", "1.0"),       # no actor
    ("12", "201902", "USA", "MIL", "US", "US", "USCA", "1.0"),      # role not tracked
    ("13", "201902", "USA", "GOV", "US", "US", "USCA", None),       # no score
    ("14", "201902", "USA", "GOV", "US", "US", "USCA", "junk"),     # bad score
    ("15", "201902", "USA", "GOV", "US", "US", "USCA", "-20.0"),    # on the guard
    ("16", "201902", "USA", "ENV", "US", "US", "USWA", "-15.0"),    # out of range, kept
    ("17", "201903", "USA", "GOV", "US", "US", "USCA", "1.0"),      # second month
]


@pytest.fixture(scope="module")
def edge(spark):
    cols = ["GLOBALEVENTID", "MonthYear", "Actor1Code", "Actor1Type1Code",
            "Actor1Geo_CountryCode", "ActionGeo_CountryCode", "ActionGeo_ADM1Code", "GoldsteinScale"]
    df = spark.createDataFrame(EDGE_ROWS, ", ".join(f"{c} string" for c in cols))
    df = df.withColumn("Year", F.lit("2019")).withColumn("SQLDATE", F.concat("MonthYear", F.lit("15")))
    for f in ARCHIVE_FIELDS:
        if f not in df.columns:
            df = df.withColumn(f, F.lit(None).cast("string"))
    return df.select(*ARCHIVE_FIELDS)


def _rows(df):
    return sorted(
        (r["action_state"], r["month_year"], r["actor_type"], r["events_count"], r["norm_scale"])
        for r in df.collect()
    )


def test_backfill_rule(edge):
    assert _rows(monthly_summary(edge, BACKFILL)) == [
        ("00", 201902, "COP", 1, Decimal("0.25")),
        ("CA", 201902, "GOV", 3, Decimal("2.4")),
        ("CA", 201903, "GOV", 1, Decimal("0.55")),
        ("NY", 201902, "BUS", 1, Decimal("0.5")),
        ("WA", 201902, "ENV", 1, Decimal("-0.25")),
    ]


def test_update_rule(edge):
    assert _rows(monthly_summary(edge, UPDATE)) == [
        ("CA", 201902, "GOV", 4, Decimal("2.399999800000")),
        ("CA", 201903, "GOV", 1, Decimal("0.549999975000")),
        ("TX", 201902, "MED", 1, Decimal("0.599999950000")),
        ("WA", 201902, "ENV", 1, Decimal("-0.249999625000")),
    ]


def test_merge_modes(edge):
    base, delta = monthly_summary(edge, BACKFILL), monthly_summary(edge, UPDATE)
    only = _rows(merge_additive(base, delta, insert_missing=False))
    assert len(only) == 5
    assert ("CA", 201902, "GOV", 7, Decimal("4.799999800000")) in only
    upsert = _rows(merge_additive(base, delta, insert_missing=True))
    assert len(upsert) == 6
    assert ("TX", 201902, "MED", 1, Decimal("0.599999950000")) in upsert


# (months of 2019, (count, norm sum) per month, expected verdict or None for no row)
VERDICT_CASES = [
    ([1, 2], [(1, "0.4"), (1, "0.6")], None),
    ([1, 2, 3], [(1, "0.9"), (1, "0.4"), (1, "0.6")], 1),
    ([1, 2, 3], [(1, "0.1"), (1, "0.6"), (1, "0.4")], 0),
    ([1, 2, 3], [(1, "0.1"), (1, "0.55"), (6, "3.3")], 1),
    ([1, 2, 11], [(1, "0.1"), (1, "0.6"), (1, "0.4")], 0),
]


@pytest.mark.parametrize("months,points,verdict", VERDICT_CASES)
def test_verdict_cases(spark, months, points, verdict):
    rows = [("CA", 2019, 201900 + m, "GOV", c, Decimal(s)) for m, (c, s) in zip(months, points)]
    summary = spark.createDataFrame(
        rows, "action_state string, year int, month_year int, actor_type string, "
              "events_count bigint, norm_scale decimal(30,12)")
    got = trend_verdicts(summary).collect()
    if verdict is None:
        assert got == []
    else:
        assert [r["verdict"] for r in got] == [verdict]
        assert got[0]["last_month"] == 201900 + months[-1]
        assert got[0]["prev_month"] == 201900 + months[-2]


def test_trailing_line_breaks_are_not_part_of_a_value(spark):
    df = spark.createDataFrame([("2013\n", "1.5\n", "CA\r"), ("2013", " 1.5 ", "CA")], "i string, d string, s string")
    rows = df.select(P.parse_int("i"), P.parse_long("i"), P.parse_decimal("d"), F.col("s").rlike(r"^[a-zA-Z]+\z")).collect()
    assert [tuple(r) for r in rows] == [(None, None, None, False), (2013, 2013, 1.5, True)]


def test_very_large_scores_stay_in_the_sum(spark):
    row = {f: None for f in ARCHIVE_FIELDS} | {
        "Actor1Code": "USAGOV", "Actor1Type1Code": "GOV", "ActionGeo_CountryCode": "US", "ActionGeo_ADM1Code": "USCA",
        "Year": "2013", "MonthYear": "201301"}
    rows = [row | {"GLOBALEVENTID": str(i), "GoldsteinScale": s} for i, s in enumerate(["3000000000", "10", "-10"])]
    df = spark.createDataFrame([tuple(r[f] for f in ARCHIVE_FIELDS) for r in rows], ARCHIVE_SCHEMA)
    got = monthly_summary(df, BACKFILL).first()
    assert (got["events_count"], float(got["norm_scale"])) == (3, 150000001.5)


def test_exact_ratios_sort_as_fractions(spark):
    values = [("150000001.5", 1), ("0.333333333333", 1), ("1", 3), ("-0.25", 2), ("-1", 7), ("2", 6),
              ("99999999999999999999999999.5", 3), ("0", 5), ("0.7", 900000000000000000), ("5000000.000000000001", 10**7), ("5000000", 10**7), ("-5000000.000000000001", 10**7)]
    df = spark.createDataFrame(values, "n string, c long").select("n", "c", P.exact_ratio(F.col("n").cast("decimal(38,12)"), "c").alias("r"))
    got = [(r["n"], r["c"]) for r in df.orderBy("r").collect()]
    ratio = [Fraction(n) / c for n, c in got]
    assert ratio == sorted(ratio) and df.select("r").distinct().count() == len(set(ratio))
