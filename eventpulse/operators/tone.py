"""Tone and raw-score statistics per state, year and actor role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.functions.parse import parse_decimal, parse_int, state_of_region


def yearly_tone(raw: DataFrame, country: str = "US") -> DataFrame:
    """Per state, year and any actor role: distinct events, mean raw score, mean tone.

    Keeps rows that happened in ``country`` with a first actor and a role (neither NULL
    nor the text ``null``) and a region code; the country-level empty state is a
    group of its own. No score test; means skip values that do not parse.
    """
    actor, role = F.col("Actor1Code"), F.col("Actor1Type1Code")
    kept = raw.where(
        (F.col("ActionGeo_CountryCode") == F.lit(country))
        & actor.isNotNull() & (actor != F.lit("null"))
        & role.isNotNull() & (role != F.lit("null"))
        & F.col("ActionGeo_ADM1Code").isNotNull()
    ).select(
        state_of_region("ActionGeo_ADM1Code").alias("action_state"),
        parse_int("Year").alias("year"),
        role.alias("actor_type"),
        "GLOBALEVENTID",
        parse_decimal("GoldsteinScale").alias("score"),
        parse_decimal("AvgTone").alias("tone"),
    )
    return kept.groupBy("action_state", "year", "actor_type").agg(
        F.count_distinct("GLOBALEVENTID").cast(T.LongType()).alias("events_count"),
        F.avg("score").alias("goldstein_scale"),
        F.avg("tone").alias("avg_tone"),
    )
