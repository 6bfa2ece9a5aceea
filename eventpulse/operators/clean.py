"""Projection and cleaning of raw event rows.

A raw row passes through five ordered tests (six for the update rule): the country,
the first actor, its role, the score and the state, then the period. The same ordered
list drives both the cleaning filter and the per-rule drop report, so the two never
disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.parse import (
    normalised_score,
    parse_decimal,
    parse_int,
    state_of_region,
)
from eventpulse.rules import SCORE_GUARD, Preset

ARCHIVE_WORKING_COLUMNS = [
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "Actor1Code", "Actor1Type1Code",
    "ActionGeo_FullName", "ActionGeo_CountryCode", "ActionGeo_ADM1Code",
    "Actor1Geo_CountryCode", "GoldsteinScale",
]


def project_archive(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The eleven working columns of archive rows; date, month and score typed.

    ``carry`` names further input columns to keep, last.
    """
    return df.select(
        "GLOBALEVENTID",
        parse_int("SQLDATE").alias("SQLDATE"),
        parse_int("MonthYear").alias("MonthYear"),
        "Year",
        "Actor1Code",
        "Actor1Type1Code",
        "ActionGeo_FullName",
        "ActionGeo_CountryCode",
        "ActionGeo_ADM1Code",
        "Actor1Geo_CountryCode",
        parse_decimal("GoldsteinScale").alias("GoldsteinScale"),
        *carry,
    )


def project_update(df: DataFrame) -> DataFrame:
    """The ten working columns of update rows; date and score typed and renamed."""
    return df.select(
        "GLOBALEVENTID",
        parse_int("SQLDATE").alias("sqldate"),
        "MonthYear",
        "Year",
        "Actor1Code",
        "Actor1Type1Code",
        "ActionGeo_FullName",
        "ActionGeo_ADM1Code",
        "Actor1Geo_CountryCode",
        parse_decimal("GoldsteinScale").alias("goldsteinscale"),
    )


def label_eras(df: DataFrame, monthly_suffix: str = ".csv",
               daily_suffix: str = ".export.CSV") -> DataFrame:
    """Tag archive rows with their era from the file they came from, in one scan.

    Monthly files end in ``.csv`` and daily files in ``.export.CSV`` (case-sensitive,
    so the two never overlap). Rows of other files are dropped.
    """
    f = F.col("source_file")
    era = (
        F.when(f.endswith(monthly_suffix), F.lit("monthly"))
        .when(f.endswith(daily_suffix), F.lit("daily"))
    )
    return df.withColumn("era", era).where(F.col("era").isNotNull())


def rule_steps(preset: Preset) -> list[tuple[int, str, Column]]:
    """The ordered tests of a cleaning rule as ``(step, name, predicate)``.

    A row is removed by a step whose predicate is false or NULL.
    """
    score = parse_decimal("GoldsteinScale")
    state = state_of_region("ActionGeo_ADM1Code")
    actor = F.col("Actor1Code")
    if preset.letters_only_state:
        state_ok = state.rlike(r"^[a-zA-Z]+\z")
    else:
        state_ok = state.isNotNull() & (state != F.lit(""))
    steps = [
        (1, "country", F.col(preset.country_column) == F.lit(preset.country)),
        (2, "actor", actor.isNotNull() & (actor != F.lit("null"))),
        (3, "role", F.col("Actor1Type1Code").isin(list(preset.roles))),
        (4, "score", score.isNotNull() & (score > F.lit(SCORE_GUARD))),
        (5, "state", state_ok),
    ]
    if preset.require_period:
        steps.append(
            (6, "period",
             parse_int("Year").isNotNull() & parse_int("MonthYear").isNotNull())
        )
    return steps


def keep_predicate(preset: Preset) -> Column:
    """All of a rule's tests at once, for ``where``: a NULL result drops the row.

    The tests are combined as they are (not wrapped in ``coalesce``) so that the
    country, actor and role comparisons reach the Parquet scan as pushed filters.
    """
    pred = None
    for _, _, p in rule_steps(preset):
        pred = p if pred is None else pred & p
    return pred


def clean_events(df: DataFrame, preset: Preset, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows kept by a rule, typed: id, date, period, role, state and normalised score.

    ``norm`` is an exact decimal rounded half-up to 12 places. Repeats are kept.
    ``carry`` names input columns to pass through unchanged, first.
    """
    score = parse_decimal("GoldsteinScale")
    return df.where(keep_predicate(preset)).select(
        *carry,
        "GLOBALEVENTID",
        parse_int("SQLDATE").alias("sqldate"),
        parse_int("Year").alias("year"),
        parse_int("MonthYear").alias("month_year"),
        F.col("Actor1Type1Code").alias("actor_type"),
        state_of_region("ActionGeo_ADM1Code").alias("action_state"),
        normalised_score(score, preset).alias("norm"),
    )


def drop_counts(df: DataFrame, preset: Preset) -> DataFrame:
    """How many rows reach and are removed by each step of a rule, in one pass.

    Returns ``preset, step, rule, rows_in, rows_dropped``. All steps are counted by
    one aggregation over the input (partial counts per task, one tiny shuffle), then
    unpivoted with ``stack``.
    """
    steps = rule_steps(preset)
    passed = F.lit(True)
    aggs = []
    for step, _, pred in steps:
        ok = F.coalesce(pred, F.lit(False))
        aggs.append(F.count_if(passed).alias(f"in_{step}"))
        aggs.append(F.count_if(passed & ~ok).alias(f"drop_{step}"))
        passed = passed & ok
    counts = df.agg(*aggs)
    stack_args = ", ".join(
        f"{step}, '{name}', in_{step}, drop_{step}" for step, name, _ in steps
    )
    return counts.select(
        F.lit(preset.name).alias("preset"),
        F.expr(f"stack({len(steps)}, {stack_args}) as (step, rule, rows_in, rows_dropped)"),
    ).select(
        "preset",
        F.col("step").cast("int"),
        "rule",
        F.col("rows_in").cast("long"),
        F.col("rows_dropped").cast("long"),
    )
