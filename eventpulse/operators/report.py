"""Reports over a monthly summary: impact scores, series, verdicts and rankings.

All reports work for every state at once; a single state is just a filter. Series
are bounded by the number of months, so per-series windows and arrays stay small
even when the event tables are huge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.functions.parse import exact_ratio, impact_score, ratio_at_least

SERIES_KEYS = ["action_state", "actor_type"]

# First year shown by the report form: one role is shown from 2010, several roles or
# none from 2013.
SINCE_ONE_ROLE = 2010
SINCE_MANY_ROLES = 2013


def with_impact_score(summary: DataFrame) -> DataFrame:
    """Adds ``impact_score = norm_scale / events_count x 100`` (NULL for a zero count)."""
    return summary.withColumn("impact_score", impact_score("norm_scale", "events_count"))


def series_points(summary: DataFrame, since_year: int = SINCE_MANY_ROLES) -> DataFrame:
    """Summary rows of the report window (``year >= since_year``) with their series
    position ``point`` (1-based, by month) and series length ``points``."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("month_year")
    return (
        summary.where(F.col("year") >= F.lit(since_year))
        .withColumn("point", F.row_number().over(w))
        .withColumn("points", F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEYS)))
        .withColumn("_prev_sum", F.lag("norm_scale").over(w))
        .withColumn("_prev_cnt", F.lag("events_count").over(w))
        .withColumn("prev_month", F.lag("month_year").over(w))
    )


def _step_verdict() -> Column:
    """1 when a point's ratio is at least its predecessor's, exactly; else 0."""
    return F.when(
        ratio_at_least(F.col("norm_scale"), F.col("events_count"),
                       F.col("_prev_sum"), F.col("_prev_cnt")),
        F.lit(1),
    ).otherwise(F.lit(0))


def trend_verdicts(summary: DataFrame, since_year: int = SINCE_MANY_ROLES,
                   min_points: int = 3) -> DataFrame:
    """Per series with at least ``min_points`` points: the last two months present and
    whether the last ratio is at least the previous one (gaps between months ignored)."""
    pts = series_points(summary, since_year)
    return pts.where(
        (F.col("point") == F.col("points")) & (F.col("points") >= F.lit(min_points))
    ).select(
        "action_state",
        "actor_type",
        F.col("month_year").alias("last_month"),
        "prev_month",
        _step_verdict().cast(T.IntegerType()).alias("verdict"),
    )


def rolling_verdicts(summary: DataFrame, since_year: int = SINCE_MANY_ROLES,
                     min_points: int = 3) -> DataFrame:
    """The verdict the report would have shown at each month, from the third point on."""
    pts = series_points(summary, since_year)
    return pts.where(F.col("point") >= F.lit(min_points)).select(
        "action_state", "actor_type", "month_year",
        _step_verdict().cast(T.IntegerType()).alias("verdict"),
    )


def state_report(summary: DataFrame, since_year: int = SINCE_MANY_ROLES,
                 min_points: int = 3) -> DataFrame:
    """Every state's and role's impact series since ``since_year`` with the series'
    verdict on each row (NULL for a series shorter than ``min_points``)."""
    pts = series_points(summary, since_year)
    last = Window.partitionBy(*SERIES_KEYS)
    verdict_of_last = F.when(F.col("point") == F.col("points"), _step_verdict())
    return pts.select(
        "action_state",
        "actor_type",
        "month_year",
        impact_score("norm_scale", "events_count").alias("impact_score"),
        F.col("point").cast(T.IntegerType()).alias("point"),
        F.when(F.col("points") >= F.lit(min_points),
               F.max(verdict_of_last).over(last)).cast(T.IntegerType()).alias("verdict"),
    )


def role_series(summary: DataFrame, since_year: int = SINCE_MANY_ROLES) -> DataFrame:
    """Per state and role, month-ordered arrays of months and impact scores.

    Missing months are not filled; a role without rows has no series.
    """
    pts = with_impact_score(summary.where(F.col("year") >= F.lit(since_year)))
    arr = F.sort_array(F.collect_list(F.struct("month_year", "impact_score")))
    return pts.groupBy(*SERIES_KEYS).agg(arr.alias("_pts")).select(
        *SERIES_KEYS,
        F.transform("_pts", lambda p: p["month_year"]).alias("months"),
        F.transform("_pts", lambda p: p["impact_score"]).alias("scores"),
    )


def series_json(series: DataFrame) -> DataFrame:
    """Chart-ready JSON per series: ``{x: months, y: scores, name: role, type: 'line'}``."""
    obj = F.struct(
        F.col("months").alias("x"),
        F.col("scores").alias("y"),
        F.col("actor_type").alias("name"),
        F.lit("line").alias("type"),
    )
    return series.select(*SERIES_KEYS, F.to_json(obj).alias("json"))


def month_over_month(summary: DataFrame) -> DataFrame:
    """Each summary row with the previous present month's score and the change."""
    s = with_impact_score(summary.where(F.col("month_year").isNotNull()))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("month_year")
    return s.select(
        "action_state",
        "actor_type",
        "month_year",
        "impact_score",
        F.lag("month_year").over(w).alias("prev_month"),
        F.lag("impact_score").over(w).alias("prev_score"),
    ).withColumn("change", F.col("impact_score") - F.col("prev_score"))


def top_states(summary: DataFrame, k: int = 10, min_events: int = 1) -> DataFrame:
    """Per month and role, the states with the highest impact scores.

    ``rank`` is 1 + the number of states with a strictly higher ratio, so ties at the
    boundary are all kept. Spark applies the rank limit per task before the shuffle.
    """
    s = summary.where(
        (F.col("events_count") >= F.lit(min_events)) & F.col("month_year").isNotNull()
    ).withColumn("_ratio", exact_ratio("norm_scale", "events_count"))
    w = Window.partitionBy("month_year", "actor_type").orderBy(F.col("_ratio").desc_nulls_last())
    return (
        s.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select(
            "month_year",
            "actor_type",
            "action_state",
            F.col("rank").cast(T.IntegerType()).alias("rank"),
            impact_score("norm_scale", "events_count").alias("impact_score"),
            "events_count",
        )
    )


def national_index(summary: DataFrame) -> DataFrame:
    """A national monthly impact index per role, pooling all states."""
    s = summary.where(F.col("month_year").isNotNull())
    return s.groupBy("month_year", "actor_type").agg(
        F.sum("events_count").cast(T.LongType()).alias("events_count"),
        F.sum("norm_scale").alias("_sum"),
        F.count_distinct("action_state").cast(T.IntegerType()).alias("states"),
    ).select(
        "month_year",
        "actor_type",
        "events_count",
        F.col("_sum").cast(T.DoubleType()).alias("norm_scale"),
        impact_score("_sum", "events_count").alias("impact_score"),
        "states",
    )


def role_mix(summary: DataFrame) -> DataFrame:
    """Each role's share of the events counted for its state and month."""
    s = summary.where(F.col("month_year").isNotNull())
    w = Window.partitionBy("action_state", "month_year")
    return s.select(
        "action_state",
        "month_year",
        "actor_type",
        "events_count",
        (F.col("events_count") / F.sum("events_count").over(w)).alias("share"),
    )


def role_slice(summary: DataFrame, state: str, roles: Sequence[str] | None) -> DataFrame:
    """One state's summary rows for chosen roles, as the report form selects them.

    One role: that role from 2010. Several: those roles from 2013. None: every role
    from 2013. ``ord`` numbers rows by month (descending when no role is given), ties
    broken by role. The state is upper-cased and compared exactly; values enter the
    plan only as literals.
    """
    roles = list(roles or [])
    cond = F.col("action_state") == F.upper(F.lit(state))
    if len(roles) == 1:
        cond = cond & (F.col("actor_type") == F.lit(roles[0])) & (F.col("year") >= SINCE_ONE_ROLE)
    elif roles:
        cond = cond & F.col("actor_type").isin(roles) & (F.col("year") >= SINCE_MANY_ROLES)
    else:
        cond = cond & (F.col("year") >= SINCE_MANY_ROLES)
    month = F.col("month_year").asc() if roles else F.col("month_year").desc()
    # The slice holds one state's rows only, bounded by months x roles.
    w = Window.partitionBy("action_state").orderBy(month, F.col("actor_type").asc())
    return summary.where(cond).withColumn("ord", F.row_number().over(w).cast(T.IntegerType()))


def label_roles(summary: DataFrame, role_codes: DataFrame) -> DataFrame:
    """Attach each role's display name and form visibility; unknown roles keep NULLs.

    The role table has one row per role code, a fixed handful, so it is broadcast.
    """
    roles = role_codes.select(
        F.col("code").alias("actor_type"), "label", "on_form"
    ).dropDuplicates(["actor_type"])
    return summary.join(F.broadcast(roles), "actor_type", "left").select(
        *summary.columns, "label", "on_form"
    )
