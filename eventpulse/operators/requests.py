"""Answering logged report requests from the current summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.functions.parse import impact_score, ratio_at_least
from eventpulse.operators.report import SERIES_KEYS, SINCE_MANY_ROLES, SINCE_ONE_ROLE


def _series_by_cut(summary: DataFrame, cuts: tuple[int, ...], min_points: int) -> DataFrame:
    """Points of every series for each first-year cut, with that series' verdict.

    Each summary row is tagged with every cut it falls after (``since``) in one pass,
    so all cuts share one scan of the summary and one shuffle by series.
    """
    tags = F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: F.col("year") >= c)
    rows = summary.where(F.col("year") >= F.lit(min(cuts))).withColumn("since", F.explode(tags))
    keys = [*SERIES_KEYS, "since"]
    w = Window.partitionBy(*keys).orderBy("month_year")
    whole = Window.partitionBy(*keys)
    pts = (
        rows.withColumn("_point", F.row_number().over(w))
        .withColumn("_points", F.count(F.lit(1)).over(whole))
        .withColumn("_up", ratio_at_least(
            F.col("norm_scale"), F.col("events_count"),
            F.lag("norm_scale").over(w), F.lag("events_count").over(w)))
    )
    last = F.when(F.col("_point") == F.col("_points"),
                  F.when(F.col("_up"), F.lit(1)).otherwise(F.lit(0)))
    return pts.withColumn(
        "verdict",
        F.when(F.col("_points") >= F.lit(min_points), F.max(last).over(whole)).cast(T.IntegerType()),
    ).select(*SERIES_KEYS, "since", "month_year",
             impact_score("norm_scale", "events_count").alias("impact_score"),
             "verdict")


def serve_results_requests(requests: DataFrame, summary: DataFrame, min_points: int = 3) -> DataFrame:
    """Answer every ``results`` request with its state's series and verdict per role.

    The state is the location upper-cased (not trimmed). One role entry selects that
    role from 2010; two or more entries (repeats count) select those roles from 2013;
    none selects every role from 2013. The verdict is that of the selected series.

    The two candidate series (from 2010 and from 2013) are computed in one pass for
    all states, then joined to the requests on the state; the summary side is bounded
    by states x roles x months, and adaptive execution splits a hot state's requests.
    """
    answers = _series_by_cut(summary, (SINCE_ONE_ROLE, SINCE_MANY_ROLES), min_points).withColumn(
        "_single", F.col("since") == F.lit(SINCE_ONE_ROLE)).drop("since")
    req = requests.where(F.col("route") == F.lit("results")).select(
        "request_id",
        F.upper(F.col("location")).alias("action_state"),
        F.coalesce(F.col("roles"), F.array().cast("array<string>")).alias("_roles"),
    ).withColumn("_single", F.size("_roles") == F.lit(1))
    joined = req.join(answers, ["action_state", "_single"], "inner")
    role_ok = (
        (F.size("_roles") == F.lit(0))
        | F.array_contains(F.col("_roles"), F.col("actor_type"))
    )
    return joined.where(role_ok).select(
        "request_id", "actor_type", "month_year", "impact_score", "verdict"
    )
