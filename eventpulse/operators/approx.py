"""Approximate aggregates: distinct-event estimates and score quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.parse import parse_decimal
from eventpulse.operators.aggregate import SKETCH_BITS
from eventpulse.operators.clean import keep_predicate
from eventpulse.rules import BACKFILL, UPDATE
from eventpulse.operators.clean import clean_events


def event_sketches(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per key a sketch of its distinct event ids and the exact sum of its scores.

    Stored sketches can be united later (:func:`united`): months into years, or a new batch
    into an old table, with ids of both counted once. Exact counts can't be added like that.
    """
    return events.groupBy(*keys).agg(
        F.hll_sketch_agg("GLOBALEVENTID", SKETCH_BITS).alias("events"), F.try_sum("norm").alias("norm_scale"))


def united(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Sketches and sums of several rows per key as one."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("events").alias("events"), F.try_sum("norm_scale").alias("norm_scale"))


def estimated(sketches: DataFrame) -> DataFrame:
    """The estimated count in place of each sketch, as ``events_count``."""
    count = F.hll_sketch_estimate("events").alias("events_count")
    return sketches.select(*[c for c in sketches.columns if c not in ("events", "norm_scale")], count, "norm_scale")


def distinct_events_by_state_year(archive: DataFrame) -> DataFrame:
    """Estimated distinct events per state and year under the backfill rule.

    Sketches are united across tasks, so a hot state costs one sketch per task, not its ids.
    """
    counts = estimated(event_sketches(clean_events(archive, BACKFILL), ["action_state", "year"]))
    return counts.select("action_state", "year", F.col("events_count").alias("events_estimate"))


def score_quantiles_by_role(archive: DataFrame, updates: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the raw score per role.

    Cleaned archive rows (backfill rule) and update rows (update rule) are pooled.
    ``percentile_approx`` returns values present in the data, with rank error at most
    n / accuracy.
    """
    def scores(df, preset):
        return df.where(keep_predicate(preset)).select(
            F.col("Actor1Type1Code").alias("actor_type"),
            parse_decimal("GoldsteinScale").alias("score"),
        )

    rows = scores(archive, BACKFILL).unionByName(scores(updates, UPDATE))
    return rows.groupBy("actor_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", 0.5, accuracy).alias("q50"),
        F.percentile_approx("score", 0.9, accuracy).alias("q90"),
    )
