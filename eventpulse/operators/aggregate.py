"""Monthly and yearly totals per state and actor role, and additive merges of them.

Totals are stored as ``events_count`` and an exact decimal ``norm_scale`` so that they
can be added across batches and divided only when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.operators.clean import clean_events
from eventpulse.rules import Preset
from eventpulse.schemas import SUM_TYPE, SUMMARY_KEYS

# Size of the sketches that estimate distinct counts, as a power of two: a relative standard
# deviation of 1.6%. A small group's sketch lists its ids' hashes, so it takes few bytes and
# its estimate is all but exact.
SKETCH_BITS = 12


def event_count(mode: str):
    """The count aggregate of a rule: distinct ids, estimated distinct ids, or rows."""
    if mode == "distinct":
        return F.count_distinct("GLOBALEVENTID")
    if mode == "approx":
        return F.hll_sketch_estimate(F.hll_sketch_agg("GLOBALEVENTID", SKETCH_BITS))
    if mode == "rows":
        return F.count("GLOBALEVENTID")
    raise ValueError(f"unknown count mode {mode!r}")


def summarize(clean: DataFrame, keys: list[str], count_mode: str) -> DataFrame:
    """Per key: ``events_count`` (by ``count_mode``) and exact ``norm_scale``.

    An exact distinct count with a sum is planned by Spark as two aggregations, first
    on (keys, id) and then on keys, so a hot key is spread over many tasks by its ids
    before the second, already reduced, shuffle.
    """
    return clean.groupBy(*keys).agg(
        event_count(count_mode).cast(T.LongType()).alias("events_count"),
        F.try_sum("norm").cast(SUM_TYPE).alias("norm_scale"),
    )


def monthly_summary(raw: DataFrame, preset: Preset, count_mode: str | None = None) -> DataFrame:
    """Raw event rows -> monthly summary under a rule (keys of ``SUMMARY_KEYS``)."""
    return summarize(clean_events(raw, preset), SUMMARY_KEYS,
                     count_mode or preset.count_mode)


def yearly_summary(raw: DataFrame, preset: Preset, count_mode: str | None = None) -> DataFrame:
    """Raw event rows -> per state, year and role totals (no month)."""
    return summarize(clean_events(raw, preset), ["action_state", "year", "actor_type"],
                     count_mode or preset.count_mode)


def file_deltas(updates: DataFrame, preset: Preset) -> DataFrame:
    """Per update file, the additive delta it contributes: rows and norm sum per key."""
    kept = clean_events(updates, preset, carry=("source_file",))
    return summarize(kept, ["source_file", *SUMMARY_KEYS], "rows")


def merge_additive(base: DataFrame, delta: DataFrame, insert_missing: bool = True,
                   keys: list[str] = SUMMARY_KEYS) -> DataFrame:
    """Add a delta's counts and sums to a base summary.

    With ``insert_missing`` every key of either side appears; without it only base keys
    do and unmatched delta keys are dropped, as the original update-only merge did.
    Implemented as one union and one aggregation rather than a join: both sides are
    already aggregated, the shuffle is on the summary keys, and NULL key parts group
    together (a join would never match them).
    """
    b = base.select(*keys, "events_count", "norm_scale", F.lit(True).alias("_in_base"))
    d = delta.select(*keys, "events_count", "norm_scale", F.lit(False).alias("_in_base"))
    merged = b.unionByName(d).groupBy(*keys).agg(
        F.sum("events_count").cast(T.LongType()).alias("events_count"),
        F.try_sum("norm_scale").cast(SUM_TYPE).alias("norm_scale"),
        F.max("_in_base").alias("_in_base"),
    )
    if not insert_missing:
        merged = merged.where("_in_base")
    return merged.drop("_in_base")


def to_double_sums(summary: DataFrame, column: str = "norm_scale") -> DataFrame:
    """Cast an exact sum column to double for reporting."""
    return summary.withColumn(column, F.col(column).cast(T.DoubleType()))
