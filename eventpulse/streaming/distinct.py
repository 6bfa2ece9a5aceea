"""Monthly totals from the update stream counting each event id once per key.

Files repeat and events are re-released, so a key's total must count an id once
and take its score from the row that landed last (ties: the smaller score). The latest version
of every (id, key) is kept in the stream's state, without a time limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventpulse.operators.clean import clean_events
from eventpulse.rules import UPDATE, Preset
from eventpulse.schemas import SUM_TYPE, SUMMARY_KEYS
from eventpulse.streaming.common import FIFTEEN_MINUTES
from eventpulse.streaming.state import keep_state, read_state

ID_KEYS = ["GLOBALEVENTID", *SUMMARY_KEYS]
VERSION_SCHEMA = T.StructType([
    T.StructField("GLOBALEVENTID", T.StringType()),
    T.StructField("action_state", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month_year", T.IntegerType()),
    T.StructField("actor_type", T.StringType()),
    T.StructField("norm", SUM_TYPE),
])


def start_distinct_counts(updates: DataFrame, state_dir: str, trigger: str = FIFTEEN_MINUTES,
                          preset: Preset = UPDATE, wait: bool = False) -> StreamingQuery:
    """Keep, per (id, key), the score that landed last."""
    newest = F.max(F.struct("landed_at", (-F.col("norm")).alias("minus")))
    versions = clean_events(updates, preset, carry=("landed_at",)).groupBy(*ID_KEYS).agg(newest)
    return keep_state(versions, f"{state_dir}/checkpoint/distinct", trigger, wait)


def distinct_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current totals: distinct ids and the exact norm sum of their latest versions."""
    versions = read_state(spark, f"{state_dir}/checkpoint/distinct", {"norm": "-value.max.minus"}, VERSION_SCHEMA)
    return versions.groupBy(*SUMMARY_KEYS).agg(
        F.count("*").alias("events_count"), F.try_sum("norm").cast(SUM_TYPE).alias("norm_scale"))
