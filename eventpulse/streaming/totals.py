"""Running monthly totals from the update stream, and verdicts kept current with them.

Update rows kept by the update rule are summed per summary key in the stream's state. The
current summary is the base summary plus that state, readable at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventpulse.operators.aggregate import merge_additive, monthly_summary
from eventpulse.operators.report import SERIES_KEYS, trend_verdicts
from eventpulse.rules import UPDATE, Preset
from eventpulse.schemas import SUMMARY_KEYS, SUMMARY_SCHEMA
from eventpulse.streaming.common import FIFTEEN_MINUTES, batch_path, last_batch, run, with_trigger
from eventpulse.streaming.state import keep_state, read_state


def streamed_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What all batches so far add to the base summary."""
    return read_state(spark, checkpoint, {"events_count": "value.count", "norm_scale": "value.sum"}, SUMMARY_SCHEMA)


def start_running_totals(updates: DataFrame, state_dir: str, trigger: str = FIFTEEN_MINUTES,
                         preset: Preset = UPDATE, wait: bool = False) -> StreamingQuery:
    """Sum each micro-batch of update rows into the totals under ``state_dir``."""
    totals = monthly_summary(updates, preset, count_mode="rows")
    return keep_state(totals, f"{state_dir}/checkpoint/totals", trigger, wait)


def current_totals(spark: SparkSession, base: DataFrame, state_dir: str) -> DataFrame:
    """Base summary plus everything streamed so far; new keys inserted."""
    return merge_additive(base, streamed_totals(spark, f"{state_dir}/checkpoint/totals"), insert_missing=True)


def start_verdicts(updates: DataFrame, base: DataFrame, state_dir: str,
                   trigger: str = FIFTEEN_MINUTES, preset: Preset = UPDATE,
                   since_year: int = 2013, wait: bool = False) -> StreamingQuery:
    """Keep verdicts current; each batch recomputes only the (state, role) series it touched.

    A batch receives the new totals of its keys. With the base and the totals of the batches
    before, they give the verdicts of the touched series; all others are carried over, and
    the whole table, one row a series, is published as the batch's.
    """
    checkpoint, published = f"{state_dir}/checkpoint/verdicts", f"{state_dir}/verdicts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written first: the batch's rows come out of the state, which one run of it updates.
        changed_path = batch_path(f"{state_dir}/changed_totals", batch_id)
        batch.write.parquet(changed_path)
        changed = spark.read.schema(SUMMARY_SCHEMA).parquet(changed_path)
        touched = F.broadcast(changed.select(*SERIES_KEYS).distinct())  # at most one row a series
        earlier = streamed_totals(spark, checkpoint).join(touched, SERIES_KEYS, "left_semi")
        streamed = earlier.join(changed, SUMMARY_KEYS, "left_anti").unionByName(changed)
        totals = merge_additive(base.join(touched, SERIES_KEYS, "left_semi"), streamed)
        before = spark.read.parquet(last_batch(spark, published, batch_id))
        verdicts = before.join(touched, SERIES_KEYS, "left_anti").unionByName(trend_verdicts(totals, since_year))
        verdicts.write.parquet(batch_path(published, batch_id))

    if last_batch(base.sparkSession, published) is None:
        trend_verdicts(base, since_year).write.parquet(batch_path(published, -1))
    writer = monthly_summary(updates, preset, count_mode="rows").writeStream.outputMode("update").foreachBatch(
        apply).option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger), wait)


def current_verdicts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The verdicts that the last batch published."""
    return spark.read.parquet(last_batch(spark, f"{state_dir}/verdicts"))
