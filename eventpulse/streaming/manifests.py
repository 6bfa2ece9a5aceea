"""Newly announced export files, emitted once each as manifest snapshots stream in.

The stream's state has each file name's earliest announcement. A batch writes the names that
it is the first to bring to its ``to_fetch`` table, for the fetcher. A repeated snapshot
announces nothing new and so emits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventpulse.sources.manifest import manifest_targets
from eventpulse.streaming.common import FIFTEEN_MINUTES, batch_path, run, with_trigger
from eventpulse.streaming.state import read_state

TARGET_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("first_snapshot_id", T.LongType()),
    T.StructField("first_fetched_at", T.TimestampType()),
])


def start_manifest_targets(manifests: DataFrame, state_dir: str,
                           trigger: str = FIFTEEN_MINUTES, wait: bool = False) -> StreamingQuery:
    checkpoint = f"{state_dir}/checkpoint/targets"
    first = F.min(F.struct("fetched_at", "snapshot_id", "url"))
    announced = manifest_targets(manifests).where("file_name IS NOT NULL").groupBy("file_name").agg(first.alias("first"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = _announced(batch.sparkSession, checkpoint).select("file_name")
        new = batch.join(known, "file_name", "left_anti").select("file_name", "first.url")
        new.write.parquet(batch_path(f"{state_dir}/to_fetch", batch_id))

    writer = announced.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger), wait)


def _announced(spark: SparkSession, checkpoint: str) -> DataFrame:
    return read_state(spark, checkpoint, {
        "url": "value.min.url", "first_snapshot_id": "value.min.snapshot_id", "first_fetched_at": "value.min.fetched_at",
    }, TARGET_SCHEMA)


def emitted_targets(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every target announced so far, once per file name."""
    return _announced(spark, f"{state_dir}/checkpoint/targets")
