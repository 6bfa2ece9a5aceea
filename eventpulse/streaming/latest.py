"""The ten newest raw events per first-actor country, kept current as rows stream in.

Batch N ranks the previous batch's published top lists together with its own rows
and publishes ``latest/batch_id=N``. The carried state is at most k rows per
country, so a batch costs its own rows plus a small table, and replaying a batch
reads the same committed predecessor and writes the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventpulse.operators.latest import latest_events
from eventpulse.streaming.common import FIFTEEN_MINUTES, batch_path, last_batch, run, with_trigger

LATEST_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("eventid", T.LongType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("actor_name", T.StringType()),
    T.StructField("sourceurl", T.StringType()),
])


def _as_raw(top: DataFrame) -> DataFrame:
    """Published rows back in the raw columns that the ranking reads."""
    return top.select(
        F.col("country").alias("Actor1Geo_CountryCode"),
        F.col("eventid").cast("string").alias("GLOBALEVENTID"),
        F.col("date").cast("string").alias("SQLDATE"),
        F.col("actor_name").alias("Actor1Name"),
        F.col("sourceurl").alias("SOURCEURL"),
    )


def start_latest_events(updates: DataFrame, state_dir: str, k: int = 10,
                        trigger: str = FIFTEEN_MINUTES, wait: bool = False) -> StreamingQuery:
    root = f"{state_dir}/latest"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = last_batch(spark, root, batch_id)
        rows = batch.select("Actor1Geo_CountryCode", "GLOBALEVENTID", "SQLDATE",
                            "Actor1Name", "SOURCEURL")
        if earlier:
            rows = rows.unionByName(_as_raw(spark.read.schema(LATEST_SCHEMA).parquet(earlier)))
        latest_events(rows, k).write.parquet(batch_path(root, batch_id))

    writer = updates.writeStream.foreachBatch(apply).option(
        "checkpointLocation", f"{state_dir}/checkpoint/latest")
    return run(with_trigger(writer, trigger), wait)


def published_latest(spark: SparkSession, state_dir: str) -> DataFrame:
    """The most recently published top lists."""
    path = last_batch(spark, f"{state_dir}/latest")
    return spark.read.schema(LATEST_SCHEMA).parquet(path) if path else spark.createDataFrame([], LATEST_SCHEMA)
