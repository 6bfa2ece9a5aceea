"""Aggregates of a stream, kept in Spark's state store and read from there as tables.

A stream's groups live in its checkpoint. Spark updates those that a batch touches, commits
them with the batch, folds old changes into snapshots and removes what is no longer needed.
So a restarted or replayed batch counts once, and a read costs the same after any number of
batches: it loads the groups, never the batches. Reads see the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventpulse.plans.published import file_system, path_exists
from eventpulse.streaming.common import run, with_trigger


def keep_state(grouped: DataFrame, checkpoint: str, trigger: str, wait: bool) -> StreamingQuery:
    """Run a streaming aggregation for its state alone."""
    writer = grouped.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    return run(with_trigger(writer, trigger), wait)


def has_state(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a batch of the stream was committed."""
    commits = f"{checkpoint}/commits"
    if not path_exists(spark, commits):
        return False
    _, p, fs = file_system(spark, commits)
    return len(fs.listStatus(p)) > 0


def read_state(spark: SparkSession, checkpoint: str, values: dict[str, str], schema: T.StructType) -> DataFrame:
    """The groups after the last committed batch; none before the first.

    ``values`` gives the columns of ``schema`` that aren't keys, as expressions over ``value``,
    whose fields bear the names of the aggregate functions.
    """
    if not has_state(spark, checkpoint):
        return spark.createDataFrame([], schema)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*[F.expr(values.get(f.name, f"key.{f.name}")).cast(f.dataType).alias(f.name) for f in schema])
