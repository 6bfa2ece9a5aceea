"""Shared pieces of the streaming jobs: sources, triggers and the tables that batches write."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventpulse.plans.published import file_system, new_version, path_exists

FIFTEEN_MINUTES = "15 minutes"
FOLDER = 1000


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder (new files are picked up as they land,
    oldest first), or over one file given by its path."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    _, p, fs = file_system(spark, path)
    if not (fs.exists(p) and fs.getFileStatus(p).isDirectory()):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    return reader.parquet(path)


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``trigger`` is ``available`` (process what has landed, then stop) or a
    processing-time interval such as ``15 minutes``."""
    if trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def batch_path(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing the table of batch ``batch_id``.

    Every attempt (a first run or a replay after a failure) writes its own folder, so no
    write ever deletes another's files; readers take a batch's newest committed attempt.
    Batches lie in folders of a thousand, so that finding the last lists few names.
    """
    return f"{root}/from={batch_id // FOLDER * FOLDER}/batch_id={batch_id}/attempt={new_version()}"


def _numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    _, p, fs = file_system(spark, path)
    names = (st.getPath().getName() for st in fs.listStatus(p))
    return sorted((int(n.removeprefix(prefix)) for n in names if n.startswith(prefix)), reverse=True)


def last_batch(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The path of the table that the newest batch wrote, or the newest one before a batch."""
    if not path_exists(spark, root):
        return None
    for start in _numbers(spark, root, "from="):
        if before is not None and start >= before:
            continue
        for batch_id in _numbers(spark, f"{root}/from={start}", "batch_id="):
            if before is not None and batch_id >= before:
                continue
            path = f"{root}/from={start}/batch_id={batch_id}"
            jvm, p, fs = file_system(spark, path)
            done = sorted(
                st.getPath().getName() for st in fs.listStatus(p)
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
            if done:
                return f"{path}/{done[-1]}"
    return None


def run(writer: DataStreamWriter, wait: bool) -> StreamingQuery:
    q = writer.start()
    if wait:
        q.awaitTermination()
    return q
