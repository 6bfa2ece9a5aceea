"""Continuous raw loading: newly landed zips become raw event rows.

Each micro-batch goes through the raw loader (:func:`land_feed_files`), which keeps a log of
the files that it has loaded. So a replayed batch adds nothing twice, and neither
does a retry copy that lands in a later batch under another path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventpulse.plans.feed import land_feed_files, raw_table
from eventpulse.streaming.common import FIFTEEN_MINUTES, run, with_trigger


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Zips landing anywhere under a folder, as ``path, modified_at, content``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select("path", F.col("modificationTime").alias("modified_at"), "content")


def start_raw_ingest(files: DataFrame, state_dir: str, trigger: str = FIFTEEN_MINUTES,
                     wait: bool = False) -> StreamingQuery:
    """Load a stream of ``path, modified_at, content`` rows into ``state_dir/raw``, and what
    cannot be read into ``state_dir/quarantine``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        land_feed_files(batch.sparkSession, batch, f"{state_dir}/raw", f"{state_dir}/quarantine",
                        f"{state_dir}/staging")

    writer = files.writeStream.foreachBatch(apply).option(
        "checkpointLocation", f"{state_dir}/checkpoint/raw_ingest")
    return run(with_trigger(writer, trigger), wait)


def raw_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """The raw table loaded so far."""
    return raw_table(spark, f"{state_dir}/raw")
