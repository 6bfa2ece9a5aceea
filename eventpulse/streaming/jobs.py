"""The streaming jobs run over a data folder: the update table (or manifest table) is
read as a file stream, processed with ``availableNow`` into a fresh folder of the
shared folder, and the job's current output is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpulse.operators.aggregate import to_double_sums
from eventpulse.plans.summary import read_summary, run_backfill
from eventpulse.schemas import UPDATE_ROW_SCHEMA
from eventpulse.session import run_dir
from eventpulse.sources import tables
from eventpulse.streaming import arrivals, distinct, latest, manifests, raw_ingest, totals
from eventpulse.streaming.common import parquet_stream


def _updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(spark, f"{data_dir.rstrip('/')}/update_events.parquet", UPDATE_ROW_SCHEMA)


def _base(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    result = run_backfill(tables.archive_events(spark, data_dir), f"{state}/base")
    return read_summary(spark, result.summary_path)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill base plus the update stream's running deltas, after the whole stream."""
    state = run_dir(spark, "stream_running_totals")
    base = _base(spark, data_dir, state)
    totals.start_running_totals(_updates_stream(spark, data_dir), state, "available", wait=True)
    return to_double_sums(totals.current_totals(spark, base, state))


def stream_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts per state and role, kept current by the update stream."""
    state = run_dir(spark, "stream_verdicts")
    base = _base(spark, data_dir, state)
    totals.start_verdicts(_updates_stream(spark, data_dir), base, state, "available", wait=True)
    return totals.current_verdicts(spark, state)


def stream_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's ten newest raw events, kept current by the update stream."""
    state = run_dir(spark, "stream_latest_events")
    latest.start_latest_events(_updates_stream(spark, data_dir), state, trigger="available", wait=True)
    return latest.published_latest(spark, state)


def stream_manifest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each announced export file, emitted once, from the manifest snapshot stream."""
    state = run_dir(spark, "stream_manifest_targets")
    src = parquet_stream(spark, f"{data_dir.rstrip('/')}/feed_manifests.parquet",
                         tables.feed_manifests(spark, data_dir).schema)
    manifests.start_manifest_targets(src, state, "available", wait=True)
    return manifests.emitted_targets(spark, state)


def stream_distinct_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals from the update stream counting each event id once per key."""
    state = run_dir(spark, "stream_distinct_event_counts")
    distinct.start_distinct_counts(_updates_stream(spark, data_dir), state, "available", wait=True)
    return to_double_sums(distinct.distinct_totals(spark, state))


def stream_file_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update file: rows, stamp, landing delay and out-of-order arrival."""
    state = run_dir(spark, "stream_file_arrival_audit")
    arrivals.start_arrival_audit(_updates_stream(spark, data_dir), state, "available", wait=True)
    return arrivals.current_arrivals(spark, state)


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table loaded from the stream of landed zips, each file name once."""
    state = run_dir(spark, "stream_raw_ingest")
    landed = tables.read_table(spark, data_dir, "feed_landings").schema
    files = parquet_stream(spark, f"{data_dir.rstrip('/')}/feed_landings.parquet", landed)
    raw_ingest.start_raw_ingest(files, state, "available", wait=True)
    return raw_ingest.raw_events(spark, state)
