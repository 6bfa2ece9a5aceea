"""Building and maintaining the monthly summary.

* :func:`run_backfill` turns the whole archive into the monthly summary, counts the
  kept rows on the side (no second pass) and writes Parquet partitioned by year.
* :func:`apply_update_files` folds landed update files into a base summary exactly
  once per file, recording what it applied in a ledger so that reruns add nothing.
* :func:`current_summary` is the read-side view: base summary plus update deltas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.operators.aggregate import (
    file_deltas,
    merge_additive,
    monthly_summary,
    summarize,
)
from eventpulse.operators.clean import clean_events
from eventpulse.plans.published import file_system, kept_current, new_version, path_exists, publish
from eventpulse.rules import BACKFILL, UPDATE, Preset
from eventpulse.schemas import SUMMARY_KEYS, SUMMARY_SCHEMA


@dataclass
class BackfillResult:
    summary_path: str
    kept_rows: int


def current_summary(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Backfill summary of the archive plus the update rule's per-key deltas.

    Keys of either side appear; a missing side counts 0.
    """
    base = monthly_summary(archive, BACKFILL)
    delta = monthly_summary(updates, UPDATE)
    return merge_additive(base, delta, insert_missing=True)


def stored_summary(spark: SparkSession, root: str, archive_path: str, updates_path: str) -> DataFrame:
    """The current summary of two Parquet tables, stored under ``root``.

    Reports share it: it is computed again only after the tables' files have changed.
    """
    def build() -> DataFrame:
        summary = current_summary(spark.read.parquet(archive_path), spark.read.parquet(updates_path))
        return summary.repartition(1)  # one row per state, month and role: a small table

    return kept_current(spark, root, [archive_path, updates_path], build).select(*SUMMARY_SCHEMA.names)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A stored summary with its canonical column order and types."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*SUMMARY_SCHEMA.names)


def run_backfill(archive: DataFrame, out_root: str, preset: Preset = BACKFILL,
                 count_mode: str | None = None) -> BackfillResult:
    """Archive rows -> monthly summary, written as Parquet partitioned by year.

    It replaces the earlier output under ``out_root`` once it is whole. The number of
    kept rows is collected with ``observe`` while the summary is written, so the
    archive is scanned once.
    """
    obs = Observation("kept_rows")
    clean = clean_events(archive, preset).observe(obs, F.count(F.lit(1)).alias("kept_rows"))
    summary = summarize(clean, SUMMARY_KEYS, count_mode or preset.count_mode)
    out_path = publish(summary, out_root, ("year",))
    return BackfillResult(out_path, int(obs.get["kept_rows"]))


def _ledger_schema() -> T.StructType:
    return T.StructType([
        T.StructField("source_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("run_id", T.StringType(), False),
    ])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty one of the same schema when it is not there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


DELTA_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), True)] + list(SUMMARY_SCHEMA.fields)
)


def _latest_run_summary(spark: SparkSession, state_dir: str) -> tuple[str, str] | None:
    """(run id, path) of the newest committed summary written by an earlier run."""
    root = f"{state_dir}/summary"
    if not path_exists(spark, root):
        return None
    jvm, p, fs = file_system(spark, root)
    runs = sorted(
        st.getPath().getName()[len("run_id="):] for st in fs.listStatus(p)
        if st.getPath().getName().startswith("run_id=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return (runs[-1], f"{root}/run_id={runs[-1]}") if runs else None


def apply_update_files(spark: SparkSession, base: DataFrame, updates: DataFrame,
                       state_dir: str, preset: Preset = UPDATE) -> DataFrame:
    """Fold every not-yet-applied update file into the summary and write the result.

    ``updates`` holds parsed update rows with ``source_file`` and ``landed_at``. Files
    already in the ledger under ``state_dir`` are skipped, so a rerun or a restart
    adds nothing twice. New files' per-file deltas are written under a new run id,
    then the ledger records the files (in landing order); only deltas of runs in the
    ledger count, so a crash between the two writes leaves no half-applied run.
    Because deltas are additive, applying the new files together equals applying
    them one at a time in landing order.

    The first run starts from ``base``; later runs continue from the newest summary
    an earlier run wrote and add only the deltas of runs after it, so a run's cost
    does not grow with the number of earlier runs. Returns the updated summary,
    written to ``state_dir/summary/run_id=<run>``.
    """
    ledger_path = f"{state_dir}/ledger"
    deltas_path = f"{state_dir}/deltas"
    run_id = new_version()
    ledger = read_or_empty(spark, ledger_path, _ledger_schema())

    files = updates.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    listed_path = f"{state_dir}/new_files/run_id={run_id}"
    files.join(ledger.select("source_file"), "source_file", "left_anti").write.parquet(listed_path)
    new_files = spark.read.parquet(listed_path)  # found once, used for the rows and the ledger
    new_rows = updates.join(new_files.select("source_file"), "source_file", "left_semi")
    file_deltas(new_rows, preset).write.parquet(f"{deltas_path}/run_id={run_id}")
    (
        new_files.orderBy("landed_at", "source_file")
        .withColumn("run_id", F.lit(run_id))
        .write.mode("append")
        .parquet(ledger_path)
    )
    previous = _latest_run_summary(spark, state_dir)
    start = base if previous is None else read_summary(spark, previous[1])
    committed = read_or_empty(spark, ledger_path, _ledger_schema()).select("run_id").distinct()
    if previous is not None:
        committed = committed.where(F.col("run_id") > F.lit(previous[0]))
    deltas = (
        spark.read.schema(DELTA_SCHEMA).option("basePath", deltas_path)
        .parquet(deltas_path)
        .join(committed, "run_id", "left_semi")
    )
    delta = deltas.groupBy(*SUMMARY_KEYS).agg(
        F.sum("events_count").alias("events_count"),
        F.sum("norm_scale").alias("norm_scale"),
    )
    out = f"{state_dir}/summary/run_id={run_id}"
    merge_additive(start, delta, insert_missing=True).write.parquet(out)
    return read_summary(spark, out)
