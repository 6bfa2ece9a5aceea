"""Jobs over a data folder of the feed's tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the job's result as a DataFrame. Exact sums are kept as
decimals throughout and cast to double only in these results.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.operators import report
from eventpulse.operators.aggregate import (
    file_deltas,
    merge_additive,
    monthly_summary,
    to_double_sums,
    yearly_summary as yearly_totals,
)
from eventpulse.operators.clean import (
    clean_events,
    drop_counts,
    label_eras,
    project_archive,
    project_update,
)
from eventpulse.operators.latest import latest_events, latest_events_for_requests as answer_output_requests
from eventpulse.operators.requests import serve_results_requests
from eventpulse.plans.summary import apply_update_files as fold_update_files
from eventpulse.plans.published import latest_version
from eventpulse.plans.summary import read_summary, run_backfill, stored_summary
from eventpulse.rules import BACKFILL, UPDATE
from eventpulse.session import run_dir, shared_dir
from eventpulse.sources import tables


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.archive_events(spark, data_dir)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.update_events(spark, data_dir)


def shared_table(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps the table that it derives from a data folder."""
    return f"{shared_dir(spark)}/eventpulse/{name}/{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary that all reports read, stored until the tables behind it change."""
    return stored_summary(spark, shared_table(spark, "current_summary", data_dir),
                          *(tables.table_path(data_dir, t) for t in ("archive_events", "update_events")))


def _out(summary: DataFrame) -> DataFrame:
    return to_double_sums(summary).select(
        "action_state", "year", "month_year", "actor_type", "events_count", "norm_scale"
    )


# ---------------------------------------------------------------- projections, cleaning

def project_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven working columns of every archive row, date, month and score typed."""
    return project_archive(_archive(spark, data_dir))


def project_update_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten working columns of every update row, date and score typed and renamed."""
    return project_update(_updates(spark, data_dir))


def union_archive_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both archive eras projected and concatenated, each row tagged with its era.

    One scan labels the eras by file name instead of a union of two filtered scans.
    """
    return project_archive(label_eras(_archive(spark, data_dir)), carry=("era",))


def clean_events_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows kept by the backfill rule, typed, with state and norm."""
    return clean_events(_archive(spark, data_dir), BACKFILL).withColumn(
        "norm", F.col("norm").cast(T.DoubleType()))


def clean_events_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows kept by the update rule, typed, with state and norm."""
    return clean_events(_updates(spark, data_dir), UPDATE).withColumn(
        "norm", F.col("norm").cast(T.DoubleType()))


def count_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows per rule: the archive under BACKFILL, the updates under UPDATE."""
    a = clean_events(_archive(spark, data_dir), BACKFILL).agg(F.count(F.lit(1)).alias("kept_rows"))
    u = clean_events(_updates(spark, data_dir), UPDATE).agg(F.count(F.lit(1)).alias("kept_rows"))
    return a.select(F.lit("BACKFILL").alias("preset"), "kept_rows").unionByName(
        u.select(F.lit("UPDATE").alias("preset"), "kept_rows"))


def filter_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reaching and removed by each cleaning step, for both rules."""
    return drop_counts(_archive(spark, data_dir), BACKFILL).unionByName(
        drop_counts(_updates(spark, data_dir), UPDATE))


# ---------------------------------------------------------------- summaries

def backfill_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's monthly summary, written as Parquet partitioned by year.

    Each run replaces the earlier output in the shared folder; the result is read back.
    """
    out = shared_table(spark, "backfill_monthly_summary", data_dir)
    run_backfill(_archive(spark, data_dir), out)
    return _out(read_summary(spark, latest_version(spark, out)))


def backfill_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's monthly summary as a lazy DataFrame (nothing written)."""
    return _out(monthly_summary(_archive(spark, data_dir), BACKFILL))


def monthly_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill summary with the distinct count estimated from sketches."""
    return _out(monthly_summary(_archive(spark, data_dir), BACKFILL, count_mode="approx"))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals per state, year and role."""
    return to_double_sums(yearly_totals(_archive(spark, data_dir), BACKFILL))


def update_file_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update file, its additive delta to the monthly summary."""
    return to_double_sums(file_deltas(_updates(spark, data_dir), UPDATE))


def apply_update_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive, then fold every update file into it exactly once."""
    state = run_dir(spark, "apply_update_files")
    result = run_backfill(_archive(spark, data_dir), f"{state}/base")
    base = read_summary(spark, result.summary_path)
    merged = fold_update_files(spark, base, _updates(spark, data_dir), state)
    return _out(merged)


def merge_summary_update_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update deltas added to matching backfill rows only; new keys dropped."""
    base = monthly_summary(_archive(spark, data_dir), BACKFILL)
    delta = monthly_summary(_updates(spark, data_dir), UPDATE)
    return _out(merge_additive(base, delta, insert_missing=False))


def preset_difference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive summarised under both rules, side by side per key."""
    archive = _archive(spark, data_dir)
    b = monthly_summary(archive, BACKFILL).select(
        *report_keys(), F.col("events_count").alias("backfill_count"),
        F.col("norm_scale").cast(T.DoubleType()).alias("backfill_sum"))
    u = monthly_summary(archive, UPDATE).select(
        *report_keys(), F.col("events_count").alias("update_count"),
        F.col("norm_scale").cast(T.DoubleType()).alias("update_sum"))
    # Both sides are aggregated summaries keyed alike; a null-safe full join matches
    # NULL key parts (an unparsable year or month groups together under BACKFILL).
    cond = [b[k].eqNullSafe(u[k]) for k in report_keys()]
    j = b.join(u, cond, "full")
    return j.select(
        *[F.coalesce(b[k], u[k]).alias(k) for k in report_keys()],
        "backfill_count", "backfill_sum", "update_count", "update_sum",
    )


def report_keys() -> list[str]:
    return ["action_state", "year", "month_year", "actor_type"]


def label_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill summary rows with each role's display name and form visibility."""
    summary = _out(monthly_summary(_archive(spark, data_dir), BACKFILL))
    return report.label_roles(summary, tables.role_codes(spark, data_dir))


# ---------------------------------------------------------------- reports

def monthly_impact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current summary row with its impact score."""
    s = report.with_impact_score(current(spark, data_dir))
    return to_double_sums(s).select(*report_keys(), "events_count", "norm_scale", "impact_score")


def role_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-ordered months and impact scores per state and role since 2013."""
    return report.role_series(current(spark, data_dir))


def trend_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up/down verdict of the latest month per state and role since 2013."""
    return report.trend_verdicts(current(spark, data_dir))


def rolling_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict at every month from each series' third point on."""
    return report.rolling_verdicts(current(spark, data_dir))


def series_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's role series as chart-ready JSON."""
    return report.series_json(report.role_series(current(spark, data_dir)))


def state_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's and role's series since 2013 with the series' verdict."""
    return report.state_report(current(spark, data_dir))


def state_role_slice(spark: SparkSession, data_dir: str, state: str = "CA",
                     roles: tuple[str, ...] = ("GOV",)) -> DataFrame:
    """One state's current summary rows for chosen roles, in report order."""
    return to_double_sums(report.role_slice(current(spark, data_dir), state, roles))


def month_over_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact score, previous present month's score and the change, per row."""
    return report.month_over_month(current(spark, data_dir))


def top_states_by_month_role(spark: SparkSession, data_dir: str, k: int = 10,
                             min_events: int = 1) -> DataFrame:
    """Per month and role, the states with the highest impact scores."""
    return report.top_states(current(spark, data_dir), k, min_events)


def national_role_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly impact index per role, pooling all states."""
    return report.national_index(current(spark, data_dir))


def role_mix_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role's share of a state-month's counted events."""
    return report.role_mix(current(spark, data_dir))


def serve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged results request answered with series and verdicts."""
    return serve_results_requests(tables.report_requests(spark, data_dir), current(spark, data_dir))


def latest_events_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest raw update events per first-actor country."""
    return latest_events(_updates(spark, data_dir))


def latest_events_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest raw update events for each logged output request's country."""
    return answer_output_requests(tables.report_requests(spark, data_dir),
                                  latest_events(_updates(spark, data_dir)))


def yearly_tone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, year and any role: distinct events, mean raw score and mean tone."""
    from eventpulse.operators.tone import yearly_tone

    return yearly_tone(_archive(spark, data_dir))
