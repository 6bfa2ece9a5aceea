"""Audit, validation and approximate-aggregate jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpulse.operators import approx, audit
from eventpulse.session import run_dir
from eventpulse.sources import tables


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on more than one row, with per-table counts and version count."""
    return audit.duplicate_events(tables.archive_events(spark, data_dir),
                                  tables.update_events(spark, data_dir))


def late_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows by file month and months of lateness."""
    return audit.late_event_lag(tables.update_events(spark, data_dir))


def source_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines and distinct events per publication year and news domain."""
    return audit.source_domain_counts(tables.archive_events(spark, data_dir),
                                      tables.update_events(spark, data_dir))


def approx_top_source_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication year, the domains with more than 0.9% of its lines."""
    return audit.top_source_domains(tables.archive_events(spark, data_dir),
                                    tables.update_events(spark, data_dir))


def region_code_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action region code with its hyphenated form and state part."""
    return audit.region_codes(tables.archive_events(spark, data_dir),
                              tables.update_events(spark, data_dir))


def split_by_checks(rows: DataFrame, path: str, with_file_stamp: bool = False) -> DataFrame:
    """Write the rows that pass every check to ``path/clean`` and the failed checks of the
    others to ``path/quarantine``; return the failed checks."""
    audit.rows_passing_checks(rows, with_file_stamp).write.parquet(f"{path}/clean")
    failed = audit.failed_checks(rows, with_file_stamp)
    failed.write.parquet(f"{path}/quarantine")
    return rows.sparkSession.read.schema(failed.schema).parquet(f"{path}/quarantine")


def validate_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failed field check of each archive row, kept apart from the clean rows."""
    return split_by_checks(tables.archive_events(spark, data_dir), run_dir(spark, "validate_archive_rows"))


def validate_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failed field or file-stamp check of each update row, kept apart from the
    clean rows."""
    return split_by_checks(tables.update_events(spark, data_dir), run_dir(spark, "validate_update_rows"),
                           with_file_stamp=True)


def scan_archive_era(spark: SparkSession, data_dir: str, pattern: str = "*.csv") -> DataFrame:
    """Archive rows from files whose name matches a glob (default: the monthly era)."""
    return audit.select_files(tables.archive_events(spark, data_dir), pattern)


def approx_distinct_events_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct events per state and year under the backfill rule."""
    return approx.distinct_events_by_state_year(tables.archive_events(spark, data_dir))


def approx_score_quantiles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the raw score per role."""
    return approx.score_quantiles_by_role(tables.archive_events(spark, data_dir),
                                          tables.update_events(spark, data_dir))
