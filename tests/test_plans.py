"""Physical plans: filters reach the scan, Python runs only where it must, and the
stored summary is pruned by year."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from eventpulse.plans import audits, jobs
from eventpulse.plans.summary import read_summary, run_backfill
from eventpulse.sources import tables


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_cleaning_filters_reach_the_archive_scan(spark, sf01):
    plan = _plan(jobs.backfill_summary_frame(spark, sf01))
    assert "EqualTo(ActionGeo_CountryCode,US)" in plan
    assert "In(Actor1Type1Code" in plan
    # only the columns the rule and the summary use are read
    assert "SOURCEURL" not in plan and "Actor2Code" not in plan


@pytest.mark.parametrize("name", [
    "backfill_summary_frame", "state_impact_report", "serve_report_requests",
    "latest_events_for_requests", "trend_verdicts", "top_states_by_month_role",
])
def test_sql_only_jobs_stay_in_the_jvm(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_duplicate_audit_shuffles_digests_not_rows(spark, sf01):
    plan = _plan(audits.duplicate_event_audit(spark, sf01))
    assert "Python" not in plan
    exchanges = [ln for ln in plan.split("\n") if "Exchange" in ln]
    assert exchanges and all("SOURCEURL" not in ln for ln in exchanges)


def test_stored_summary_is_pruned_by_year(spark, sf01):
    out = run_backfill(tables.archive_events(spark, sf01), tempfile.mkdtemp(prefix="prune-"))
    plan = _plan(read_summary(spark, out.summary_path).where(F.col("year") == 2013))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
