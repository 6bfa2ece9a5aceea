"""The jobs on the small data set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from eventpulse.plans import audits, audits_sql, feed, jobs, jobs_sql
from tests.conftest import assert_same_rows, data_root, duck_views

CASES = {
    "backfill_monthly_summary": (jobs.backfill_monthly_summary, jobs_sql.BACKFILL_MONTHLY_SUMMARY_SQL),
    "apply_update_files": (jobs.apply_update_files, jobs_sql.APPLY_UPDATE_FILES_SQL),
    "merge_summary_update_only": (jobs.merge_summary_update_only, jobs_sql.MERGE_SUMMARY_UPDATE_ONLY_SQL),
    "preset_difference_report": (jobs.preset_difference_report, jobs_sql.PRESET_DIFFERENCE_REPORT_SQL),
    "yearly_tone_summary": (jobs.yearly_tone_summary, jobs_sql.YEARLY_TONE_SUMMARY_SQL),
    "state_impact_report": (jobs.state_impact_report, jobs_sql.STATE_IMPACT_REPORT_SQL),
    "serve_report_requests": (jobs.serve_report_requests, jobs_sql.SERVE_REPORT_REQUESTS_SQL),
    "top_states_by_month_role": (jobs.top_states_by_month_role, jobs_sql.TOP_STATES_BY_MONTH_ROLE_SQL),
    "filter_drop_counts": (jobs.filter_drop_counts, audits_sql.FILTER_DROP_COUNTS_SQL),
    "duplicate_event_audit": (audits.duplicate_event_audit, audits_sql.DUPLICATE_EVENT_AUDIT_SQL),
    "validate_update_rows": (audits.validate_update_rows, audits_sql.VALIDATE_UPDATE_ROWS_SQL),
    "catch_up_missed_files": (feed.catch_up_missed_files, audits_sql.CATCH_UP_MISSED_FILES_SQL),
}


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_views(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_sql(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd).collect(), duck_odd.execute(sql).fetchall())
