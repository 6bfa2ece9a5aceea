"""Every job with a SQL statement of its result gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from eventpulse.plans import jobs, jobs_sql
from tests.conftest import assert_same_rows

CASES = {
    "project_archive_events": jobs_sql.PROJECT_ARCHIVE_EVENTS_SQL,
    "project_update_events": jobs_sql.PROJECT_UPDATE_EVENTS_SQL,
    "union_archive_eras": jobs_sql.UNION_ARCHIVE_ERAS_SQL,
    "clean_events_backfill": jobs_sql.CLEAN_EVENTS_BACKFILL_SQL,
    "clean_events_update": jobs_sql.CLEAN_EVENTS_UPDATE_SQL,
    "count_clean_events": jobs_sql.COUNT_CLEAN_EVENTS_SQL,
    "backfill_monthly_summary": jobs_sql.BACKFILL_MONTHLY_SUMMARY_SQL,
    "backfill_summary_frame": jobs_sql.BACKFILL_MONTHLY_SUMMARY_SQL,
    "yearly_summary": jobs_sql.YEARLY_SUMMARY_SQL,
    "yearly_tone_summary": jobs_sql.YEARLY_TONE_SUMMARY_SQL,
    "update_file_deltas": jobs_sql.UPDATE_FILE_DELTAS_SQL,
    "apply_update_files": jobs_sql.APPLY_UPDATE_FILES_SQL,
    "merge_summary_update_only": jobs_sql.MERGE_SUMMARY_UPDATE_ONLY_SQL,
    "preset_difference_report": jobs_sql.PRESET_DIFFERENCE_REPORT_SQL,
    "label_roles": jobs_sql.LABEL_ROLES_SQL,
    "monthly_impact_scores": jobs_sql.MONTHLY_IMPACT_SCORES_SQL,
    "trend_verdicts": jobs_sql.TREND_VERDICTS_SQL,
    "rolling_verdicts": jobs_sql.ROLLING_VERDICTS_SQL,
    "state_impact_report": jobs_sql.STATE_IMPACT_REPORT_SQL,
    "state_role_slice": jobs_sql.STATE_ROLE_SLICE_SQL,
    "month_over_month_changes": jobs_sql.MONTH_OVER_MONTH_CHANGES_SQL,
    "top_states_by_month_role": jobs_sql.TOP_STATES_BY_MONTH_ROLE_SQL,
    "national_role_index": jobs_sql.NATIONAL_ROLE_INDEX_SQL,
    "role_mix_by_state_month": jobs_sql.ROLE_MIX_BY_STATE_MONTH_SQL,
    "serve_report_requests": jobs_sql.SERVE_REPORT_REQUESTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf01, duck01, name):
    got = getattr(jobs, name)(spark, sf01).collect()
    want = duck01.execute(CASES[name]).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["latest_events_by_country", "latest_events_for_requests"])
def test_latest_events_fixed_columns(spark, sf01, duck01, name):
    """Rows tied on date and id may swap names and URLs; ids and dates are fixed."""
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    got = [tuple(r)[:4] for r in getattr(jobs, name)(spark, sf01).collect()]
    want = [tuple(r)[:4] for r in duck01.execute(sql).fetchall()]
    assert_same_rows(got, want)
