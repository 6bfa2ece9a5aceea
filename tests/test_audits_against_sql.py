"""Audit, validation and feed jobs give the same rows as their SQL statements."""

from __future__ import annotations

import pytest

from eventpulse.plans import audits, audits_sql, feed, jobs
from tests.conftest import assert_same_rows

CASES = {
    "duplicate_event_audit": (audits.duplicate_event_audit, audits_sql.DUPLICATE_EVENT_AUDIT_SQL),
    "late_event_lag": (audits.late_event_lag, audits_sql.LATE_EVENT_LAG_SQL),
    "source_domain_counts": (audits.source_domain_counts, audits_sql.SOURCE_DOMAIN_COUNTS_SQL),
    "region_code_format": (audits.region_code_format, audits_sql.REGION_CODE_FORMAT_SQL),
    "validate_archive_rows": (audits.validate_archive_rows, audits_sql.VALIDATE_ARCHIVE_ROWS_SQL),
    "validate_update_rows": (audits.validate_update_rows, audits_sql.VALIDATE_UPDATE_ROWS_SQL),
    "scan_archive_era": (audits.scan_archive_era, audits_sql.SCAN_ARCHIVE_ERA_SQL),
    "parse_manifest_targets": (feed.parse_manifest_targets, audits_sql.PARSE_MANIFEST_TARGETS_SQL),
    "catch_up_missed_files": (feed.catch_up_missed_files, audits_sql.CATCH_UP_MISSED_FILES_SQL),
    "filter_drop_counts": (jobs.filter_drop_counts, audits_sql.FILTER_DROP_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_audit_matches_sql(spark, sf01, duck01, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf01).collect(), duck01.execute(sql).fetchall())
