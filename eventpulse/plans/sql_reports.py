"""Reports as SQL table functions, for analysts who write queries instead of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventpulse.operators.report import SINCE_MANY_ROLES, SINCE_ONE_ROLE

STATE_SLICE_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION state_slice(state STRING, roles ARRAY<STRING>)
RETURNS TABLE (action_state STRING, year INT, month_year INT, actor_type STRING, events_count BIGINT, impact_score DOUBLE)
COMMENT 'Summary rows of a state for one role, several, or all of them (an empty array)'
RETURN SELECT action_state, year, month_year, actor_type, events_count,
              try_divide(CAST(norm_scale AS DOUBLE) * 100, events_count)
FROM monthly_summary
WHERE action_state = upper(state_slice.state)
  AND (coalesce(size(state_slice.roles), 0) <= 0 OR array_contains(state_slice.roles, actor_type))
  AND year >= CASE WHEN size(state_slice.roles) = 1 THEN {SINCE_ONE_ROLE} ELSE {SINCE_MANY_ROLES} END"""


def register_reports(summary: DataFrame) -> None:
    """Give the session's SQL the view ``monthly_summary`` and the function ``state_slice``.

    ``SELECT * FROM state_slice('ca', array('GOV')) ORDER BY month_year`` then gives what
    :func:`eventpulse.operators.report.role_slice` does.
    """
    summary.createOrReplaceTempView("monthly_summary")
    summary.sparkSession.sql(STATE_SLICE_SQL)
