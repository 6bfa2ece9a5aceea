"""The SQL table function and the DataFrame function of a state's slice agree."""

from __future__ import annotations

import pytest

from eventpulse.operators.report import role_slice
from eventpulse.plans.jobs import current
from eventpulse.plans.sql_reports import register_reports


@pytest.fixture(scope="module")
def summary(spark, sf01):
    summary = current(spark, sf01)
    register_reports(summary)
    return summary


@pytest.mark.parametrize("state, roles", [("ca", ["GOV"]), ("CA", ["GOV", "COP", "MIL"]), ("tx", []), ("CA' OR '1'='1", []), (None, ["GOV"])])
def test_slices_agree(spark, summary, state, roles):
    keys = ["action_state", "year", "month_year", "actor_type", "events_count"]
    got = spark.sql("SELECT * FROM state_slice(:state, CAST(:roles AS ARRAY<STRING>))", {"state": state, "roles": roles}).select(*keys)
    want = role_slice(summary, state, roles).select(*keys)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert (want.count() > 0) == (state in ("ca", "CA", "tx"))
