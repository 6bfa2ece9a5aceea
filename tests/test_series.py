"""Chart series of a small summary."""

from __future__ import annotations

import json
from decimal import Decimal

from eventpulse.operators.report import role_series, role_slice, series_json
from eventpulse.schemas import SUMMARY_SCHEMA


def _summary(spark):
    rows = [("CA", 2014, 201402, "GOV", 4, "1"), ("CA", 2013, 201312, "GOV", 2, "1"),
            ("CA", 2012, 201212, "GOV", 2, "2"), ("CA", 2014, 201402, "COP", 1, "1"),
            ("NY", 2014, 201401, "GOV", 5, "1")]
    return spark.createDataFrame([(*r[:5], Decimal(r[5])) for r in rows], SUMMARY_SCHEMA)


def test_series_are_in_month_order_and_start_in_2013(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in role_series(_summary(spark)).collect()}
    assert got == {("CA", "GOV"): ([201312, 201402], [50.0, 25.0]), ("CA", "COP"): ([201402], [100.0]),
                   ("NY", "GOV"): ([201401], [20.0])}


def test_series_json_has_chart_fields(spark):
    rows = series_json(role_series(_summary(spark)).where("action_state = 'CA' and actor_type = 'GOV'")).collect()
    assert [json.loads(r["json"]) for r in rows] == [
        {"x": [201312, 201402], "y": [50.0, 25.0], "name": "GOV", "type": "line"}]


def test_slices_with_one_several_and_no_roles(spark):
    def months(roles):
        return sorted((r["actor_type"], r["month_year"]) for r in role_slice(_summary(spark), "ca", roles).collect())

    assert months(["GOV"]) == [("GOV", 201212), ("GOV", 201312), ("GOV", 201402)]
    assert months(["GOV", "COP"]) == months([]) == [("COP", 201402), ("GOV", 201312), ("GOV", 201402)]
