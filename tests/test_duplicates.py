"""Event ids on more than one row, and how many versions their rows have."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventpulse.operators import audit, history
from eventpulse.schemas import ARCHIVE_FIELDS, ARCHIVE_SCHEMA


def events(spark, rows):
    """Rows of (id, year); every other field is null."""
    year = ARCHIVE_FIELDS.index("Year")
    full = [(i, *[y if n == year else None for n in range(1, len(ARCHIVE_FIELDS))]) for i, y in rows]
    return spark.createDataFrame(full, ARCHIVE_SCHEMA)


@pytest.mark.parametrize("slots", [history.SLOTS, 64])
def test_null_and_empty_ids_count_like_others(spark, monkeypatch, slots):
    monkeypatch.setattr(history, "SLOTS", slots)
    archive = [(str(i), "2015") for i in range(200)] + [(None, "2015"), ("", "2015"), ("", None), ("7", "2015")]
    updates = [("7", ""), ("8", None), (None, "2015"), ("new", "2015"), ("twice", None), ("twice", None)]
    got = audit.duplicate_events(events(spark, archive), events(spark, updates)).collect()
    assert {tuple(r) for r in got} == {
        (None, 1, 1, 1), ("", 2, 0, 2), ("7", 2, 1, 2), ("8", 1, 1, 2), ("twice", 0, 2, 1)}
    assert len(got) == 5
    assert audit.duplicate_events(events(spark, []), events(spark, [])).count() == 0


def test_only_rows_whose_id_repeats_are_digested(spark, monkeypatch):
    digest = audit.content_digest
    monkeypatch.setattr(audit, "content_digest", lambda fields: F.when(
        F.col("GLOBALEVENTID") == "once", F.raise_error(F.lit("digested"))).otherwise(digest(fields)))
    rows = events(spark, [("once", "2015"), ("again", "2015")])
    got = audit.duplicate_events(rows, rows.where("GLOBALEVENTID = 'again'")).collect()
    assert [tuple(r) for r in got] == [("again", 1, 1, 1)]


def test_repeated_ids_are_dealt_out_before_they_are_put_together(spark):
    plan = history.repeated_ids(events(spark, [("1", None)]))[0]._jdf.queryExecution().executedPlan().toString()
    words = plan.index("partial_bit_or")
    counts = plan.index("functions=[count(1)]")
    assert "Exchange hashpartitioning(_word" in plan[words:counts]


def test_a_digest_takes_32_bytes(spark):
    rows = events(spark, [("1", None), ("1", ""), (None, "1")]).select(audit.content_digest(ARCHIVE_FIELDS).alias("d")).collect()
    assert len({bytes(r["d"]) for r in rows}) == 3 and all(len(r["d"]) == 32 for r in rows)
