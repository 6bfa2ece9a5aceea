"""Streaming jobs: several micro-batches and a restart give the batch answers."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventpulse.operators.aggregate import monthly_summary, to_double_sums
from eventpulse.plans import jobs_sql
from eventpulse.plans.summary import read_summary, run_backfill
from eventpulse.rules import BACKFILL
from eventpulse.schemas import UPDATE_ROW_SCHEMA
from eventpulse.sources import tables
from eventpulse.streaming import arrivals, distinct, jobs, latest, manifests, streams_sql, totals
from eventpulse.streaming.common import batch_path, last_batch, parquet_stream
from tests.conftest import assert_same_rows


def _land_in_parts(src: str, dest: str, parts: int, sort_col: str) -> list[str]:
    """Copy a table into ``parts`` files in ``sort_col`` order, oldest file first."""
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, [(sort_col, "ascending")]))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        os.utime(p, (1_000_000 + i * 60, 1_000_000 + i * 60))
        paths.append(p)
    return paths


@pytest.fixture()
def landing(sf01):
    root = tempfile.mkdtemp(prefix="landing-")
    staged = tempfile.mkdtemp(prefix="staged-")
    paths = _land_in_parts(f"{sf01}/update_events.parquet", staged, 6, "landed_at")
    return root, paths


def _move(paths, root):
    for p in paths:
        os.link(p, os.path.join(root, os.path.basename(p)))


def test_running_totals_restart_equals_batch(spark, sf01, duck01, landing):
    root, paths = landing
    state = tempfile.mkdtemp(prefix="totals-")
    base = monthly_summary(tables.archive_events(spark, sf01), BACKFILL)
    _move(paths[:3], root)
    stream = parquet_stream(spark, root, UPDATE_ROW_SCHEMA, max_files_per_trigger=1)
    totals.start_running_totals(stream, state, "available", wait=True)
    _move(paths[3:], root)
    # a restart on the same checkpoint picks up only the new files
    stream = parquet_stream(spark, root, UPDATE_ROW_SCHEMA, max_files_per_trigger=1)
    totals.start_running_totals(stream, state, "available", wait=True)
    want = duck01.execute(jobs_sql.APPLY_UPDATE_FILES_SQL).fetchall()
    assert_same_rows(to_double_sums(totals.current_totals(spark, base, state)).collect(), want)
    # a batch whose commit was lost runs again, and still counts once
    commits = os.path.join(state, "checkpoint", "totals", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.unlink(os.path.join(commits, name))
    totals.start_running_totals(stream, state, "available", wait=True)
    assert_same_rows(to_double_sums(totals.current_totals(spark, base, state)).collect(), want)


def test_reading_totals_costs_the_same_after_many_batches(spark, landing):
    """What a read opens is the state alone: the batches' rows are gone by then."""
    root, paths = landing
    state = tempfile.mkdtemp(prefix="totals-")
    row = pq.read_table(paths[0]).slice(0, 1)
    kept = {"Actor1Code": "USAGOV", "Actor1Type1Code": "GOV", "Actor1Geo_CountryCode": "US", "ActionGeo_ADM1Code": "USCA",
            "GoldsteinScale": "0", "Year": "2019", "MonthYear": "201901"}
    row = row.from_pylist([row.to_pylist()[0] | kept], schema=row.schema)
    for i in range(25):
        path = os.path.join(root, f"{i:03d}.parquet")
        pq.write_table(row, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    stream = parquet_stream(spark, root, UPDATE_ROW_SCHEMA, max_files_per_trigger=1)
    totals.start_running_totals(stream, state, "available", wait=True)
    for name in os.listdir(root):
        os.unlink(os.path.join(root, name))
    read = totals.streamed_totals(spark, f"{state}/checkpoint/totals")
    assert [r["events_count"] for r in read.collect()] == [25]
    assert not os.path.exists(f"{state}/deltas") and read.inputFiles() == []


def test_the_last_batch_is_found_among_thousands(spark, tmp_path):
    for batch in (-1, 0, 7, 999, 1000, 2500):
        spark.range(batch + 2).write.parquet(batch_path(str(tmp_path), batch))
    spark.range(9).write.parquet(batch_path(str(tmp_path), 7))  # a second attempt replaces the first
    for before, rows in ((None, 2502), (2500, 1002), (1000, 1001), (999, 9), (0, 1)):
        assert spark.read.parquet(last_batch(spark, str(tmp_path), before)).count() == rows
    assert last_batch(spark, str(tmp_path), -1) is None


def test_verdicts_stream_equals_batch(spark, sf01, duck01, landing):
    root, paths = landing
    _move(paths, root)
    state = tempfile.mkdtemp(prefix="verdicts-")
    base = monthly_summary(tables.archive_events(spark, sf01), BACKFILL)
    stream = parquet_stream(spark, root, UPDATE_ROW_SCHEMA, max_files_per_trigger=2)
    totals.start_verdicts(stream, base, state, "available", wait=True)
    got = totals.current_verdicts(spark, state).collect()
    assert_same_rows(got, duck01.execute(jobs_sql.TREND_VERDICTS_SQL).fetchall())


def test_latest_events_stream_equals_batch(spark, duck01, landing):
    root, paths = landing
    _move(paths, root)
    state = tempfile.mkdtemp(prefix="latest-")
    stream = parquet_stream(spark, root, UPDATE_ROW_SCHEMA, max_files_per_trigger=1)
    latest.start_latest_events(stream, state, trigger="available", wait=True)
    got = [tuple(r)[:4] for r in latest.published_latest(spark, state).collect()]
    want = [tuple(r)[:4] for r in duck01.execute(jobs_sql.LATEST_EVENTS_BY_COUNTRY_SQL).fetchall()]
    assert_same_rows(got, want)


def test_distinct_counts_stream_equals_batch(spark, duck01, landing):
    root, paths = landing
    state = tempfile.mkdtemp(prefix="distinct-")
    _move(paths[:2], root)
    stream = parquet_stream(spark, root, UPDATE_ROW_SCHEMA, max_files_per_trigger=1)
    distinct.start_distinct_counts(stream, state, "available", wait=True)
    _move(paths[2:], root)
    stream = parquet_stream(spark, root, UPDATE_ROW_SCHEMA, max_files_per_trigger=1)
    distinct.start_distinct_counts(stream, state, "available", wait=True)
    got = to_double_sums(distinct.distinct_totals(spark, state)).collect()
    assert_same_rows(got, duck01.execute(streams_sql.STREAM_DISTINCT_EVENT_COUNTS_SQL).fetchall())


def test_arrival_audit_stream_equals_batch(spark, duck01, landing):
    root, paths = landing
    _move(paths, root)
    state = tempfile.mkdtemp(prefix="arrivals-")
    stream = parquet_stream(spark, root, UPDATE_ROW_SCHEMA, max_files_per_trigger=2)
    arrivals.start_arrival_audit(stream, state, "available", wait=True)
    got = arrivals.current_arrivals(spark, state).collect()
    assert_same_rows(got, duck01.execute(streams_sql.STREAM_FILE_ARRIVAL_AUDIT_SQL).fetchall())


def test_manifest_targets_stream_emits_each_once(spark, sf01, duck01):
    root = tempfile.mkdtemp(prefix="manifests-")
    staged = tempfile.mkdtemp(prefix="staged-")
    paths = _land_in_parts(f"{sf01}/feed_manifests.parquet", staged, 4, "fetched_at")
    state = tempfile.mkdtemp(prefix="targets-")
    schema = tables.feed_manifests(spark, sf01).schema
    _move(paths, root)
    stream = parquet_stream(spark, root, schema, max_files_per_trigger=1)
    manifests.start_manifest_targets(stream, state, "available", wait=True)
    got = manifests.emitted_targets(spark, state).collect()
    assert_same_rows(got, duck01.execute(streams_sql.STREAM_MANIFEST_TARGETS_SQL).fetchall())


def test_stream_jobs_on_data_folder(spark, sf01, duck01):
    assert_same_rows(jobs.stream_running_totals(spark, sf01).collect(),
                     duck01.execute(jobs_sql.APPLY_UPDATE_FILES_SQL).fetchall())
    assert_same_rows(jobs.stream_file_arrival_audit(spark, sf01).collect(),
                     duck01.execute(streams_sql.STREAM_FILE_ARRIVAL_AUDIT_SQL).fetchall())
