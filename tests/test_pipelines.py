"""Jobs that write tables: backfill, update-file ledger, raw loader, text round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventpulse.operators.aggregate import to_double_sums
from eventpulse.operators.audit import failed_checks, rows_passing_checks
from eventpulse.operators.clean import clean_events
from eventpulse.plans import audits, feed, jobs_sql, published
from eventpulse.plans.published import latest_version
from eventpulse.plans.summary import apply_update_files, read_summary, run_backfill
from eventpulse.rules import BACKFILL
from eventpulse.schemas import ARCHIVE_FIELDS, UPDATE_FIELDS
from eventpulse.sources import tables
from eventpulse.sources.text import read_archive_text, read_update_text, write_event_text
from eventpulse.sources.zipped import zip_lines
from eventpulse.streaming.raw_ingest import landing_stream, raw_events, start_raw_ingest
from tests.conftest import assert_same_rows


def test_backfill_counts_kept_rows_on_the_side(spark, sf01, duck01):
    out = tempfile.mkdtemp(prefix="backfill-")
    archive = tables.archive_events(spark, sf01)
    result = run_backfill(archive, out)
    assert result.kept_rows == clean_events(archive, BACKFILL).count()
    assert any(n.startswith("year=") for n in os.listdir(result.summary_path))
    got = to_double_sums(read_summary(spark, latest_version(spark, out))).collect()
    assert_same_rows(got, duck01.execute(jobs_sql.BACKFILL_MONTHLY_SUMMARY_SQL).fetchall())
    # a rerun replaces the output for readers instead of adding to it
    again = run_backfill(archive, out)
    assert latest_version(spark, out) == again.summary_path != result.summary_path
    assert spark.read.parquet(out).count() == len(got)


def test_update_files_apply_once(spark, sf01, duck01):
    state = tempfile.mkdtemp(prefix="ledger-")
    base = read_summary(spark, run_backfill(tables.archive_events(spark, sf01), f"{state}/base").summary_path)
    updates = tables.update_events(spark, sf01)
    files = sorted(r[0] for r in updates.select("source_file").distinct().collect())
    first = updates.where(F.col("source_file").isin(files[: len(files) // 2]))
    apply_update_files(spark, base, first, state)
    # the second run sees every file; only the new half is applied
    merged = apply_update_files(spark, base, updates, state)
    want = duck01.execute(jobs_sql.APPLY_UPDATE_FILES_SQL).fetchall()
    assert_same_rows(to_double_sums(merged).collect(), want)
    again = apply_update_files(spark, base, updates, state)
    assert_same_rows(to_double_sums(again).collect(), want)
    ledger = spark.read.parquet(f"{state}/ledger")
    assert ledger.count() == len(files) == ledger.select("source_file").distinct().count()


def _good_lines_of_first_readable_copies(rows) -> int:
    """Good lines that a loader should keep: of each name, its first copy that opens."""
    kept = {}
    for r in sorted(rows, key=lambda r: (r["modified_at"], r["path"])):
        if r["readable"]:
            kept.setdefault(r["file_name"], r["good_lines"])
    return sum(kept.values())


def test_raw_loader_loads_each_file_once(spark, sf01):
    base = tempfile.mkdtemp(prefix="raw-")
    files = tables.feed_files(spark, sf01)
    audit = feed.feed_file_audit(spark, sf01).join(files.select("path", "modified_at"), "path").collect()
    for staging in ("s1", "s2"):
        feed.land_feed_files(spark, files, f"{base}/raw", f"{base}/q", f"{base}/{staging}")
        assert feed.raw_table(spark, f"{base}/raw").count() == _good_lines_of_first_readable_copies(audit)


def test_a_broken_load_shows_nothing_and_its_rerun_loads_all(spark, sf01, monkeypatch):
    base = tempfile.mkdtemp(prefix="raw-")
    files = tables.feed_files(spark, sf01)

    def load():
        return feed.land_feed_files(spark, files, f"{base}/raw", f"{base}/q", f"{base}/staging").count()

    def stop(*_):
        raise RuntimeError("stopped before the load was recorded")

    with monkeypatch.context() as m:
        m.setattr(feed, "record", stop)
        with pytest.raises(RuntimeError):
            load()
    assert os.path.exists(f"{base}/raw/_SUCCESS") and feed.raw_table(spark, f"{base}/raw").count() == 0
    rejected = load()
    audit = feed.feed_file_audit(spark, sf01).join(files.select("path", "modified_at"), "path").collect()
    assert feed.raw_table(spark, f"{base}/raw").count() == _good_lines_of_first_readable_copies(audit)
    assert load() == rejected == feed.quarantine_items(zip_lines(files)).count()


def test_a_log_keeps_all_records_in_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "RECORDS_PER_FOLDER", 3)
    root = str(tmp_path / "log")
    for i in range(8):
        published.record(spark.range(i, i + 1), root)
    log = published.recorded(spark, root, spark.range(1).schema)
    assert sorted(r["id"] for r in log.collect()) == list(range(8)) and len(log.inputFiles()) <= 4


def test_raw_ingest_stream_takes_retry_copies_once(spark, sf01):
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="ingest-")
    files = tables.read_table(spark, sf01, "feed_landings").orderBy("modified_at", "path").limit(40)
    audit = feed.file_audit(files, zip_lines(files)).join(files.select("path", "modified_at"), "path").collect()
    for i, r in enumerate(files.collect()):
        path = os.path.join(landing, r["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(r["content"])
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    start_raw_ingest(landing_stream(spark, landing, 15), state, trigger="available", wait=True)
    start_raw_ingest(landing_stream(spark, landing), state, trigger="available", wait=True)
    assert raw_events(spark, state).count() == _good_lines_of_first_readable_copies(audit)


def test_checks_part_clean_rows_from_failures(spark, sf01):
    out = tempfile.mkdtemp(prefix="checks-")
    rows = tables.update_events(spark, sf01)
    failed = audits.split_by_checks(rows, f"{out}/run", with_file_stamp=True)
    clean = spark.read.parquet(f"{out}/run/clean")
    assert failed.count() > 0 and failed_checks(clean, with_file_stamp=True).isEmpty()
    assert clean.count() == rows_passing_checks(rows, with_file_stamp=True).count() < rows.count()


def test_text_round_trip(spark, sf01):
    base = tempfile.mkdtemp(prefix="tsv-")
    archive = tables.archive_events(spark, sf01)
    write_event_text(archive, f"{base}/archive", ARCHIVE_FIELDS)
    back = read_archive_text(spark, f"{base}/archive").drop("source_file")
    # empty text is written as an empty field and reads back as NULL
    norm = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ARCHIVE_FIELDS]
    assert back.exceptAll(archive.select(*norm)).count() == 0
    assert archive.select(*norm).exceptAll(back).count() == 0
    updates = tables.update_events(spark, sf01)
    write_event_text(updates, f"{base}/updates", UPDATE_FIELDS)
    assert read_update_text(spark, f"{base}/updates").count() == updates.count()
