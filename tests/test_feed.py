"""Zipped update files: the cluster reader against a plain single-process reading."""

from __future__ import annotations

import io
import tempfile
import zipfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from eventpulse.plans import feed
from eventpulse.schemas import UPDATE_ROW_SCHEMA
from eventpulse.sources.zipped import zip_lines


def _brute_force_lines(data_dir):
    rows, bad_zips = [], []
    t = pq.read_table(f"{data_dir}/feed_files.parquet", columns=["path", "content"]).to_pylist()
    for r in t:
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                members = [(i.filename, zf.read(i)) for i in zf.infolist()]
        except Exception:
            bad_zips.append(r["path"])
            continue
        for name, data in members:
            text_lines = data.split(b"\n")
            if text_lines[-1] == b"":
                text_lines = text_lines[:-1]
            for no, raw in enumerate(text_lines, 1):
                raw = raw[:-1] if raw.endswith(b"\r") else raw
                try:
                    line = raw.decode("utf-8")
                except UnicodeDecodeError:
                    line = None
                rows.append((r["path"], name, no, line))
    return rows, bad_zips


def test_scan_zipped_updates_matches_brute_force(spark, sf01):
    want, _ = _brute_force_lines(sf01)
    got = [tuple(r) for r in feed.scan_zipped_updates(spark, sf01).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_quarantine_reasons(spark, sf01):
    lines, bad_zips = _brute_force_lines(sf01)
    want = {(p, None, "unreadable_zip", None) for p in bad_zips}
    for p, _, no, line in lines:
        if line is None:
            want.add((p, no, "not_utf8", None))
        elif line.count("\t") + 1 != 61:
            want.add((p, no, "field_count", line.count("\t") + 1))
    got = {tuple(r) for r in feed.quarantine_feed_lines(spark, sf01).collect()}
    assert got == want


def test_feed_file_audit_counts(spark, sf01):
    lines, bad_zips = _brute_force_lines(sf01)
    audit = {r["path"]: r for r in feed.feed_file_audit(spark, sf01).collect()}
    for path in bad_zips:
        assert not audit[path]["readable"] and audit[path]["lines"] == 0
    for path, row in audit.items():
        mine = [ln for p, _, _, ln in lines if p == path]
        good = [ln for ln in mine if ln is not None and ln.count("\t") == 60]
        assert row["lines"] == len(mine)
        assert row["good_lines"] == len(good)
        assert row["bad_lines"] == len(mine) - len(good)
    names = {}
    for path, row in sorted(audit.items()):
        names.setdefault(row["file_name"], []).append(row["is_repeat"])
    for flags in names.values():
        assert flags.count(False) == 1


def test_zip_reader_odd_inputs(spark):
    """Made-up zips: CRLF ends, a Latin-1 line, no final newline, and junk bytes."""
    def z(data: bytes) -> bytes:
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("a.export.CSV", data)
        return buf.getvalue()

    files = spark.createDataFrame(
        [("p1", z(b"x\ty\r\n\r\ncaf\xe9\nlast")), ("p2", b"PK\x03\x04broken"), ("p3", z(b""))],
        "path string, content binary",
    )
    got = sorted((tuple(r) for r in zip_lines(files).select(
        "path", "line_no", "line", "field_count", "readable").collect()), key=str)
    assert got == sorted([
        ("p1", 1, "x\ty", 2, True),
        ("p1", 2, "", 1, True),
        ("p1", 3, None, None, True),
        ("p1", 4, "last", 1, True),
        ("p2", None, None, None, False),
        ("p3", None, None, None, True),
    ], key=str)


def _zip(*lines: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("member.CSV", "".join(f"{line}\n" for line in lines))
    return buf.getvalue()


def _line(event: int) -> str:
    return "\t".join([str(event), "20200105", "202001", *["x"] * 58])


@pytest.fixture()
def load(spark):
    """Loads made-up zips, given as (path, minute of landing, bytes), into one raw table."""
    base = tempfile.mkdtemp(prefix="loader-")

    def run(*copies):
        files = spark.createDataFrame(
            [(p, datetime(2020, 1, 5, 0, m), c) for p, m, c in copies],
            "path string, modified_at timestamp, content binary")
        found = feed.land_feed_files(spark, files, f"{base}/raw", f"{base}/quarantine", f"{base}/staging")
        raw = feed.raw_table(spark, f"{base}/raw")
        assert raw.schema == UPDATE_ROW_SCHEMA
        return (sorted((r["GLOBALEVENTID"], r["MonthYear"], r["source_file"]) for r in raw.collect()),
                sorted((r["path"], r["reason"]) for r in found.collect()))

    return run


def test_loader_takes_the_first_copy_that_opens(load):
    good = _zip(_line(1), _line(2), "short")
    rows = [("1", "202001", "a.CSV"), ("2", "202001", "a.CSV")]
    bad = [("first/a.CSV.zip", "unreadable_zip"), ("retry/a.CSV.zip", "field_count")]
    copies = [("first/a.CSV.zip", 1, good[:40]), ("retry/a.CSV.zip", 2, good)]
    assert load(*copies) == (rows, bad)
    assert load(*copies) == (rows, bad)  # a rerun adds nothing
    assert load(("late/a.CSV.zip", 3, good)) == (rows, bad)  # nor does a further copy


def test_loader_goes_on_after_a_load_without_good_lines(load):
    bad = ("a.CSV.zip", "field_count")
    assert load(("a.CSV.zip", 1, _zip("short")), ("empty.CSV.zip", 1, _zip())) == ([], [bad])
    assert load(("a.CSV.zip", 1, _zip("short")), ("b.CSV.zip", 2, _zip(_line(3)))) == (
        [("3", "202001", "b.CSV")], [bad])


def test_audit_calls_an_empty_member_readable(spark):
    files = spark.createDataFrame(
        [("a.CSV.zip", datetime(2020, 1, 5), _zip())], "path string, modified_at timestamp, content binary")
    row = feed.file_audit(files, zip_lines(files)).first()
    assert (row["readable"], row["lines"], row["bad_lines"]) == (True, 0, 0)
