"""The jobs that explain scores give the same rows as DuckDB, on clean and on odd tables."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from eventpulse.operators import history
from eventpulse.operators.history import latest_versions
from eventpulse.plans import insights, insights_sql, jobs
from eventpulse.plans.published import kept_current, latest_version, publish, versions
from eventpulse.schemas import ARCHIVE_FIELDS, ARCHIVE_SCHEMA
from tests.conftest import assert_same_rows, data_root, duck_views

NAMES = ["consolidate_event_history", "top_stories_by_state", "supporters_and_challengers", "explain_score_changes",
         "conflict_alerts", "event_follow_ups", "local_conflict_map", "publish_state_pages"]


def plain(rows):
    """Structs as tuples, so that both engines' rows compare."""
    def value(v):
        if isinstance(v, dict):
            v = tuple(v.values())
        return tuple(map(value, v)) if isinstance(v, list | tuple) else v

    return [tuple(map(value, r)) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, tables, name):
    folder, duck = tables
    got = getattr(insights, name)(spark, folder).collect()
    want = duck.execute(getattr(insights_sql, name.upper() + "_SQL")).fetchall()
    if name != "conflict_alerts":
        assert want
    assert_same_rows(plain(got), plain(want))


def event(**given):
    return tuple(({f: None for f in ARCHIVE_FIELDS} | given)[f] for f in ARCHIVE_FIELDS)


def test_history_takes_one_whole_row_whatever_the_order(spark):
    rows = [
        event(GLOBALEVENTID="1", DATEADDED="20150101", Year="2015", SOURCEURL="u"),
        event(GLOBALEVENTID="1", DATEADDED="20150101000000", Year=None, SOURCEURL="z"),  # the same moment, fewer fields
        event(GLOBALEVENTID="1", DATEADDED="20141231235959", Year="9999", SOURCEURL="z"),
        event(GLOBALEVENTID="2", DATEADDED=None), event(GLOBALEVENTID="2", DATEADDED=""),
        event(GLOBALEVENTID="3", DATEADDED="20150101", Year="é"), event(GLOBALEVENTID="3", DATEADDED="20150101", Year="z"),
    ]
    results = set()
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows + rows[:seed], ARCHIVE_SCHEMA).repartition(4)
        got = {r["GLOBALEVENTID"]: r for r in latest_versions(df.limit(4), df.limit(0), df).collect()}
        assert (got["1"]["Year"], got["1"]["SOURCEURL"]) == ("2015", "u")
        assert got["2"]["DATEADDED"] == "" and got["3"]["Year"] == "é" and len(got) == 3
        results.add(repr(sorted(got.items())))
    assert len(results) == 1


def test_history_shuffles_only_events_that_repeat(spark):
    ids = [str(i) for i in range(500)]
    rows = [event(GLOBALEVENTID=i, DATEADDED="20150101") for i in [*ids, "again"]]
    newer = spark.createDataFrame([event(GLOBALEVENTID="again", DATEADDED="20150102")], ARCHIVE_SCHEMA)
    got = latest_versions(spark.createDataFrame(rows, ARCHIVE_SCHEMA), newer).collect()
    # Rows that no shuffle has moved keep their order.
    assert [r["GLOBALEVENTID"] for r in got] == [*ids, "again"] and got[-1]["DATEADDED"] == "20150102"


def test_history_is_the_same_when_ids_share_slots(spark, monkeypatch):
    monkeypatch.setattr(history, "SLOTS", 64)
    rows = [event(GLOBALEVENTID=str(i), DATEADDED=f"2015010{n}") for i in range(300) for n in range(1, 3 if i % 10 == 0 else 2)]
    rows += [event(GLOBALEVENTID=None, DATEADDED=d) for d in ("2014", "2016")]
    got = [(r["GLOBALEVENTID"], r["DATEADDED"]) for r in latest_versions(spark.createDataFrame(rows, ARCHIVE_SCHEMA)).collect()]
    want = {(str(i), "20150102" if i % 10 == 0 else "20150101") for i in range(300)} | {(None, "2016")}
    assert len(got) == len(want) and set(got) == want


def test_points_add_up_to_the_impact_score(spark, sf01):
    scores = {(r["action_state"], r["actor_type"], r["month_year"]): r["impact_score"]
              for r in jobs.monthly_impact_scores(spark, sf01).collect()}
    changes = insights.explain_score_changes(spark, sf01).groupBy("action_state", "actor_type", "month_year").agg(
        F.sum("points").alias("points")).collect()
    assert changes and all(r["points"] == pytest.approx(scores[tuple(r)[:3]]) for r in changes)


def test_a_published_folder_shows_one_version(spark, tmp_path):
    root = str(tmp_path / "table")
    for n in (1, 2, 3):
        path = publish(spark.range(n), root)
        assert latest_version(spark, root) == path and len(versions(spark, root)) == 1
        assert spark.read.parquet(root).count() == n


def test_a_stored_table_is_rebuilt_after_its_files_change(spark, tmp_path):
    source, root, built = str(tmp_path / "in"), str(tmp_path / "out"), []

    def build():
        built.append(1)
        return spark.read.parquet(source).agg(F.sum("id").alias("total"))

    spark.range(5).write.parquet(source)
    for _ in range(3):
        assert kept_current(spark, root, [source], build).first()["total"] == 10
    assert len(built) == 1
    spark.range(100, 101).write.mode("append").parquet(source)
    assert kept_current(spark, root, [source], build).first()["total"] == 110 and len(built) == 2


def test_archive_lines_are_never_cut_or_filled(spark, tmp_path):
    good = [f'"{i}\\ ' if i % 3 else "" for i in range(58)]
    folder = tmp_path / "text"
    folder.mkdir()
    lines = ["\t".join(good), "\t".join(good[:57]), "\t".join([*good, "more"]), "\t".join(["é" * 9000, *good[1:]])]
    (folder / "201301.csv").write_text("\n".join(lines[:2]) + "\n", encoding="utf-8")
    (folder / "201302.csv").write_bytes(("\r\n".join(lines[2:]) + "\r\n").encode())
    got = insights.load_archive(spark, str(folder), str(tmp_path / "out")).collect()
    assert sorted((r["source_file"], r["GLOBALEVENTID"]) for r in got) == [("201301.csv", None), ("201302.csv", "é" * 9000)]
    assert all([r[f] or "" for f in ARCHIVE_FIELDS[1:]] == good[1:] for r in got)
    rejected = spark.read.parquet(latest_version(spark, f"{tmp_path}/out/rejected"))
    assert sorted(len(r["line"].split("\t")) for r in rejected.collect()) == [57, 59]


@pytest.mark.parametrize("lines", [[], [58, 58], [58, 57], [60]])
def test_archive_files_are_read_again_only_for_rejected_lines(spark, tmp_path, monkeypatch, lines):
    folder, out, read = tmp_path / "text", str(tmp_path / "out"), {}
    folder.mkdir()
    (folder / "201301.csv").write_text("".join("\t".join("x" * n) + "\n" for n in lines))
    monkeypatch.setattr(insights, "publish", lambda df, root: read.update({root: len(df.inputFiles())}) or publish(df, root))
    rejected = [n for n in lines if n != 58]
    for _ in range(2):  # the second load replaces the first
        assert insights.load_archive(spark, str(folder), out).count() == len(lines) - len(rejected)
        stored = spark.read.parquet(latest_version(spark, f"{out}/rejected"))
        assert stored.columns == ["source_file", "line"] and stored.count() == len(rejected)
    assert read == {f"{out}/events": 1, f"{out}/rejected": len(rejected)}


def test_each_state_has_one_json_document(spark, sf01):
    pages = insights.publish_state_pages(spark, sf01)
    root = jobs.shared_table(spark, "state_pages", sf01)
    files = spark.read.text(latest_version(spark, root), wholetext=True).collect()
    assert sorted(json.loads(f["value"])["action_state"] for f in files) == sorted(r["action_state"] for r in pages.collect())
