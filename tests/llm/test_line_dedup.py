"""Removal of repeated passages of three lines or sentences."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventpulse.llm.line_dedup import _parts, remove_repeated_lines
from tests.llm.helpers import ODD_ROWS, documents


def cleaned(spark, rows):
    return {r["doc_id"]: r for r in remove_repeated_lines(documents(spark, rows)).collect()}


def test_later_copies_of_a_passage_go_and_the_rest_stays(spark):
    passage = "p1\np2\n\np3 \np4"
    got = cleaned(spark, [(1, f"a\n{passage}\nb"), (2, f"c\nd\n{passage}\ne"), (3, "p1\np2\nx"), (4, f"{passage}")])
    assert got[1]["text"] == f"a\n{passage}\nb" and got[1]["n_removed"] == 0
    assert got[2]["text"] == "c\nd\n\ne" and got[2]["n_removed"] == 4
    assert got[3]["text"] == "p1\np2\nx"
    assert got[4]["text"] == "" and got[4]["n_lines"] == 4


def test_repeats_within_a_text(spark):
    got = cleaned(spark, [(1, "x\n" * 7 + "end"), (2, "a\nb\nc\nd\na\nb\nc"), (3, "u\nv"), (4, "u\nv")])
    assert got[1]["text"] == "x\nx\nx\nend"
    assert got[2]["text"] == "a\nb\nc\nd"
    assert (got[3]["text"], got[4]["text"]) == ("u\nv", "")


def test_passages_within_longer_lines(spark):
    passage = "The mill stood by the river. Nobody had worked there for years! Its wheel was \"gone.\""
    run = "and " * 60
    got = cleaned(spark, [
        (1, f"One start. {passage} One end.\nlast"), (2, f"first\nOther words here. {passage} Other end.\nlast"),
        (3, f"{run}stop"), (4, f"Some words come first. {run}go"), (5, "水很深。山很高。天很蓝。完"), (6, "看。水很深。山很高。天很蓝。好")])
    assert got[1]["text"] == f"One start. {passage} One end.\nlast" and got[1]["n_removed"] == 0
    assert got[2]["text"] == "first\nOther words here. Other end.\nlast"
    assert (got[2]["n_lines"], got[2]["n_removed"]) == (3, 1)
    assert got[4]["text"].count("and") < 16 and got[4]["text"].startswith("Some words come first. ")
    assert got[6]["text"] == "看。好"


def test_parts_make_up_the_text(spark):
    texts = ["", "\n", " . a.b c!? d\n\n..x", " " * 150, "w " * 150 + "\t", "。a。 b.。c! 」\u2028\r\n!", "é.\u0085"]
    rows = documents(spark, enumerate(texts)).select("text", _parts().alias("parts")).collect()
    for r in rows:
        lines = r["text"].split("\n")
        assert ["".join(p["part"] for p in r["parts"] if p["line"] == i) for i in range(len(lines))] == lines


def test_odd_rows(spark):
    rows = remove_repeated_lines(documents(spark, ODD_ROWS)).collect()
    assert len(rows) == len(ODD_ROWS)
    assert [r["text"] for r in rows if r["doc_id"] == 1] == [None]
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_input_columns_named_like_its_own_stay(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a b c")]).withColumns({c: F.col("doc_id") for c in ("_key", "_gone", "_cut")})
    rows = remove_repeated_lines(docs).collect()
    assert all(r[c] == r["doc_id"] for r in rows for c in ("_key", "_gone", "_cut")) and len(rows) == 2
