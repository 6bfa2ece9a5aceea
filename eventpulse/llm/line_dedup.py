"""Removal of repeated passages by overlapping windows of three parts.

A part is a sentence, or a piece of ``PART_WORDS`` words of a long one; it never goes
beyond its line. Every three neighbouring parts of a text form a window, so a
passage is found wherever it lies within longer lines. The first occurrence of a window, by
document id and then position, stays; the parts that later occurrences cover go. A later
occurrence that overlaps the first in the same text only loses the parts beyond it.

Parts are compared without outer white space, and blank lines belong to no window. A text
of one or two parts is one window of its own. A null text stays null; rows equal in id and
text are one document; null ids come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import content_key, free_name

WINDOW_PARTS = 3
PART_WORDS = 16
LONG_PART = 100  # characters from which a sentence is cut into pieces
CLOSING = r"""["'”’»)\]」』]*+"""
SENTENCE = rf"(?!\z)[^.!?]*+(?:[.!?]++{CLOSING}(?=\S)[^.!?]*+)*+(?:[.!?]++{CLOSING})?+\s*+"
# Stops that no space follows. The wider classes take three times as long.
WIDE_STOPS = "。！？"
WIDE_SENTENCE = (
    rf"(?!\z)[^.!?。！？]*+(?:[.!?]++{CLOSING}(?=[^\s。！？])[^.!?。！？]*+)*+(?:[.!?。！？]++{CLOSING})?+\s*+")
PIECE = r"(?: *+[^ ]++){1,%d}+ *+| ++" % PART_WORDS


def _found(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _line_parts(line: Column) -> Column:
    wide = F.lit(False)
    for stop in WIDE_STOPS:
        wide = wide | line.contains(stop)
    sentences = F.when(line == "", F.array(line)).when(wide, _found(line, WIDE_SENTENCE)).otherwise(_found(line, SENTENCE))
    return F.flatten(F.transform(sentences, lambda part: F.when(
        F.length(part) >= LONG_PART, _found(part, PIECE)).otherwise(F.array(part))))


def _parts(text: str = "text") -> Column:
    """The parts of a text in order, with the number of their line."""
    return F.flatten(F.transform(F.split(text, "\n", -1), lambda line, n: F.transform(
        _line_parts(line), lambda part: F.struct(n.alias("line"), part.alias("part")))))


def _full(part: Column) -> Column:
    return F.trim(part) != ""


def _without(gone: Column) -> Column:
    """``text`` without the parts numbered in ``gone``, and how many lines lost some."""
    def joined(left: Column) -> Column:
        return F.array_join(F.transform(left, lambda x, i: F.concat(
            F.when((i > 0) & (F.get(left, i - 1)["line"] != x["line"]), "\n").otherwise(""), x["part"])), "")

    def cut(parts: Column) -> Column:
        lost = F.filter(F.transform(gone, lambda i: F.get(parts, i)), lambda x: _full(x["part"]))
        blank = F.filter(gone, lambda i: ~_full(F.get(parts, i)["part"]))
        left = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.array_except(gone, blank)),
            lambda i: F.get(parts, i))
        return F.struct(
            F.transform(F.array(left), joined)[0].alias("text"),
            F.size(F.array_distinct(F.transform(lost, lambda x: x["line"]))).cast("long").alias("lines"))

    return F.transform(F.array(_parts()), cut)[0]  # a lambda's argument is computed once


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_PARTS) -> DataFrame:
    """The documents with cleaned ``text``, ``n_lines`` and ``n_removed`` (lines that lost
    all or some of their text)."""
    docs = docs.drop("n_lines", "n_removed")
    key, gone, cut = (free_name(docs, c) for c in ("_key", "_gone", "_cut"))
    docs = docs.withColumn(key, content_key("doc_id", "text"))
    hashed = F.filter(
        F.transform(_parts(), lambda x, i: F.struct(
            i.alias("at"), F.xxhash64(F.trim(x["part"])).alias("h"), _full(x["part"]).alias("full"))),
        lambda x: x["full"])

    def windows_of(parts: Column) -> Column:
        last = F.greatest(F.size(parts) - window + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(
            F.xxhash64(F.slice(parts, i, F.lit(window))["h"]).alias("window"),
            F.get(parts, i - 1)["at"].alias("start"),
            F.get(parts, F.least(i + window - 1, F.size(parts)) - 1)["at"].alias("end")))

    windows = (
        docs.select(F.col(key).alias("_key"), "doc_id", F.explode(F.transform(F.array(hashed), windows_of)[0]).alias("w"))
        .where(F.col("w.start").isNotNull())
        .select("_key", "doc_id", "w.*")
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key", "start", "end")
    repeated = (
        windows.groupBy("window")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("window", "first._key", "first.start", "first.end")
        .toDF("window", "first_key", "first_start", "first_end")
    )
    own = F.col("_key") == F.col("first_key")
    removed = (
        windows.drop("doc_id").join(repeated, "window")
        .where(~own | (F.col("start") != F.col("first_start")))
        .select("_key", F.sequence(
            F.when(own, F.greatest("start", F.col("first_end") + 1)).otherwise(F.col("start")), "end").alias("covered"))
        .groupBy(F.col("_key").alias(key)).agg(F.array_distinct(F.flatten(F.collect_set("covered"))).alias(gone))
    )
    return (
        docs.join(removed, key, "left")
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(
            F.size(F.filter(F.split("text", "\n", -1), _full))).cast("long"))
        .withColumn(cut, F.when(F.col(gone).isNotNull(), _without(F.col(gone))))
        .withColumn("n_removed", F.coalesce(F.col(cut)["lines"], F.lit(0).cast("long")))
        .withColumn("text", F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.col(cut)["text"]))
        .drop(key, gone, cut)
    )
