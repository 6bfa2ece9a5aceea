"""One history of events: the last published version of each, from archive and updates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.schemas import ARCHIVE_FIELDS

SLOTS = 1 << 26


def latest_versions(*tables: DataFrame) -> DataFrame:
    """One whole row per event id: the 58 archive fields of the row published last.

    ``DATEADDED`` says when: a day counts as its midnight. Of rows published together, the
    one whose fields come last wins, compared one by one in order, a null before any text.
    So neither the order of the rows nor repeats change the result.

    A first pass over the ids alone finds those that repeat. All other rows are taken as they
    are, without a shuffle. Of the rest, each task first keeps its own last version, so only
    one row per id and task is shuffled. The tables are read several times and must give the
    same rows each time, as stored tables do.
    """
    rows = reduce(DataFrame.unionByName, [t.select(*ARCHIVE_FIELDS) for t in tables])
    repeated, found = repeated_ids(rows)
    return rows.join(repeated, found, "left_anti").unionByName(_last(rows.join(repeated, found, "left_semi")))


def repeated_ids(rows: DataFrame) -> tuple[DataFrame, Column]:
    """A small table to join rows with, and the condition that finds those whose event id repeats.

    It also finds a few rows whose id occurs once.
    """
    repeated = F.broadcast(_repeated_slots(rows))
    slot = _slot(F.xxhash64("GLOBALEVENTID"))
    return repeated, (F.shiftright(slot, 6) == repeated["_word"]) & (F.getbit(repeated["_bits"], slot % 64) == 1)


def _slot(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(SLOTS))


def _repeated_slots(rows: DataFrame) -> DataFrame:
    """The slots of all ids that repeat, as words of 64 bits: a million words at most, however many rows there are.

    An id that occurs once may share a slot with one that repeats. It is then compared with no other row.
    """
    repeated = rows.groupBy(F.xxhash64("GLOBALEVENTID").alias("_hash")).count().where("count > 1")
    slots = repeated.select(_slot(F.col("_hash")).alias("_slot")).withColumn("_word", F.shiftright("_slot", 6))
    # Dealt out before they are put together, so that no task holds ids and words at once.
    return slots.repartition("_word").groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits"))


def _last(rows: DataFrame) -> DataFrame:
    published = F.rpad(F.coalesce("DATEADDED", F.lit("")), 14, "0")
    published = F.when(F.length("DATEADDED") > 14, F.col("DATEADDED")).otherwise(published)
    version = F.struct(published.alias("published"), F.struct(*ARCHIVE_FIELDS).alias("event"))
    return rows.groupBy(F.col("GLOBALEVENTID").alias("_id")).agg(F.max(version).alias("last")).select("last.event.*")
