"""Data-quality audits of the event tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.functions.parse import (
    parse_decimal,
    parse_int,
    region_hyphenated,
    state_of_region,
)
from eventpulse.functions.urls import url_domain
from eventpulse.operators.history import repeated_ids
from eventpulse.schemas import ARCHIVE_FIELDS


def content_digest(fields: list[str]) -> Column:
    """SHA-256 of a row's fields, as 32 bytes. ``to_json`` omits NULL fields by name, so
    the encoding is unambiguous and two rows share a digest only when equal field by
    field (NULLs equal to each other)."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f) for f in fields])), 256))


def duplicate_events(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Event ids with more than one row across both tables, with row counts per table
    and the number of distinct versions of the 58 archive fields.

    A first pass over the ids alone finds those that repeat, and only their rows are
    digested. These are reduced to (id, content digest) before the shuffle, so the data
    moved is a few dozen bytes per row rather than whole rows; partial aggregation then
    merges exact copies inside each task. Both tables are read twice and must give the
    same rows each time, as stored tables do.
    """
    repeated, found = repeated_ids(archive.select("GLOBALEVENTID").unionByName(updates.select("GLOBALEVENTID")))

    def tagged(df: DataFrame, in_archive: int) -> DataFrame:
        return df.join(repeated, found, "left_semi").select(
            "GLOBALEVENTID",
            F.lit(in_archive).alias("a"),
            F.lit(1 - in_archive).alias("u"),
            content_digest(ARCHIVE_FIELDS).alias("digest"),
        )

    versions = tagged(archive, 1).unionByName(tagged(updates, 0)).groupBy(
        "GLOBALEVENTID", "digest"
    ).agg(F.sum("a").alias("a"), F.sum("u").alias("u"))
    return versions.groupBy("GLOBALEVENTID").agg(
        F.sum("a").cast(T.LongType()).alias("archive_rows"),
        F.sum("u").cast(T.LongType()).alias("update_rows"),
        F.count(F.lit(1)).cast(T.LongType()).alias("versions"),
    ).where(F.col("archive_rows") + F.col("update_rows") > F.lit(1))


def late_event_lag(updates: DataFrame) -> DataFrame:
    """Update rows by the file's month and how many months earlier the event's month is."""
    em = parse_int("MonthYear")
    fm = parse_int(F.substring("source_file", 1, 6))
    lag = (F.floor(fm / 100) - F.floor(em / 100)) * 12 + (fm % 100 - em % 100)
    return updates.where(em.isNotNull()).select(
        fm.alias("file_month"), lag.cast(T.IntegerType()).alias("lag_months")
    ).groupBy("file_month", "lag_months").agg(F.count(F.lit(1)).alias("rows"))


def _domain_rows(archive: DataFrame, updates: DataFrame) -> DataFrame:
    cols = ["GLOBALEVENTID", "SOURCEURL", "DATEADDED"]
    rows = archive.select(*cols).unionByName(updates.select(*cols))
    return rows.where(F.col("SOURCEURL").contains("://")).select(
        parse_int(F.substring("DATEADDED", 1, 4)).alias("year"),
        url_domain("SOURCEURL").alias("domain"),
        "GLOBALEVENTID",
    )


def source_domain_counts(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Per publication year and news domain: event lines and distinct events."""
    return _domain_rows(archive, updates).groupBy("year", "domain").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("GLOBALEVENTID").alias("events"),
    )


def top_source_domains(archive: DataFrame, updates: DataFrame, share: float = 0.009) -> DataFrame:
    """Per publication year, the domains contributing more than ``share`` of its lines.

    Counts are exact: the per-domain counts are combined inside each task before the
    shuffle, so the data moved is one row per domain and task, smaller than any sketch
    that would give the same guarantee. The year totals are joined back (one row per
    year) instead of a window over a whole year's domains.
    """
    counts = _domain_rows(archive, updates).groupBy("year", "domain").agg(
        F.count(F.lit(1)).alias("rows_estimate"))
    totals = counts.groupBy(F.col("year").alias("_year")).agg(
        F.sum("rows_estimate").alias("_n"))
    return counts.join(totals, F.col("year").eqNullSafe(F.col("_year"))).where(
        F.col("rows_estimate") > F.col("_n") * F.lit(share)
    ).select("year", "domain", "rows_estimate")


def region_codes(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Each distinct non-null action region code, hyphenated and with its state part."""
    c = "ActionGeo_ADM1Code"
    codes = archive.select(c).unionByName(updates.select(c)).where(F.col(c).isNotNull()).distinct()
    return codes.select(
        F.col(c).alias("code"),
        region_hyphenated(c).alias("formatted"),
        state_of_region(c).alias("state"),
    )


def is_calendar_date(c: Column) -> Column:
    d = F.try_to_date(c, "yyyyMMdd")
    return c.rlike(r"^[0-9]{8}\z") & d.isNotNull() & (F.date_format(d, "yyyyMMdd") == c)


def row_checks(df: DataFrame, with_file_stamp: bool = False) -> list[tuple[str, Column, Column]]:
    """The field checks of an event row as ``(field, ok, value)``; NULL ok fails."""
    gid, sqldate = F.col("GLOBALEVENTID"), F.col("SQLDATE")
    score = F.col("GoldsteinScale")
    checks = [
        ("GLOBALEVENTID", gid.rlike(r"^[0-9]+\z") & gid.try_cast(T.LongType()).isNotNull(), gid),
        ("SQLDATE", is_calendar_date(sqldate), sqldate),
        ("MonthYear", F.col("MonthYear") == F.substring(sqldate, 1, 6), F.col("MonthYear")),
        ("Year", F.col("Year") == F.substring(sqldate, 1, 4), F.col("Year")),
        ("GoldsteinScale", score.isNull() | parse_decimal(score).isNotNull(), score),
    ]
    if with_file_stamp:
        checks.append(
            ("DATEADDED", F.col("DATEADDED") == F.substring("source_file", 1, 14), F.col("DATEADDED"))
        )
    return checks


def failed_checks(df: DataFrame, with_file_stamp: bool = False) -> DataFrame:
    """One row per failed check of each input row: id, file, field and raw value.

    All checks run in one pass; each row emits only its failures.
    """
    checks = row_checks(df, with_file_stamp)
    results = F.array(*[
        F.struct(
            F.coalesce(ok, F.lit(False)).alias("ok"),
            F.lit(field).alias("field"),
            value.cast(T.StringType()).alias("value"),
        )
        for field, ok, value in checks
    ])
    failed = F.filter(results, lambda r: ~r["ok"])
    return df.select("GLOBALEVENTID", "source_file", F.explode(failed).alias("_f")).select(
        "GLOBALEVENTID", "source_file", F.col("_f.field").alias("field"), F.col("_f.value").alias("value")
    )


def rows_passing_checks(df: DataFrame, with_file_stamp: bool = False) -> DataFrame:
    """Input rows that pass every check, unchanged."""
    ok = F.lit(True)
    for _, cond, _ in row_checks(df, with_file_stamp):
        ok = ok & F.coalesce(cond, F.lit(False))
    return df.where(ok)


def glob_regex(pattern: str) -> str:
    """A whole-name glob (``*``, ``?``, ``[...]``, ``[!...]``) as an anchored regex."""
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 2)
            if j < 0:
                out.append(r"\[")
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
        i += 1
    out.append(r"\z")
    return "".join(out)


def select_files(df: DataFrame, pattern: str, column: str = "source_file") -> DataFrame:
    """Rows whose file name matches a glob, case-sensitive, whole name.

    A plain prefix glob such as ``2013*`` becomes ``startswith`` so that Parquet can
    skip row groups by their statistics.
    """
    c = F.col(column)
    body = pattern[:-1]
    if pattern.endswith("*") and not any(ch in body for ch in "*?["):
        return df.where(c.startswith(body))
    return df.where(c.rlike(glob_regex(pattern)))
