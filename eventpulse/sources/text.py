"""Headerless tab-separated event files: the archive (58 fields) and landed update
files (61 fields).

The layout is an explicit argument: a 61-field line read under the 58-field layout is
silently cut short, putting the wrong data in the place columns. Quoting is off by
default, because a field that opens with a lone ``"`` would otherwise swallow the
following tabs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.schemas import ARCHIVE_SCHEMA, UPDATE_FIELDS, UPDATE_SCHEMA


def read_event_text(spark: SparkSession, paths: str | list[str], schema=ARCHIVE_SCHEMA,
                    quote: bool = False, glob: str | None = None) -> DataFrame:
    """Event lines under a fixed layout, with the name of the file each came from."""
    reader = spark.read.schema(schema).option("sep", "\t").option("header", "false")
    reader = reader.option("mode", "PERMISSIVE")
    if not quote:
        reader = reader.option("quote", "")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_archive_text(spark: SparkSession, paths, **kw) -> DataFrame:
    return read_event_text(spark, paths, ARCHIVE_SCHEMA, **kw)


def read_update_text(spark: SparkSession, paths, **kw) -> DataFrame:
    return read_event_text(spark, paths, UPDATE_SCHEMA, **kw)


def write_event_text(df: DataFrame, path: str, fields: list[str]) -> None:
    """Write rows as headerless tab-separated text; NULL and empty text both become an
    empty field (which reads back as NULL), other values are written verbatim."""
    (
        df.select(*fields).write
        .option("sep", "\t")
        .option("quote", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def parse_update_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Decoded 61-field lines -> the update layout; an empty field becomes NULL."""
    parts = F.split(F.col(line_col), "\t", -1)
    cols = [
        F.when(parts[i] != F.lit(""), parts[i]).alias(name)
        for i, name in enumerate(UPDATE_FIELDS)
    ]
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, *cols)


def archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of archive text files as they are: ``source_file, line, fields``.

    ``fields`` has the 58 fields by position, an empty one as NULL; it is NULL for a line of
    more or fewer, which is never cut or filled up. Files written per source have its name as
    a ``source_file=`` folder; others give their own.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    if "source_file" not in lines.columns:
        lines = lines.withColumn("source_file", F.col("_metadata.file_name"))
    line = F.regexp_replace("value", r"\r\z", "")
    parts = F.split(line, "\t", -1)
    fields = F.when(F.size(parts) == len(ARCHIVE_SCHEMA), F.transform(parts, lambda f: F.nullif(f, F.lit(""))))
    return lines.select(F.col("source_file").cast("string").alias("source_file"), line.alias("line"), fields.alias("fields"))
