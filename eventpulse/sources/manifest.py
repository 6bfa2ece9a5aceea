"""The feed's "latest files" manifest: lines of ``size md5 url``; line 1 names the
newest export zip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tokens(line: Column) -> Column:
    """Tokens of a line without its trailing CR, split on runs of spaces."""
    return F.array_remove(F.split(F.regexp_replace(line, "\r$", ""), " +"), "")


def manifest_targets(manifests: DataFrame) -> DataFrame:
    """Per snapshot, the newest export file named on its first line.

    ``size`` is NULL when the first token is not digits; a first line with fewer than
    three tokens gives NULL size, md5, url and file name.
    """
    first = manifests.where(F.col("line_no") == F.lit(1)).select(
        "snapshot_id", "fetched_at", _tokens(F.col("line")).alias("_t")
    )
    full = F.size("_t") >= F.lit(3)
    size_text = F.col("_t")[0]
    url = F.when(full, F.col("_t")[2])
    return first.select(
        "snapshot_id",
        "fetched_at",
        F.when(full & size_text.rlike(r"^[0-9]+\z"), size_text.try_cast(T.LongType())).alias("size"),
        F.when(full, F.col("_t")[1]).alias("md5"),
        url.alias("url"),
        F.regexp_replace(F.element_at(F.split(url, "/"), -1), r"\.zip$", "").alias("file_name"),
    )
