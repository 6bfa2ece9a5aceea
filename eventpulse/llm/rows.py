"""Keys, sizes and order of rows, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.session import run_dir


def content_key(*columns: str) -> Column:
    """A 64-bit key of a row's values. Rows with equal values share it, and so a result."""
    parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(*parts)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def buckets_for(total: int | None, per_bucket: int) -> int:
    """Buckets that hold about ``per_bucket`` each, so that memory stays bounded."""
    return max(1, -(-int(total or 0) // per_bucket))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back: it is computed once, and
    survives lost executors."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], into: str, name: str) -> DataFrame:
    """Number rows from 0 in the given order, without gathering them in one task.

    Rows are range-partitioned and sorted, stored once, and each range's numbers start
    after the rows of the ranges before it (one small count per range).
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", 33)
    counts = sorted(kept.groupBy(part.alias("part")).count().collect())
    starts, so_far = {}, 0
    for r in counts:
        starts[r["part"]] = so_far
        so_far += r["count"]
    if not starts:
        return kept.withColumn(into, F.lit(0).cast("long")).drop("_at")
    start = df.sparkSession.createDataFrame(list(starts.items()), "_part long, _start long")
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        kept.withColumn("_part", part.cast("long"))
        .join(F.broadcast(start), "_part")  # one row per range
        .withColumn(into, F.col("_start") + within)
        .drop("_at", "_part", "_start")
    )
