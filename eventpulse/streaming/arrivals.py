"""Arrival audit of update files: rows, stamp, landing delay and out-of-order landings.

The stream's state has each file's row count and earliest landing time; the audit is
derived from it (one row per file, not per event).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventpulse.streaming.common import FIFTEEN_MINUTES
from eventpulse.streaming.state import keep_state, read_state

FILE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
])


def per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))


def arrival_audit(files: DataFrame) -> DataFrame:
    """Per file: stamp, first landing, rows, delay and whether it landed after a file
    with a later stamp.

    "Some file with a later stamp landed earlier" is a running maximum of stamps in
    landing order. It is computed in two bounded steps: a running maximum over days
    (one row per calendar day) and, within each day, over that day's files.
    """
    f = files.withColumn("stamp", F.try_to_timestamp(F.substring("source_file", 1, 14),
                                                 F.lit("yyyyMMddHHmmss")))
    f = f.withColumn("_day", F.to_date("landed_at")).withColumn("_t", F.unix_micros("landed_at"))
    days = f.groupBy("_day").agg(F.max("stamp").alias("_day_max"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_prev_days_max", F.max("_day_max").over(before)).drop("_day_max")
    same_day = Window.partitionBy("_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    f = f.join(days, "_day", "left").withColumn("_earlier_max", F.max("stamp").over(same_day))
    latest_before = F.greatest("_prev_days_max", "_earlier_max")
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("stamp")) / F.lit(1_000_000))
    return f.select(
        "source_file",
        "stamp",
        "landed_at",
        F.col("rows").cast(T.LongType()).alias("rows"),
        delay.cast(T.LongType()).alias("delay_seconds"),
        F.coalesce(latest_before > F.col("stamp"), F.lit(False)).alias("out_of_order"),
    )


def start_arrival_audit(updates: DataFrame, state_dir: str, trigger: str = FIFTEEN_MINUTES,
                        wait: bool = False) -> StreamingQuery:
    return keep_state(per_file(updates), f"{state_dir}/checkpoint/files", trigger, wait)


def current_arrivals(spark: SparkSession, state_dir: str) -> DataFrame:
    return arrival_audit(read_state(
        spark, f"{state_dir}/checkpoint/files", {"landed_at": "value.min", "rows": "value.count"}, FILE_SCHEMA))
