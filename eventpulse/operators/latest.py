"""Newest raw events per first-actor country, and the requests that ask for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.functions.parse import parse_int, parse_long


def latest_events(raw: DataFrame, k: int = 10, country_column: str = "Actor1Geo_CountryCode") -> DataFrame:
    """Per non-null country, its ``k`` newest raw events, ranked 1..k.

    Ordered by event date then event id, both as integers, descending, NULLs last.
    ``row_number() <= k`` is planned with a partial group limit before the shuffle, so
    each task sends at most ``k`` rows per country however hot a country is.
    """
    rows = raw.where(F.col(country_column).isNotNull()).select(
        F.col(country_column).alias("country"),
        parse_long("GLOBALEVENTID").alias("eventid"),
        parse_int("SQLDATE").alias("date"),
        F.col("Actor1Name").alias("actor_name"),
        F.col("SOURCEURL").alias("sourceurl"),
    )
    w = Window.partitionBy("country").orderBy(
        F.col("date").desc_nulls_last(), F.col("eventid").desc_nulls_last()
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select(
            "country",
            F.col("rank").cast(T.IntegerType()).alias("rank"),
            "eventid",
            "date",
            "actor_name",
            "sourceurl",
        )
    )


def latest_events_for_requests(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """For each ``output`` request, the newest events of the country it names.

    The location is matched exactly (no case change or trimming); NULL matches
    nothing. ``latest`` holds at most ``k`` rows per country, so the join side it
    gives is small; adaptive execution broadcasts it when its measured size allows.
    """
    req = requests.where(F.col("route") == F.lit("output")).select(
        "request_id", F.col("location").alias("country")
    )
    return req.join(latest, "country", "inner").select(
        "request_id", "rank", "eventid", "date", "actor_name", "sourceurl"
    )
