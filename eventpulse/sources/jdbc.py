"""The monthly summary in a relational database, over JDBC.

The database must be reachable from every executor (for example PostgreSQL); the
caller supplies the URL, table name and connection properties (user, password,
driver). Values enter the database only as bound data or pushed-down predicates,
never pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# String keys are bounded text columns in the database.
SUMMARY_COLUMN_TYPES = "action_state VARCHAR(16), actor_type VARCHAR(8)"


def write_summary(summary: DataFrame, url: str, table: str, properties: dict[str, str],
                  num_partitions: int = 8) -> None:
    """Append a summary to ``table``; errors propagate to the caller.

    Groups with a NULL year or month are not written, so the key columns are never
    NULL in the database. Sums are written as doubles. ``num_partitions`` bounds the
    number of concurrent connections.
    """
    out = summary.where(F.col("year").isNotNull() & F.col("month_year").isNotNull()).select(
        "action_state", "year", "month_year", "actor_type", "events_count",
        F.col("norm_scale").cast(T.DoubleType()).alias("norm_scale"),
    )
    (
        out.coalesce(num_partitions).write.mode("append")
        .option("createTableColumnTypes", SUMMARY_COLUMN_TYPES)
        .jdbc(url, table, properties=properties)
    )


def read_state(spark: SparkSession, url: str, table: str, state: str,
               properties: dict[str, str]) -> DataFrame:
    """Rows of one state from the database copy; the equality filter is pushed into
    the database query by the JDBC source."""
    df = spark.read.jdbc(url, table, properties=properties)
    return df.where(F.col("action_state") == F.lit(state)).select(
        "action_state",
        F.col("year").cast(T.IntegerType()),
        F.col("month_year").cast(T.IntegerType()),
        "actor_type",
        F.col("events_count").cast(T.LongType()),
        F.col("norm_scale").cast(T.DoubleType()),
    )
