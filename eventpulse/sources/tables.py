"""Readers for the feed's tables as stored in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "archive_events",
    "update_events",
    "feed_files",
    "feed_manifests",
    "report_requests",
    "role_codes",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_events")


def update_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "update_events")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def feed_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_manifests")


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


def role_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "role_codes")
