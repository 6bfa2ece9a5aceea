"""Jobs over the landed update feed: zipped files and manifest snapshots.

:func:`land_feed_files` is the raw loader: it opens every new zip on the cluster,
appends good lines to the raw event table (partitioned by month) and writes
everything that cannot be read under the 61-field layout to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpulse.plans.published import new_version, record, recorded
from eventpulse.plans.summary import read_or_empty
from eventpulse.schemas import UPDATE_FIELDS, UPDATE_ROW_SCHEMA
from eventpulse.session import run_dir
from eventpulse.sources import tables
from eventpulse.sources.manifest import manifest_targets
from eventpulse.sources.text import parse_update_lines
from eventpulse.sources.zipped import file_name_of, zip_lines

N_FIELDS = len(UPDATE_FIELDS)
LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded", T.BooleanType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("field_count", T.IntegerType()),
])


def quarantine_items(lines: DataFrame) -> DataFrame:
    """Unreadable zips, non-UTF-8 lines and lines without exactly 61 fields, each with
    a reason."""
    return lines.where(
        ~F.col("readable") | ~F.col("utf8") | (F.col("field_count") != F.lit(N_FIELDS))
    ).select(
        "path",
        "line_no",
        F.when(~F.col("readable"), F.lit("unreadable_zip"))
        .when(~F.col("utf8"), F.lit("not_utf8"))
        .otherwise(F.lit("field_count")).alias("reason"),
        F.when(F.col("readable") & F.col("utf8"), F.col("field_count")).alias("field_count"),
    )


def good_lines(lines: DataFrame) -> DataFrame:
    return lines.where(
        F.col("readable") & F.col("utf8") & (F.col("field_count") == F.lit(N_FIELDS))
    )


def file_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed copy: whether it opens, line counts, and whether it repeats an
    earlier copy of the same file name (earlier landing; ties: smaller path)."""
    per_path = lines.groupBy("path").agg(
        F.max("readable").alias("readable"),
        F.count("line_no").cast(T.IntegerType()).alias("lines"),
        F.count_if(F.col("utf8") & (F.col("field_count") == F.lit(N_FIELDS)))
        .cast(T.IntegerType()).alias("good_lines"),
    )
    meta = files.select("path", "modified_at").withColumn("file_name", file_name_of("path"))
    order = Window.partitionBy("file_name").orderBy("modified_at", "path")
    meta = meta.withColumn("is_repeat", F.row_number().over(order) > F.lit(1))
    return meta.join(per_path, "path", "left").select(
        "path",
        "file_name",
        F.coalesce("readable", F.lit(False)).alias("readable"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("good_lines", F.lit(0)).alias("good_lines"),
        (F.coalesce("lines", F.lit(0)) - F.coalesce("good_lines", F.lit(0))).alias("bad_lines"),
        "is_repeat",
    )


def _loads(spark: SparkSession, raw_path: str) -> DataFrame:
    """The file copies that finished loads have opened, and whether each was the one loaded."""
    return recorded(spark, f"{raw_path}/_loads", LOADS_SCHEMA)


def _of_finished_loads(spark: SparkSession, path: str, schema: T.StructType, raw_path: str) -> DataFrame:
    rows = read_or_empty(spark, path, T.StructType([*schema.fields, LOADS_SCHEMA["load_id"]]))
    finished = _loads(spark, raw_path).select("load_id").distinct()
    return rows.join(finished, "load_id", "left_semi").select(*schema.names)


def raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw event table in file order, all fields as text; empty before the first load.

    Only rows of finished loads count: what a broken load left behind is never seen.
    """
    return _of_finished_loads(spark, raw_path, UPDATE_ROW_SCHEMA, raw_path)


def land_feed_files(spark: SparkSession, files: DataFrame, raw_path: str,
                    quarantine_path: str, staging_path: str) -> DataFrame:
    """Load landed zips into the raw event table, quarantining what cannot be read.

    Each file name is loaded once, from its first copy that opens, and each copy is opened
    once. The decoded lines are written to a new folder under ``staging_path`` (in the shared
    folder), which both tables are filled from. A load becomes visible, in both, with its one
    record in ``raw_path/_loads``, which comes last. So a load that broke off shows nothing,
    and the next one loads its files whole. One load may run at a time. Returns the quarantine.
    """
    load_id = new_version()
    loads = _loads(spark, raw_path)
    named = files.select("path", "modified_at", file_name_of("path").alias("file_name"))
    new = named.join(loads.select("path"), "path", "left_anti").join(
        loads.where("loaded").select("file_name"), "file_name", "left_anti")
    staged_path = f"{staging_path}/{load_id}"
    zip_lines(files.join(new, "path", "left_semi")).join(new, "path").write.parquet(staged_path)
    staged = spark.read.parquet(staged_path).withColumn("load_id", F.lit(load_id))

    quarantine_items(staged).withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(quarantine_path)
    copies = staged.groupBy("path", "file_name", "modified_at").agg(F.bool_or("readable").alias("readable"))
    first = Window.partitionBy("file_name").orderBy(F.desc("readable"), "modified_at", "path")
    opened = copies.select(F.lit(load_id).alias("load_id"), "path", "file_name",
                           (F.col("readable") & (F.row_number().over(first) == 1)).alias("loaded"))
    chosen = opened.where("loaded").select("path")
    raw = parse_update_lines(good_lines(staged).join(chosen, "path", "left_semi").select(
        "load_id", "line", F.col("file_name").alias("source_file"), F.col("modified_at").alias("landed_at")))
    raw.select(*UPDATE_ROW_SCHEMA.names, "load_id").write.mode("append").partitionBy("MonthYear").parquet(raw_path)
    record(opened.select(*LOADS_SCHEMA.names), f"{raw_path}/_loads")
    return _of_finished_loads(spark, quarantine_path, QUARANTINE_SCHEMA, raw_path)


# ---------------------------------------------------------------- jobs on a data folder

def scan_zipped_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every readable landed zip, with its path, member and number."""
    lines = zip_lines(tables.feed_files(spark, data_dir))
    return lines.where(F.col("readable") & F.col("line_no").isNotNull()).select(
        "path", "member", "line_no", "line")


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    base = run_dir(spark, "land_feed_files")
    quarantine = land_feed_files(spark, tables.feed_files(spark, data_dir), f"{base}/raw",
                                 f"{base}/quarantine", f"{base}/staging")
    return raw_table(spark, f"{base}/raw"), quarantine


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed update data that cannot be read under the 61-field layout, with reasons.

    The raw loader writes these items to the quarantine table and the good lines to the
    raw table, both under the shared folder; this returns the quarantine.
    """
    return _load(spark, data_dir)[1]


def load_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw loader run on the landed files: raw table and quarantine written under
    a fresh folder of the shared folder; returns the raw table."""
    return _load(spark, data_dir)[0]


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file copy: readable, line counts and whether it is a repeat."""
    files = tables.feed_files(spark, data_dir)
    return file_audit(files, zip_lines(files))


def parse_manifest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest snapshot, the newest export file's size, md5, URL and name."""
    return manifest_targets(tables.feed_manifests(spark, data_dir))


def catch_up_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files the manifests announced that never landed anywhere."""
    targets = manifest_targets(tables.feed_manifests(spark, data_dir)).where(
        F.col("file_name").isNotNull())
    announced = targets.groupBy("file_name").agg(
        F.min_by("url", F.struct("fetched_at", "snapshot_id")).alias("url"),
        F.min("fetched_at").alias("first_listed_at"),
    )
    landed = tables.feed_files(spark, data_dir).select(file_name_of("path").alias("file_name"))
    parsed = tables.update_events(spark, data_dir).select(F.col("source_file").alias("file_name"))
    seen = landed.unionByName(parsed).distinct()
    return announced.join(seen, "file_name", "left_anti")
