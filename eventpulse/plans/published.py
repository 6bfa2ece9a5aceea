"""Tables that jobs publish in a folder: one version is visible, and it knows its inputs.

Spark's readers skip names that begin with an underscore and hold no equals sign. So a new version is written under
such a name and renamed once it is whole, and the one that it replaces takes such a name in
turn. Reading the folder itself thus gives one version, and no file is deleted.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_version() -> str:
    """A folder name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def file_system(spark: SparkSession, path: str):
    """The JVM, a Hadoop path and the file system that holds it (HDFS, S3, local...)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = file_system(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the visible versions under ``root``: one, or none before the first."""
    if not path_exists(spark, root):
        return []
    _, p, fs = file_system(spark, root)
    names = (st.getPath().getName() for st in fs.listStatus(p))
    return sorted(n for n in names if re.fullmatch(r"version=\S+", n))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The path of the published version under ``root``."""
    names = versions(spark, root)
    return f"{root}/{names[-1]}" if names else None


def publish(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), form: str = "parquet",
            inputs: str = "") -> str:
    """Write a table under ``root`` in place of the version there, and return its path.

    A run that breaks off leaves the earlier version in place. A query that still reads the
    earlier version when it is replaced has to be started again.
    """
    spark = df.sparkSession
    name = new_version() + (f"-{inputs}" if inputs else "")
    hidden = f"{root}/_version-{name}"
    df.write.partitionBy(*partition_by).format(form).save(hidden)
    jvm, p, fs = file_system(spark, root)
    for old in versions(spark, root):
        fs.rename(jvm.org.apache.hadoop.fs.Path(p, old), jvm.org.apache.hadoop.fs.Path(p, "_" + old.replace("=", "-")))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(hidden), jvm.org.apache.hadoop.fs.Path(p, f"version={name}")):
        raise OSError(f"could not publish {hidden}")
    return f"{root}/version={name}"


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of all files under some paths.

    Spark lists the files and opens none, so it costs the same however large they are.
    """
    seen = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        one = F.xxhash64("path", "length", "modificationTime")
        seen.append(files.agg(F.count("*"), F.coalesce(F.bit_xor(one), F.lit(0))).first())
    return "".join(f"{n:x}-{digest & (1 << 64) - 1:016x}" for n, digest in seen)


def kept_current(spark: SparkSession, root: str, paths: list[str], build: Callable[[], DataFrame],
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    """A table built from input files, rebuilt only when these have changed.

    The published version's name ends with the fingerprint of its inputs. While it matches,
    the table is read back and no input row is.
    """
    now = fingerprint(spark, *paths)
    stored = latest_version(spark, root)
    if stored is None or not stored.endswith(now):
        df = build()
        stored = publish(df, root, partition_by, inputs=now)
    return spark.read.parquet(stored)


RECORDS_PER_FOLDER = 100


def record(df: DataFrame, root: str) -> None:
    """Add rows to a log table, all at once or not at all: they make one file.

    After a hundred records, the next folder starts with all rows so far in one file, so that
    reading the log opens few files however many records it has had.
    """
    spark = df.sparkSession
    folder, files = _log_folder(spark, root)
    if files >= RECORDS_PER_FOLDER:
        following = int(folder.rsplit("-", 1)[1]) + 1
        hidden = f"{root}/_folded-{new_version()}"
        spark.read.schema(df.schema).parquet(folder).repartition(1).write.parquet(hidden)
        folder = f"{root}/log-{following:06d}"
        _, p, fs = file_system(spark, hidden)
        if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)):
            raise OSError(f"could not publish {hidden}")
    df.repartition(1).write.mode("append").parquet(folder)


def _log_folder(spark: SparkSession, root: str) -> tuple[str, int]:
    """The folder that holds the whole log, and how many files it has."""
    if path_exists(spark, root):
        _, p, fs = file_system(spark, root)
        names = sorted(st.getPath().getName() for st in fs.listStatus(p))
        logs = [n for n in names if n.startswith("log-")]
        if logs:
            _, p, fs = file_system(spark, f"{root}/{logs[-1]}")
            return f"{root}/{logs[-1]}", sum(st.getPath().getName().startswith("part-") for st in fs.listStatus(p))
    return f"{root}/log-000000", 0


def recorded(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of a log table."""
    folder, files = _log_folder(spark, root)
    return spark.read.schema(schema).parquet(folder) if files else spark.createDataFrame([], schema)
