"""Session helpers: the shared working folder and a local session for development."""

from __future__ import annotations

import os
import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``, which on a cluster must name a folder
    every executor can reach. A local session without one gets a temporary folder, with
    a warning that says where it is.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="eventpulse-")
        warnings.warn(f"spark.checkpoint.dir is not set; using {path}", stacklevel=2)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/eventpulse/{name}/{uuid.uuid4().hex}"


def local_session(
    checkpoint_dir: str, cores: int = 8, shuffle_partitions: int = 8
) -> SparkSession:
    """A local session with the settings the jobs assume (AQE on, UTC, no UI).

    ``checkpoint_dir`` holds checkpoints and the tables that jobs write.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("eventpulse")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("EVENTPULSE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
