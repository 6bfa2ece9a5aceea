"""Jobs that explain the scores of a data folder's events, and pages that put them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventpulse.operators import insights
from eventpulse.operators.history import latest_versions
from eventpulse.plans.jobs import shared_table, state_impact_report
from eventpulse.plans.published import kept_current, latest_version, publish
from eventpulse.schemas import ARCHIVE_SCHEMA
from eventpulse.sources import tables
from eventpulse.sources.text import archive_lines


def _counted(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    return insights.counted_events(
        tables.archive_events(spark, data_dir), tables.update_events(spark, data_dir), carry)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event history, built again only after its tables have changed."""
    def build() -> DataFrame:
        return latest_versions(tables.archive_events(spark, data_dir), tables.update_events(spark, data_dir))

    return kept_current(spark, shared_table(spark, "event_history", data_dir),
                        [tables.table_path(data_dir, t) for t in ("archive_events", "update_events")], build)


def consolidate_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id of archive and updates: its last published version.

    The table replaces the earlier one in the shared folder and is read back.
    """
    return _history(spark, data_dir)


def top_stories_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per state and month, the most mentioned articles behind its score."""
    return insights.top_stories(_counted(spark, data_dir, "SOURCEURL", "NumMentions"), k)


def supporters_and_challengers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per state and year, the actors whose events support or challenge its stability most."""
    return insights.supporters_and_challengers(_counted(spark, data_dir, "Actor1Name", "GoldsteinScale"), k)


def explain_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly change of a state's and role's score, split by kind of event."""
    return insights.score_changes(_counted(spark, data_dir, "EventRootCode"))


def conflict_alerts(spark: SparkSession, data_dir: str, days: int = 28, min_conflicts: int = 5) -> DataFrame:
    """Days on which a state has far more conflict in the news than in the weeks before."""
    return insights.conflict_alerts(_history(spark, data_dir), days, min_conflicts)


def event_follow_ups(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Which kinds of events tend to follow one another between the same two actors."""
    return insights.event_follow_ups(_history(spark, data_dir), days)


def local_conflict_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of half a degree with more conflict or cooperation than the country as a whole."""
    return insights.local_conflict_map(_history(spark, data_dir))


def publish_state_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page of data per state: its roles' latest scores and verdicts, the actors that move
    its score and the stories behind it, stored as one JSON document per state."""
    pages = insights.state_pages(
        state_impact_report(spark, data_dir), tables.role_codes(spark, data_dir),
        supporters_and_challengers(spark, data_dir), top_stories_by_state(spark, data_dir))
    # A folder per exact state: names are hex, as some file systems don't tell "ca" from "CA".
    named = pages.withColumn("page", F.hex(F.col("action_state").cast("binary")))
    path = publish(named.repartition("page"), shared_table(spark, "state_pages", data_dir), ("page",), "json")
    return spark.read.schema(pages.schema).json(path).select(*pages.columns)


def load_archive(spark: SparkSession, text_path: str, out_root: str) -> DataFrame:
    """Load archive text files into a stored table, in place of the earlier one there.

    Lines without exactly 58 fields are kept apart under ``out_root/rejected``. They are
    counted while the table is written, and the files are read again only if there are any.
    Returns the table: the fields as text and the ``source_file`` of each line.
    """
    lines, seen = archive_lines(spark, text_path), Observation()
    counted = lines.observe(seen, F.count_if(F.col("fields").isNull()).alias("rejected"))
    fields = [F.col("fields")[i].alias(name) for i, name in enumerate(ARCHIVE_SCHEMA.names)]
    publish(counted.where("fields IS NOT NULL").select(*fields, "source_file"), f"{out_root}/events")
    rejected = lines.where("fields IS NULL").select("source_file", "line")
    publish(rejected if seen.get["rejected"] else rejected.limit(0), f"{out_root}/rejected")
    return spark.read.parquet(latest_version(spark, f"{out_root}/events"))
