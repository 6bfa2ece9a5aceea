"""A corpus cleaned, mixed and sharded for training, stage by stage.

Each stage takes the documents that the one before it kept. ``run`` stores every stage's
result in the shared folder, so that lost executors cost one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm import decontamination, language_id, mixing, ngram_join, sharding
from eventpulse.llm.rows import stored
from eventpulse.session import run_dir

LEAST_LANGUAGE_SCORE = 0.5
SHARDS = 8


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the rest goes."""
    model = language_id.fit(docs)
    found = docs.withColumn("_found", language_id.identify(docs, model))
    return found.where(
        (F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    ).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80% alike."""
    return ngram_join.one_of_each_group(docs, n=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed to their weights: documents repeated or left out."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ``shard`` they go to; shards are near equal in bytes."""
    path = run_dir(spark, "slot_map")
    sharding.store_map(spark, sharding.balanced_map(sharding.slot_loads(docs), SHARDS), path, version=1)
    return sharding.assign_shards(docs, sharding.load_map(spark, path, version=1))


STAGES = [
    ("language_id", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
