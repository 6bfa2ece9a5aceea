"""Corpus queries over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm import (
    decontamination,
    fertility,
    hard_negatives,
    language_id,
    language_model,
    line_dedup,
    main_text,
    merkle,
    mixing,
    ngram_join,
    sharding,
    token_files,
    toxicity,
)
from eventpulse.llm.rows import content_key, stored
from eventpulse.session import run_dir

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = _table(spark, data_dir, "documents")
    taken = mixing.mix(docs)
    return docs.select("doc_id", content_key("doc_id", "source", "text").alias("_key")).join(taken, "_key").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have already."""
    docs = _table(spark, data_dir, "documents")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place there; shards are near equal in bytes."""
    docs = _table(spark, data_dir, "documents")
    path = run_dir(spark, "slot_map")
    sharding.store_map(spark, sharding.balanced_map(sharding.slot_loads(docs), SHARDS), path, version=1)
    sharded = sharding.assign_shards(docs, sharding.load_map(spark, path, version=1)).select(
        "doc_id", sharding.record_bytes().alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "virtual_slot")
    numbered = sharding.number_within_shards(sharded, ["doc_id", "text_crc32"], "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items."""
    docs = _table(spark, data_dir, "documents")
    found = decontamination.contamination(docs, _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    ids = F.sort_array(F.transform("item_ids", lambda i: i.cast("string")))
    counted = docs.select(
        "doc_id", content_key("doc_id", "text").alias("_key"),
        F.size(decontamination.words_of()).cast("long").alias("n_words"))
    return counted.join(found, "_key", "left").select(
        "doc_id", "n_words",
        F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(ids, ","), F.lit("")), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"))


def held_out(parts: int, part: int = 0):
    """Whether a document is kept from learning: its id's checksum falls in one part."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~held_out(5)))
    return docs.select(
        "doc_id", held_out(5).alias("held_out"), language_id.identify(docs, model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.join(labels, "doc_id").where(~held_out(5)))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass simple counts and the tokenizer bands of their language.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    docs = _table(spark, data_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = docs.select(
        "doc_id", F.coalesce("lang", fertility.script()).alias("writing"), fertility.measure(vocabulary).alias("m"))
    measured = fertility.fitness(stored(found.select("doc_id", "writing", "m.*"), "quality/measured"))
    # Stored in one file, the few bands have a known size: Spark sends them to all tasks
    # instead of gathering the texts of a large group in one.
    limits = stored(fertility.bands(measured).repartition(1), "quality/bands")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return fertility.judge(measured, limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("fits")).alias("kept"),
        "n_tokens", *fertility.MEASURES)


def near_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are nine tenths alike."""
    docs = _table(spark, data_dir, "documents")
    return ngram_join.similar_groups(docs, n=3, percent=90).select("doc_id", "n_shingles", "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in token files written from all texts, read back from them.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(spark, "token_files")
    token_files.write_tokens(_table(spark, data_dir, "documents"), tokenizer, path)
    return token_files.read_digests(spark, path)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (~held_out(7, 2)).alias("learn"))
    return language_model.score_documents(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best rows of other labels near the positives of every hundredth vector.

    Every seventh vector takes the next label, as if it had been labelled wrongly.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proof of each document in a manifest of all, checked against texts of which a third
    was put in lower case afterwards."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 0

    def digest_with(text):
        return merkle.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)

    rows = _table(spark, data_dir, "documents").select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), digest_with(F.col("text")).alias("digest"),
        F.when(changed, digest_with(F.translate("text", upper, upper.lower()))).alias("now"))
    manifest = merkle.write_manifest(rows.select(
        "tree", "key", "digest", F.coalesce("now", "digest").alias("claim")))
    # One row a language, stored so that its size is known.
    subroots = stored(manifest.roots().withColumnRenamed("root", "subroot").repartition(1), "manifest/roots")
    top = manifest.root().first()
    root = F.lit(top["root"] if top else None).cast("string")
    return merkle.proofs(manifest).join(subroots, "tree").select(
        F.col("key").alias("doc_id"), "leaf", "subroot", root.alias("root"), F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.extract(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
