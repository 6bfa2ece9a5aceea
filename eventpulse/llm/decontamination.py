"""Finding benchmark passages in documents by a prefix-filtered set join.

Benchmark items are cut into windows of ten words, and windows into shingles of three.
Shingles are ordered by how rare they are in the documents. A document holds a window only
if it holds all its shingles, so the rarest one is the necessary prefix: documents are
joined on it alone. A match fixes where the window would start; windows that would begin
before the text or end after it are dropped, and the rest are compared word by word.

Words are runs of ``a-z``, ``0-9`` and non-ASCII characters after A-Z became a-z. An item
of fewer than ten words is one window; one without words has none. A null text has no
words. Rows equal in id and text are one document. A benchmark of any size works: it joins
in parts of bounded size, each broadcast to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import buckets_for, content_key, free_name, stored

WINDOW = 10
SHINGLE = 3
PART_WINDOWS = 500_000  # windows broadcast at once: about 100 MB

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str = "text") -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS, -1), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``window_id, words, item_ids`` of each distinct window."""
    return (
        benchmark.select("item_id", words_of().alias("w"))
        .where(F.size("w") > 0)
        .withColumn("i", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))))
        .select("item_id", F.slice("w", F.col("i"), F.lit(window)).alias("words"))
        .groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.xxhash64("words").alias("window_id"), "words", "item_ids")
    )


def _shingled(rows: DataFrame, words: str, n: int) -> DataFrame:
    """One row for each run of ``n`` words, with its place ``at`` (from 0) and hash."""
    parts = [F.get(F.col(words), F.col("at") + k) for k in range(n)]
    return (
        rows.select("*", F.posexplode(words).alias("at", "_word"))
        .where(F.col("at") <= F.size(words) - n)
        .withColumn("shingle", F.xxhash64(*parts))
        .drop("_word")
    )


def occurrences(docs: DataFrame, windows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``_key, start, length, item_ids`` of every window found in a document's words.

    ``docs`` has ``_key`` and ``words``; the windows must be few enough to broadcast.
    """
    shingles = _shingled(windows.select("window_id", "words"), "words", shingle).select(
        "window_id", "at", "shingle")
    known = F.broadcast(shingles.select("shingle").distinct())
    counts = _shingled(docs, "words", shingle).select("shingle").join(known, "shingle").groupBy("shingle").count()
    rarest = (
        shingles.join(counts, "shingle")  # a window with a shingle no document has can't occur
        .groupBy("window_id")
        .agg(F.count("*").alias("found"), F.min(F.struct("count", "shingle", F.col("at").alias("offset"))).alias("p"))
    )
    prefix = windows.join(rarest, "window_id").where(
        F.col("found") == F.size("words") - shingle + 1
    ).select(
        F.col("p.shingle").alias("shingle"), F.col("p.offset").alias("offset"),
        F.col("words").alias("wanted"), "item_ids")
    start, length = F.col("at") - F.col("offset"), F.size("wanted")
    return (
        _shingled(docs, "words", shingle)
        .join(F.broadcast(prefix), "shingle")
        .where((start >= 0) & (start + length <= F.size("words")))
        .where(F.slice("words", start + 1, length) == F.col("wanted"))
        .select("_key", start.alias("start"), length.alias("length"), "item_ids")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``_key, spans, item_ids`` of the documents that hold benchmark windows.

    ``spans`` are the hit word ranges as ``(start, end)``, merged and in order.
    """
    worded = docs.select(content_key("doc_id", "text").alias("_key"), words_of().alias("words"))
    windows = stored(benchmark_windows(benchmark, window), "decontamination/windows")
    parts = buckets_for(windows.count(), PART_WINDOWS)
    found = None
    for part in range(parts):
        some = windows.where(F.pmod("window_id", F.lit(parts)) == part)
        for n in range(1, SHINGLE + 1):  # items of one or two words have no longer shingles
            sized = some.where(F.size("words") >= n if n == SHINGLE else F.size("words") == n)
            if n < SHINGLE and sized.isEmpty():
                continue
            hits = occurrences(worded, sized, n)
            found = hits if found is None else found.unionByName(hits)
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    merged = F.aggregate(
        F.sort_array("spans"), F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                 F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(s))))
    return (
        found.groupBy("_key")
        .agg(F.collect_set(span).alias("spans"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
        .select("_key", merged.alias("spans"), "item_ids")
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window."""
    key = free_name(docs, "_key")
    dirty = contamination(docs, benchmark, window).select(F.col("_key").alias(key))
    return docs.withColumn(key, content_key("doc_id", "text")).join(dirty, key, "left_anti").select(*docs.columns)
