"""Mixing sources to target weights by pivotal dependent rounding.

A source's documents all get the same wanted number of copies, target over size. The whole
part of it is taken at once. The fractional rests are settled in pairs: words move at
random from one document of a pair to the other until one of the two rests is 0 or 1, so
each document keeps its chance while the source's words stay on target. Documents settle
in buckets first; what each bucket leaves open, at most one document of a source, meets
again in a tree of ever fewer groups. Long documents settle first, so that a short one is
left at the end as a rule; it rounds by its chance, and a source misses its target by
less than that one document.

Edge cases: a text without words takes part in nothing and is left out of the mix; a null
source is a source of its own, last in order; rows equal in every used column are settled
together, with the same copies; chances come from hashes of the rows, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import buckets_for, content_key, free_name, numbered, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BUCKET_ROWS = 100_000
FAN_IN = 64
_OPEN = "unit long, source_id long, size long, chance double, bucket long"


def text_words(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """Targets of ``(source, source_size)`` rows, one for each source.

    Sources in code point order, null last, take the weights in turn and share the total
    size by them. No target exceeds ``most`` times its source's size; what is cut off is
    shared by weight among the others until none exceeds it.
    """
    ranked = numbered(sizes, [F.col("source").asc_nulls_last()], "source_id", "mixing/sources")
    turn = (F.col("source_id") % len(weights)).cast("int")
    ranked = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    limit = F.col("source_size") * float(most)
    level, last = 0.0, -1.0
    while level > last:  # the share of a unit of weight only grows, as ever more sources fill up
        full = limit <= F.col("weight") * level
        r = ranked.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit)).alias("filled"),
            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        last, level = level, ((r["total"] or 0) - (r["filled"] or 0)) / r["open"] if r["open"] else level
    return ranked.withColumn("target", F.least(limit, F.col("weight") * level)).drop("weight")


def settle(units: np.ndarray, sizes: np.ndarray, chances: np.ndarray, final: bool) -> np.ndarray:
    """Round chances in pairs, keeping the sum of size times chance; at most one stays open."""
    out = chances.tolist()
    size = sizes.tolist()
    draw = (np.asarray(units).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(11)) / float(1 << 53)
    held = -1
    for i, luck in enumerate(draw.tolist()):
        if not 0 < out[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, p, q = size[held], size[i], out[held], out[i]
        gain, loss = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if luck * (gain + loss) < loss:
            p, q = (1.0, q - gain / b) if (1 - p) * a <= q * b else (p + gain / a, 0.0)
        else:
            p, q = (0.0, q + loss / b) if p * a <= (1 - q) * b else (p - loss / a, 1.0)
        out[held], out[i] = p, q
        if not 0 < p < 1:
            held = i if 0 < q < 1 else -1
    if final and held >= 0:
        out[held] = float(((draw[held] * 7919.0) % 1.0) < out[held])
    return np.array(out)


def _settler(final: bool):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("source_id", "ascending"), ("size", "descending"), ("unit", "ascending")])
        source = table["source_id"].to_numpy()
        units, sizes = table["unit"].to_numpy(), table["size"].to_numpy()
        chances = table["chance"].to_numpy().copy()
        cuts = np.flatnonzero(np.diff(source)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(source)]):
            chances[a:b] = settle(units[a:b], sizes[a:b], chances[a:b], final)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances))
    return run


def mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """``_key, copies, size, source_size, target``: how often each document is taken."""
    keyed = docs.select(
        content_key("doc_id", "source", "text").alias("_key"), "source", text_words().alias("words"))
    units = stored(
        keyed.groupBy("_key", "source").agg(F.sum("words").alias("size"), F.first("words").alias("words")),
        "mixing/units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    wanted = units.join(targets, units["source"].eqNullSafe(targets["source"])).select(
        "_key", "source_id", "size", "words", "source_size", "target",
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("wanted"))
    groups = buckets_for(units.count(), BUCKET_ROWS)
    level = wanted.select(
        F.col("_key").alias("unit"), "source_id", "size",
        (F.col("wanted") - F.floor("wanted")).alias("chance"),
        F.pmod("_key", F.lit(groups)).alias("bucket")).where("chance > 0")
    settled = None
    while True:
        final = groups == 1
        done = stored(level.groupBy("source_id", "bucket").applyInArrow(_settler(final), _OPEN), "mixing/level")
        closed = done.where("chance <= 0 or chance >= 1")
        settled = closed if settled is None else settled.unionByName(closed)
        if final:
            break
        groups = buckets_for(groups, FAN_IN)
        level = done.where("chance > 0 and chance < 1").withColumn("bucket", F.pmod("bucket", F.lit(groups)))
    extra = settled.select(F.col("unit").alias("_key"), F.col("chance").cast("int").alias("extra"))
    return wanted.join(extra, "_key", "left").select(
        "_key", F.col("words").alias("size"), "source_size", "target",
        (F.floor("wanted") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    key, times = free_name(docs, "_key"), free_name(docs, "_times")
    copies = mix(docs, **options).where("copies > 0").select(F.col("_key").alias(key), F.col("copies").alias(times))
    return (
        docs.withColumn(key, content_key("doc_id", "source", "text"))
        .join(copies, key)
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*docs.columns)
    )
