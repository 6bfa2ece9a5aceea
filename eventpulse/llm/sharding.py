"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots. The bytes of each slot decide its shard, and
the slot-to-shard map is stored under a version. Rebalancing edits the map, so that only
the records of the slots that move change their shard.

Edge cases: a null text has no bytes; every record weighs at least one byte, so empty
ones spread too; rows equal in id and text share a slot; an empty table gives no rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpulse.llm.rows import content_key

SLOTS = 4096


def record_slot(slots: int = SLOTS, columns: tuple[str, ...] = ("doc_id", "text")) -> Column:
    """The virtual slot of a record: a function of the record and the slot count alone."""
    return F.pmod(content_key(*columns), F.lit(slots)).cast("int")


def record_bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_loads(docs: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes of every slot that has records: at most ``slots`` numbers."""
    rows = docs.groupBy(record_slot(slots).alias("slot")).agg(F.sum(record_bytes()).alias("load"))
    return {r["slot"]: r["load"] for r in rows.collect()}


def balanced_map(loads: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A first map: the heaviest slot left always goes to the lightest shard."""
    heap = [(0, 0, s) for s in range(shards)]
    shard_of = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        load, count, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (load + loads.get(slot, 0), count + 1, shard))
    return shard_of


def rebalanced_map(shard_of: list[int], loads: dict[int, int], shards: int) -> list[int]:
    """Edit a map for new loads or more shards, moving slots only where it evens out.

    Slots leave the heaviest shard for the lightest, each time the one that leaves the least
    gap, until no move narrows it. Slots of shards that no longer exist are placed first.
    """
    edited = list(shard_of)
    held: list[set[int]] = [set() for _ in range(shards)]
    total = [0] * shards
    homeless = []
    for slot, shard in enumerate(edited):
        if shard < shards:
            held[shard].add(slot)
            total[shard] += loads.get(slot, 0)
        else:
            homeless.append(slot)

    def place(slot: int, shard: int) -> None:
        edited[slot] = shard
        held[shard].add(slot)
        total[shard] += loads.get(slot, 0)

    for slot in sorted(homeless, key=lambda s: (-loads.get(s, 0), s)):
        place(slot, min(range(shards), key=lambda s: (total[s], s)))
    while True:
        heavy = max(range(shards), key=lambda s: (total[s], s))
        light = min(range(shards), key=lambda s: (total[s], s))
        gap = total[heavy] - total[light]
        useful = [s for s in held[heavy] if 0 < loads.get(s, 0) < gap]
        if not useful:
            return edited
        slot = min(useful, key=lambda s: (abs(gap - 2 * loads[s]), s))
        held[heavy].remove(slot)
        total[heavy] -= loads[slot]
        place(slot, light)


def store_map(spark: SparkSession, shard_of: list[int], path: str, version: int) -> None:
    """Add a version of the map to the map table at ``path``."""
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(shard_of)], "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/version={version}")


def assign_shards(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Every record with its ``virtual_slot`` and ``shard``, which replace columns of these
    names; the map has one row per slot."""
    kept = docs.drop("virtual_slot", "shard")
    return kept.withColumn("virtual_slot", record_slot(slots)).join(
        F.broadcast(slot_map), "virtual_slot"
    )


def number_within_shards(sharded: DataFrame, order: list[str], into: str) -> DataFrame:
    """Number the records of each shard from 0 without gaps.

    Each slot's records are numbered on their own and start after the records of the
    shard's earlier slots, so no task holds a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = (
        sharded.groupBy("shard", "virtual_slot").count()  # one row per slot
        .select("virtual_slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (
        sharded.withColumn("_within", within)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn(into, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_start", "_within")
    )
