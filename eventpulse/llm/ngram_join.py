"""Groups of near-equal texts by a prefix-tree join of their word n-gram sets.

Texts link when the Jaccard similarity of their n-gram sets reaches a threshold; a group is
what links connect. Texts with equal sets count as one set from the start.

Candidates come first. Each set is ordered by several global orders of all n-grams, and its
first ``DEPTH`` n-grams under each order are its path. Sets that share a path are candidates;
enough orders are used that a link between two sets is missed with a chance below ``MISS``.
What candidates connect is a family.

A small family is compared in one task. In a large one, such as pages with the same menu,
n-grams are ordered from rare to common in the family. Similar sets must share one of the
first few in this order, so each set goes only to those n-grams, and pages that share just the
menu never meet. All sets with an n-gram in common meet at the smallest of them, their hub.
They are compared with the hub, block by block, and after that only the ones it doesn't
reach are compared with the others. So near copies cost one comparison each.

A prefix tree holds the sets of one block, most shared n-grams first; the asked sets go down
it together. The overlap along a shared path is counted once, and a set leaves a subtree as
soon as the n-grams that remain can't reach the threshold. Every link found is exact.

A null or empty text has no n-grams and links with nothing. A text with fewer words than
``n`` has its whole word sequence as its only n-gram. Null ids never name a group that has
another id. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import content_key, free_name, stored
from eventpulse.llm.words import STEP, U64, find_words, in_parts, mix, shingles, word_hashes
from eventpulse.operators.graph import connected

DEPTH = 4
MISS = 1e-9
BLOCK = 128  # sets of a large family in one task
TABLE = 1 << 26  # bytes of the table of n-grams by sets
BOTH, ASKED, HELD, COUNTED = range(4)  # what a task does with a set


def orders_for(threshold: float, depth: int = DEPTH, miss: float = MISS) -> int:
    """Orders needed so that two sets at the threshold share a path in at least one.

    The chance to share a path is lowest for some small union of both sets, so all sizes are
    tried. Unions of up to ``depth + 1`` n-grams are left to ``_small_keys``.
    """
    chances = []
    for union in range(depth + 2, 200):
        common = math.ceil(threshold * union - 1e-9)
        chances.append(math.prod((common - i) / (union - i) for i in range(depth)))
    return math.ceil(math.log(miss) / math.log1p(-min(chances)))


def _small_keys(parts: np.ndarray) -> np.ndarray:
    """Keys of a small set: itself, and itself without each of its n-grams. Sets that differ
    by one n-gram share a key."""
    return mix(np.append(parts.sum() - parts, parts.sum()) ^ STEP)


def _describe(n: int, orders: int, depth: int):
    factors = mix(np.arange(1, orders + 1, dtype=U64) * STEP) | U64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            words = find_words(batch["text"])
            value, at = shingles(words, word_hashes(words), n)
            size = np.diff(at)
            entity = np.zeros(len(size), U64)
            paths = np.zeros((len(size), orders), U64)
            small = [np.zeros(0, U64)] * len(size)
            with np.errstate(over="ignore"):
                for i in np.flatnonzero(size):
                    own = value[at[i] : at[i + 1]]
                    entity[i] = mix(own).sum() + U64(len(own))
                    if len(own) <= depth + 1:
                        small[i] = _small_keys(mix(own))
                    ranked = own[:, None] * factors
                    if len(own) > depth:
                        ranked = np.partition(ranked, depth - 1, axis=0)[:depth]
                    paths[i] = mix(ranked).sum(axis=0)
                paths = mix(paths + np.arange(orders, dtype=U64) * STEP)
            keys = [k for pair in zip(paths, small) for k in pair]
            flat = np.concatenate(keys) if keys else np.zeros(0, U64)
            ends = np.cumsum([0, *(orders + len(k) for k in small)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "_key": batch["_key"], "n_shingles": pa.array(size.astype(np.int64)),
                "entity": pa.array(entity.view(np.int64)),
                "paths": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))})
    return run


class PrefixTree:
    """A path-compressed prefix tree of sets given as ascending rank arrays.

    Sets lie in the order of their ranks, so a node is a range of neighbours that agree up
    to a depth; ``shared`` holds how many ranks each set has in common with the one before.
    """

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        self.order, self.sets = np.array(order, np.int64), [sets[i] for i in order]
        self.size = np.array([len(s) for s in self.sets], np.int64)
        self.shared = np.zeros(len(sets), np.int64)
        for p in range(1, len(sets)):
            m = min(self.size[p - 1], self.size[p])
            differ = np.flatnonzero(self.sets[p - 1][:m] != self.sets[p][:m])
            self.shared[p] = differ[0] if len(differ) else m

    def similar(self, asked: list[np.ndarray], ranks: int, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each set of the tree, the numbers of the asked sets similar to it, if any.

        All asked sets go down the tree together. Each node adds what they share with its
        edge, and those that can't reach the threshold below it stay behind.
        """
        size = np.array([len(s) for s in asked], np.int64)
        at = np.concatenate([[0], np.cumsum(size)])
        owner, flat = np.repeat(np.arange(len(asked)), size), np.concatenate(asked)
        known, row = np.unique(flat, return_inverse=True)
        present = np.zeros((len(known), len(asked)), np.uint8)
        present[row, owner] = 1
        row_of = np.full(ranks, -1, np.int64)
        row_of[known] = np.arange(len(known))
        in_order = owner * ranks + flat
        share = percent / (100 + percent)  # of both sizes together, which a similar pair has in common
        todo = [(0, len(self.sets), 0, np.arange(len(asked)), np.zeros(len(asked), np.int64))]
        while todo:
            a, b, depth, who, overlap = todo.pop()
            longest, shortest = self.size[a:b].max(), self.size[a:b].min()
            able = (overlap + longest - depth >= share * (size[who] + longest) - 1e-6) & (
                size[who] >= share * (size[who] + shortest) - 1e-6)
            who, overlap = who[able], overlap[able]
            if not len(who):
                continue
            end = int(self.shared[a + 1 : b].min()) if b - a > 1 else int(self.size[a])
            rows = row_of[self.sets[a][depth:end]]
            rows = rows[rows >= 0]
            counted = present[rows] if 2 * len(who) > len(asked) else present[rows[:, None], who]
            found = np.add.reduce(counted, axis=0, dtype=np.int64)
            overlap = overlap + (found[who] if 2 * len(who) > len(asked) else found)
            if b - a == 1:
                who = who[100 * overlap >= percent * (size[who] + self.size[a] - overlap)]
                if len(who):
                    yield int(self.order[a]), who
                continue
            last = self.sets[a][end - 1] if end else -1
            left = at[who + 1] - np.searchsorted(in_order, who * ranks + last, "right")
            able = (overlap + longest - end >= share * (size[who] + longest) - 1e-6) & (
                overlap + left >= share * (size[who] + shortest) - 1e-6)
            cuts = [a, *(np.flatnonzero(self.shared[a + 1 : b] == end) + a + 1).tolist(), b]
            todo += [(x, y, end, who[able], overlap[able]) for x, y in zip(cuts, cuts[1:])]


def join_sets(sets: list[np.ndarray], asks: np.ndarray, held: np.ndarray, percent: int) -> np.ndarray:
    """The group of each n-gram set, as the number of a set in it, where the sets ``asks``
    are compared with the sets ``held``."""
    group = np.arange(len(sets))
    if not len(held):
        return group
    known, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(known), np.int64)
    rank[np.lexsort((known, -times))] = np.arange(len(known))  # the most shared first
    ranks = [np.sort(r) for r in np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])]
    tree = PrefixTree([ranks[i] for i in held])
    total = np.concatenate([[0], np.cumsum([len(ranks[i]) for i in asks])])
    first = 0
    while first < len(asks):  # as many at once as a table of their n-grams has room for
        room = (total[first + 1 :] - total[first]) * np.arange(1, len(asks) - first + 1)
        last = first + max(1, int(np.searchsorted(room, TABLE, "right")))
        portion = asks[first:last]
        for other, who in tree.similar([ranks[i] for i in portion], len(known), percent):
            names = np.unique(group[[held[other], *portion[who]]])
            if len(names) > 1:
                group[np.isin(group, names)] = names[0]
        first = last
    return group


def _sets(table: pa.Table, n: int) -> list[np.ndarray]:
    """The n-gram set of each text, as ascending hashes."""
    sets = []
    for batch in in_parts(table.select(["text"]).to_batches()):
        words = find_words(batch["text"])
        value, at = shingles(words, word_hashes(words), n)
        sets += [value[a:b] for a, b in zip(at[:-1], at[1:])]
    return sets


def rare_prefix(own: np.ndarray, common: np.ndarray, times: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams of a set of which every similar set has at least one among its own.

    ``common`` are ascending n-grams seen ``times`` times; those not seen come first.
    """
    seen = np.zeros(len(own), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
        seen = np.where(common[at] == own, times[at], 0)
    needed = -(-percent * len(own) // 100)
    return own[np.lexsort((own, seen))[: len(own) - needed + 1]]


def _rare_keys(n: int, percent: int):
    """Keys of the rare prefixes of a block's sets. All blocks of a family get the same sets
    to count n-grams in; any counts give a right result, good ones a short list of meetings."""
    def run(table: pa.Table) -> pa.Table:
        sets = _sets(table, n)
        counting = table["role"].to_numpy() == COUNTED
        counted = [sets[i] for i in np.flatnonzero(counting)]
        common, times = np.unique(np.concatenate([np.zeros(0, U64), *counted]), return_counts=True)
        own = np.flatnonzero(~counting)
        keys = [rare_prefix(sets[i], common, times, percent) for i in own]
        entity = np.repeat(table["entity"].to_numpy()[own], [len(k) for k in keys])
        family = mix(table["hub"].to_numpy()[:1].view(U64))
        key = mix(np.concatenate([np.zeros(0, U64), *keys]) ^ family)
        return pa.table({"entity": pa.array(entity), "path": pa.array(key.view(np.int64))})
    return run


def _link(n: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        role, entity = table["role"].to_numpy(), table["entity"].to_numpy()
        group = join_sets(_sets(table, n), np.flatnonzero(role != HELD), np.flatnonzero(role != ASKED), percent)
        other = entity[group] != entity
        return pa.table({"a": pa.array(entity[other]), "b": pa.array(entity[group[other]])})
    return run


def _meetings(keys: DataFrame) -> DataFrame:
    """``hub, entity``: each set that shares a ``path`` with others, and the smallest of them."""
    hubs = keys.groupBy("path").agg(F.min("entity").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(hubs, "path").select("hub", "entity").where("hub != entity").distinct()


def _in_blocks(met: DataFrame, block: int, name: str) -> DataFrame:
    """``hub, entity, blocks, own``: the members of each hub, itself included, dealt to blocks."""
    members = met.unionByName(met.select("hub", F.col("hub").alias("entity")).distinct())
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    return stored(members.join(blocks, "hub").withColumn(
        "own", F.pmod(F.xxhash64("entity"), F.col("blocks")).cast("int")), name)


def _each(number: str):
    return F.explode(F.sequence(F.lit(0), F.col(number) - 1))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """``doc_id, _key, n_shingles, root, component_id``: one row for each document.

    ``component_id`` is the smallest ``doc_id`` of the document's group. Groups whose ids are
    null or repeated can share it; ``root`` is a hash that tells all groups apart. ``percent``
    is above 66.
    """
    keyed = docs.select("doc_id", "text", content_key("doc_id", "text").alias("_key"))
    run = _describe(n, orders_for(percent / 100), DEPTH)
    sets = stored(keyed.mapInArrow(
        run, "doc_id long, _key long, n_shingles long, entity long, paths array<long>"), "ngram_join/sets")
    # One document stands for each distinct set.
    distinct = sets.where("n_shingles > 0").groupBy("entity").agg(F.min("_key").alias("_key"))

    paths = sets.where("n_shingles > 0").join(distinct.select("_key"), "_key", "left_semi").select(
        "entity", F.explode("paths").alias("path"))  # a repeated row adds only links to itself
    families = connected(_meetings(paths).select(F.col("hub").alias("a"), F.col("entity").alias("b")))
    families = _in_blocks(families.select(F.col("root").alias("hub"), F.col("node").alias("entity")), block,
                          "ngram_join/families")
    # Each text knows its family, so it can go to the family's tasks without another join.
    texts = stored(
        keyed.select("_key", "text").join(families.join(distinct, "entity"), "_key")
        .dropDuplicates(["_key"]).select("hub", "entity", "blocks", "own", "text"), "ngram_join/texts")
    large = texts.where("blocks > 1")

    def place(rows: DataFrame, x, y, role: int) -> DataFrame:
        text = [c for c in rows.columns if c == "text"]
        return rows.withColumn("x", x).withColumn("y", y).select("hub", "entity", "x", "y", F.lit(role).alias("role"), *text)

    def with_texts(places: DataFrame) -> DataFrame:
        """Places of sets of large families, with their texts."""
        of_text = places.groupBy("entity").agg(F.collect_list(F.struct("hub", "x", "y", "role")).alias("places"))
        placed = large.select("entity", "text").join(of_text, "entity")
        return placed.select("entity", "text", F.explode("places").alias("p")).select("entity", "text", "p.*")

    def in_tasks(placed: DataFrame, function, schema: str, name: str) -> DataFrame:
        """Run a function on the texts of each ``hub, x, y``."""
        return stored(placed.groupBy("hub", "x", "y").applyInArrow(function, schema), name)

    none, own = F.lit(0), F.col("own")
    first = place(texts.where("blocks = 1"), none, none, BOTH)
    whole = large.isEmpty()
    if not whole:
        keys = in_tasks(
            place(large, own, none, HELD).unionByName(place(large.where("own = 0"), _each("blocks"), none, COUNTED)),
            _rare_keys(n, percent), "entity long, path long", "ngram_join/rare")
        met = _in_blocks(_meetings(keys), block, "ngram_join/met")
        wide = met.where("blocks > 1")
        first = first.unionByName(with_texts(
            place(met.where("blocks = 1"), none, none, BOTH)
            .unionByName(place(wide.where("entity != hub"), own, none, HELD))
            .unionByName(place(wide.where("entity = hub"), _each("blocks"), none, ASKED))))
    links = in_tasks(first, _link(n, percent), "a long, b long", "ngram_join/links")
    # Tasks that saw a whole family have named its groups already.
    groups = links.select(F.col("a").alias("node"), F.col("b").alias("root")) if whole else connected(links)
    if not whole:
        of_hub = groups.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
        apart = wide.join(groups.withColumnRenamed("node", "entity"), "entity", "left").join(of_hub, "hub", "left").where(
            F.coalesce("root", "entity") != F.coalesce("hub_root", "hub")).select("hub", "entity", "blocks")
        asked = apart.groupBy("hub").agg(F.ceil(F.count("*") / block).cast("int").alias("portions"))
        apart = stored(apart.join(asked, "hub"), "ngram_join/apart")
        if not apart.isEmpty():
            portion = F.pmod(F.xxhash64("entity"), F.col("portions")).cast("int")
            held = wide.join(apart.select("hub", "portions").distinct(), "hub")
            more = in_tasks(
                with_texts(place(apart, portion, _each("blocks"), ASKED).unionByName(
                    place(held, _each("portions"), own, HELD))),
                _link(n, percent), "a long, b long", "ngram_join/more")
            groups = connected(more.unionByName(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    rooted = sets.drop("paths").join(groups.withColumnRenamed("node", "entity"), "entity", "left").withColumn(
        "root", F.coalesce("root", "entity"))
    # Stored first, so that adaptive execution can split a large group in the join below.
    names = stored(
        rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest")), "ngram_join/names")
    return rooted.join(names, "root", "left").select(
        "doc_id", "_key", "n_shingles", "root",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those similar to another: each group keeps its smallest id."""
    groups = stored(similar_groups(docs, n, percent), "ngram_join/groups")
    first = (
        groups.where("n_shingles > 0")
        .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_key")).alias("kept"))
        .select(F.col("kept._key").alias("_key")))
    key = free_name(docs, "_key")
    kept = first.unionByName(groups.where("n_shingles = 0").select("_key").distinct()).withColumnRenamed("_key", key)
    rows = docs.withColumn(key, content_key("doc_id", "text")).join(kept, key, "left_semi")
    if groups.groupBy("_key").count().where("count > 1").isEmpty():
        return rows.select(*docs.columns)
    return rows.dropDuplicates([key]).select(*docs.columns)
