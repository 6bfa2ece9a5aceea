"""A Merkle manifest: one root digest vouches for every row of a table.

Rows are leaves. Each group of rows (a language, say) is one tree in the order of its
keys, and the groups' roots form the top tree. Every eight neighbouring nodes, or fewer at
the end, have the digest of their digests as parent.

A tree is cut into aligned runs of 8^4 nodes (``run_levels``). Each run's builder appends its nodes to a log
in the order in which they complete, so that no task ever holds a whole tree. The runs'
roots are the leaves of the next, 4096 times smaller stage. A node's place in such a
postorder log follows from the sizes of the subtrees before it (``position``), which is how
proofs find the siblings.

Edge cases: nulls are digested apart from empty texts; null keys and groups come first;
rows with equal keys are ordered by their digest; a group of one row has that row's digest
as its root; a table of one group has the group's root as its root; an empty table has no
log entries and no proofs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.llm.rows import numbered, stored

FANOUT = 8
RUN_LEVELS = 4

RUNS = ("tree string, run long, nodes long, root string, log array<string>, "
        "keys array<long>, claims array<string>")
PATHS = "tree string, item long, before array<string>, after array<string>"
PROOFS = "tree string, key long, leaf string, proof string, folded string"
_PATHS = pa.schema([("tree", pa.string()), ("item", pa.int64()),
                    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
_PROOFS = pa.schema([("tree", pa.string()), ("key", pa.int64()),
                     ("leaf", pa.string()), ("proof", pa.string()), ("folded", pa.string())])


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes, a null as a hyphen."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels_for(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def completed(leaves: list[str], levels: int) -> list[str]:
    """The log of a tree: its nodes' digests, each appended when its last child is known."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < FANOUT and number < len(leaves):
                break
            node = digest("".join(waiting[level]))
            waiting[level].clear()
            log.append(node)
            waiting[level + 1].append(node)
    return log


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the log of ``leaves`` leaves holds the node ``index`` of a level.

    The node completes with its last leaf. Before that leaf, the log holds all nodes that
    the earlier leaves filled; after it come the leaf itself and the levels up to the node.
    """
    earlier = min((index + 1) * FANOUT**level, leaves) - 1
    return sum(earlier // FANOUT**k for k in range(levels + 1)) + level


def siblings(log: list[str], leaves: int, levels: int, leaf: int) -> tuple[list[str], list[str]]:
    """Per level, the joined digests left and right of a leaf's ancestor in its family."""
    before, after = [], []
    count = leaves
    for level in range(levels):
        index = leaf // FANOUT**level
        first = index - index % FANOUT
        family = [log[position(level, i, leaves, levels)] for i in range(first, min(first + FANOUT, count))]
        before.append("".join(family[: index - first]))
        after.append("".join(family[index - first + 1 :]))
        count = -(-count // FANOUT)
    return before, after


def _build(run_levels: int, rows: pa.Table) -> pa.Table:
    """The log of one run of neighbouring nodes."""
    rows = rows.sort_by("item")
    levels = min(run_levels, levels_for(rows["nodes"][0].as_py()))
    log = completed(rows["digest"].to_pylist(), levels)
    return pa.table({
        "tree": rows["tree"][:1], "run": rows["run"][:1], "nodes": rows["nodes"][:1], "root": [log[-1]],
        "log": pa.array([log], pa.list_(pa.string())),
        "keys": pa.array([rows["key"].to_pylist()], pa.list_(pa.int64())),
        "claims": pa.array([rows["claim"].to_pylist()], pa.list_(pa.string()))})


def _stages(items: DataFrame, run_levels: int, name: str) -> list[DataFrame]:
    """The logs of all trees, from the leaves up, until each tree has a single run.

    ``items`` has ``tree, item`` (numbered from 0), ``nodes`` (items of the tree), ``digest``,
    ``key`` and ``claim``.
    """
    size, stages = FANOUT**run_levels, []

    def build(rows: pa.Table) -> pa.Table:
        return _build(run_levels, rows)

    while True:
        in_runs = items.withColumn("run", F.floor(F.col("item") / size))
        stages.append(stored(in_runs.groupBy("tree", "run").applyInArrow(build, RUNS), f"{name}/log"))
        items = stages[-1].where(F.col("nodes") > size).select(
            "tree", F.col("run").alias("item"), F.ceil(F.col("nodes") / size).alias("nodes"),
            F.col("root").alias("digest"), F.lit(None).cast("long").alias("key"),
            F.lit(None).cast("string").alias("claim"))
        if items.isEmpty():
            return stages


def _roots(stages: list[DataFrame], size: int) -> DataFrame:
    roots = [s.where(F.col("nodes") <= size).select("tree", "root") for s in stages]
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found


def _numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``item`` from 0 within each ``tree`` and the tree's number of ``nodes``."""
    ranked = numbered(rows, ["tree", *order], "_n", f"{name}/ordered")
    spans = stored(ranked.groupBy(F.col("tree").alias("_tree")).agg(
        F.min("_n").alias("_first"), F.count("*").alias("nodes")).repartition(1), f"{name}/trees")
    return ranked.join(spans, F.col("tree") == F.col("_tree")).withColumn(
        "item", F.col("_n") - F.col("_first")).drop("_n", "_first", "_tree")


@dataclass
class Manifest:
    """The logs of a table's trees and of the top tree over their roots."""

    groups: list[DataFrame]
    top: list[DataFrame]
    run_levels: int

    def roots(self) -> DataFrame:
        """``tree, root`` of each group."""
        return _roots(self.groups, FANOUT**self.run_levels)

    def root(self) -> DataFrame:
        """The one root of the whole table, as ``root``; no row for an empty table."""
        return _roots(self.top, FANOUT**self.run_levels).select("root")


def write_manifest(rows: DataFrame, run_levels: int = RUN_LEVELS, name: str = "manifest") -> Manifest:
    """Log all trees of ``rows``: ``tree`` (its group, null for none), ``key``, ``digest`` and
    ``claim``, the digest that a row has now, to be checked against the log."""
    # Stored first: sorting reads its input twice, and the rows behind the digests are large.
    named = stored(rows.withColumn("tree", group_name(F.col("tree"))), f"{name}/leaves")
    groups = _stages(_numbered(named, ["key", "digest", "claim"], name), run_levels, name)
    subroots = _roots(groups, FANOUT**run_levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("claim"), F.col("root").alias("digest"),
        F.lit(None).cast("long").alias("key"))
    # The top tree has one leaf a group; its claim carries the group's name to the proofs.
    top = _stages(_numbered(subroots, ["claim"], f"{name}/top"), run_levels, f"{name}/top")
    return Manifest(groups, top, run_levels)


def group_name(group: Column) -> Column:
    """A text that is never null and sorts as the group does, a null first."""
    return F.coalesce(F.concat(F.lit("="), group), F.lit(""))


def _extract(emit: Callable, schema: pa.Schema, run_levels: int) -> Callable:
    """A function of batches of runs, each with the path of its root, over all their items."""

    def extract(batches):
        for batch in batches:
            for row in batch.to_pylist():
                count, levels = len(row["keys"]), min(run_levels, levels_for(row["nodes"]))
                first, out = row["run"] * FANOUT**run_levels, []
                for leaf in range(count):
                    before, after = siblings(row["log"], count, levels, leaf)
                    node = row["log"][position(0, leaf, count, levels)]
                    out.append(emit(row, first + leaf, leaf, node,
                                    before + (row["before"] or []), after + (row["after"] or [])))
                for at in range(0, count, 512):
                    columns = zip(*out[at : at + 512])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return extract


def _path(row, item, leaf, node, before, after):
    return row["claims"][leaf] or row["tree"], item, before, after


def _proof(row, item, leaf, node, before, after):
    folded = row["claims"][leaf]
    for left, right in zip(before, after):
        folded = digest(left + folded + right)
    return row["tree"], row["keys"][leaf], node, digest("".join(a + b for a, b in zip(before, after))), folded


def _with_paths(runs: DataFrame, paths: DataFrame) -> DataFrame:
    above = paths.select(F.col("tree").alias("_tree"), F.col("item").alias("_item"), "before", "after")
    return runs.join(above, (F.col("tree") == F.col("_tree")) & (F.col("run") == F.col("_item")), "left").drop(
        "_tree", "_item")


def _paths_of_runs(stages: list[DataFrame], of_roots: DataFrame, run_levels: int) -> DataFrame:
    """The leaves' runs with the siblings above each run's root.

    ``of_roots`` has the path of each tree's own root (``tree``, item 0). It goes down stage
    by stage: what a stage's items have above them is the path of the next stage's runs.
    """
    size, below = FANOUT**run_levels, None
    for stage in reversed(stages):
        done = _with_paths(stage.where(F.col("nodes") <= size), of_roots)
        if below is not None:
            done = done.unionByName(_with_paths(stage.where(F.col("nodes") > size), below))
        below = done.mapInArrow(_extract(_path, _PATHS, run_levels), PATHS)
    return done


def proofs(manifest: Manifest) -> DataFrame:
    """Per row its group, key and logged ``leaf``, the digest of all siblings from its family
    up to the root (``proof``), and the root that its claimed digest leads to (``folded``)."""
    nothing = manifest.top[0].sparkSession.createDataFrame([], PATHS)
    levels = manifest.run_levels
    tops = _paths_of_runs(manifest.top, nothing, levels).mapInArrow(_extract(_path, _PATHS, levels), PATHS)
    subroots = stored(tops.withColumn("item", F.lit(0).cast("long")), "manifest/paths")
    return _paths_of_runs(manifest.groups, subroots, levels).mapInArrow(
        _extract(_proof, _PROOFS, levels), PROOFS)
