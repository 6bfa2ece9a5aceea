"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

For each anchor and each of its nearest rows of the same label, these are the best rows of
other labels whose score lies within a window below that of the positive one.

Vectors are stored in blocks and read dimension by dimension. An anchor reads its own
largest dimensions first. After each few dimensions, the least and most that the remaining
ones can still add (from the block's minimum and maximum there) bound every row's score, and
rows that can't get into any window any more are dropped. Those left get exact scores.

Components are floor(256 * x) and scores are exact integers. Ties go to the smaller id.

Edge cases: rows without a label or a vector, and those with a component that is null, not
finite or 2^20 or larger in magnitude, take no part; short vectors count as filled with
zeros; of rows with the same id, the smallest by label and vector counts; an anchor without
others of its label gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpulse.llm.rows import buckets_for, stored

POSITIVES = 5
NEGATIVES = 10
LEAST, MOST = 30, 90  # a negative's score in percent of the positive's
STEP = 8  # dimensions read between two looks at the bounds
BLOCK_ROWS = 4096
ANCHOR_ROWS = 4096
MOST_TASKS = 20000

_HITS = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
_HIT_SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in _HITS.split(", ")])


def usable(vectors: DataFrame, label: Column) -> DataFrame:
    """``vec_id, label`` and the whole-number vector ``q`` of every row that takes part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1 << 20))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        "vec_id", label.cast("long").alias("label"), whole.alias("q")).where("label IS NOT NULL")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "q")).alias("row")).select("vec_id", "row.*")


def by_dimension(rows: pa.Table, dims: int) -> np.ndarray:
    """The vectors of a block with one line per dimension."""
    q = rows["q"].combine_chunks()
    width = np.diff(q.offsets.to_numpy())
    matrix = np.zeros((len(rows), dims), np.int64)
    matrix[np.arange(dims) < width[:, None]] = q.flatten().to_numpy()
    return np.ascontiguousarray(matrix.T)


def longest(*tables: pa.Table) -> int:
    return max(1, *(int(np.diff(t["q"].combine_chunks().offsets.to_numpy()).max()) for t in tables))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the smaller id first among equal ones."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def scan(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray,
         windows: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be among the ``k`` best of any window, with their exact scores.

    ``columns`` holds a block by dimension, ``low`` and ``high`` its range in each of them,
    ``rows`` the candidates, ``windows`` the least and greatest score of each window.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * low, anchor * high
    least, most = np.minimum(*ends)[order], np.maximum(*ends)[order]
    score = np.zeros(len(rows), np.int64)
    for at in range(0, len(order), STEP):
        for d in order[at : at + STEP]:
            if anchor[d]:
                score += anchor[d] * columns[d][rows]
        lower, upper = score + least[at + STEP :].sum(), score + most[at + STEP :].sum()
        open_ = np.zeros(len(rows), bool)
        for floor, ceiling in windows:
            sure = lower[(lower >= floor) & (upper <= ceiling)]
            if len(sure) >= k:  # k rows are in for certain: others must be able to reach them
                floor = np.partition(sure, len(sure) - k)[len(sure) - k]
            open_ |= (upper >= floor) & (lower <= ceiling)
        rows, score = rows[open_], score[open_]
        if not len(rows):
            break
    return rows, score


def _nearest(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """Each anchor's best rows of its own label in one block."""
    return _search(rows, anchors, lambda a: [(a["vec_id"], 0, -(1 << 62), 1 << 62)], True)


def _negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """Each anchor's best rows of other labels in one block, for each of its positives."""
    def windows(anchor: dict) -> list[tuple[int, int, int, int]]:
        # A positive below zero has no window: 90% of its score is more than 30% of it.
        return [(p["id"], p["score"], -(-LEAST * p["score"] // 100), MOST * p["score"] // 100)
                for p in anchor["positives"] if p["score"] >= 0]

    return _search(rows, anchors, windows, False)


def _search(rows: pa.Table, anchors: pa.Table, asked_of: Callable, same_label: bool) -> pa.Table:
    anchors = anchors.rename_columns([c.removeprefix("a_") for c in anchors.column_names])
    found: list[np.ndarray] = []
    if len(rows) and len(anchors):
        dims = longest(rows, anchors)
        columns, vectors = by_dimension(rows, dims), by_dimension(anchors, dims).T
        low, high = columns.min(axis=1), columns.max(axis=1)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        k = POSITIVES if same_label else NEGATIVES
        candidates: dict[int, np.ndarray] = {}
        for anchor, vector in zip(anchors.drop_columns("q").to_pylist(), vectors):
            asked, label = asked_of(anchor), anchor["label"]
            if not asked:
                continue
            if label not in candidates:
                candidates[label] = np.flatnonzero((labels == label) == same_label)
            among = candidates[label]
            if same_label:
                among = among[ids[among] != anchor["vec_id"]]
            places, score = scan(vector, columns, low, high, among, [a[2:] for a in asked], k)
            for positive_id, positive_score, floor, ceiling in asked:
                inside = np.flatnonzero((score >= floor) & (score <= ceiling))
                top = inside[_best(score[inside], ids[places[inside]], k)]
                named = np.full((len(top), 3), [anchor["vec_id"], positive_id, positive_score])
                found.append(np.column_stack([named, ids[places[top]], score[top]]))
    hits = np.concatenate(found) if found else np.zeros((0, 5), np.int64)
    return pa.Table.from_arrays([pa.array(c) for c in hits.T], schema=_HIT_SCHEMA)


def _first(hits: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, label: Column | None = None) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` says which rows, by ``vec_id``, are anchors. ``label`` replaces the column of
    that name. Rows and anchors are dealt into blocks of bounded size, and every block of
    anchors meets every block of rows in a task of its own.
    """
    rows = stored(usable(vectors, F.col("label") if label is None else label), "negatives/rows")
    anchors = rows.where(is_anchor)
    n_rows = buckets_for(rows.count(), BLOCK_ROWS)
    n_anchors = buckets_for(anchors.count(), ANCHOR_ROWS)
    tasks = min(n_rows * n_anchors, MOST_TASKS)

    def own_block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every_block(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def compared(of_anchors: DataFrame, search: Callable) -> DataFrame:
        # New names keep the columns of both sides apart, though one table is part of the other.
        asking = of_anchors.select(*[F.col(c).alias(f"a_{c}") for c in of_anchors.columns],
                                   own_block(n_anchors).alias("a_anchors"), every_block(n_rows).alias("a_block"))
        asked = rows.select("*", every_block(n_anchors).alias("anchors"), own_block(n_rows).alias("block"))
        left = asked.repartition(tasks, "anchors", "block").groupBy("anchors", "block")
        right = asking.repartition(tasks, "a_anchors", "a_block").groupBy("a_anchors", "a_block")
        return left.cogroup(right).applyInArrow(search, _HITS)

    nearest = _first(compared(anchors, _nearest), ["anchor_id"], POSITIVES)
    positives = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    asking = stored(anchors.join(positives, "vec_id"), "negatives/anchors")
    return _first(compared(asking, _negatives), ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
