"""Actor and state networks: PageRank over who acts on whom, and state link clusters.

Both are iterative DataFrame jobs. The edge table is aggregated once, partitioned by
its source node and persisted; each iteration joins it with the current node values
and reduces by target node. Node values are persisted every iteration and written
with a reliable ``checkpoint()`` (to the session's checkpoint folder) every few
iterations, so the plan stays short and a lost executor recomputes only from the
last checkpoint. Only a scalar per iteration (the change) reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpulse.functions.parse import state_of_region
from eventpulse.session import shared_dir


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit("null"))


def pagerank(rows: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300,
             src: str = "Actor1Code", dst: str = "Actor2Code") -> DataFrame:
    """PageRank of every actor code on the weighted directed graph of events.

    Nodes are all codes present (not NULL or ``null``) on either side. Each row with
    both codes present and different adds weight 1 to ``src -> dst``. Rank flows
    along out-edges in proportion to weight; nodes without out-edges spread theirs
    evenly over all nodes; ranks sum to 1. Iterates until the L1 change is below
    ``tol`` (the remaining error is then below ``tol * damping / (1 - damping)``).
    """
    spark = rows.sparkSession
    shared_dir(spark)
    pairs = rows.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    nodes = (
        pairs.where(_present("src")).select(F.col("src").alias("actor"))
        .unionByName(pairs.where(_present("dst")).select(F.col("dst").alias("actor")))
        .distinct()
    )
    weights = pairs.where(_present("src") & _present("dst") & (F.col("src") != F.col("dst"))).groupBy(
        "src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = (
        weights.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    nodes = nodes.join(out_w.select(F.col("src").alias("actor"), F.lit(False).alias("_has_out")),
                       "actor", "left").select(
        "actor", F.col("_has_out").isNull().alias("dangling"))
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "actor string, rank double")

    ranks = nodes.select("actor", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        contrib = edges.join(ranks.select(F.col("actor").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("actor")).agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib, "actor", "left").select(
            "actor", "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.abs(F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0)) - F.col("rank")).alias("_d"),
        )
        # The new ranks reference the old ones twice (through the edges and directly),
        # so the plan would double every iteration; a reliable checkpoint keeps it flat.
        new = new.checkpoint()
        stats = new.agg(F.sum("_d").alias("d"),
                        F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("m")).first()
        ranks = new.drop("_d")
        dangling_mass = stats["m"] or 0.0
        if stats["d"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['d']:.3g} after {max_iter} iterations")
    edges.unpersist()
    return ranks.select("actor", "rank")


def state_links(rows: DataFrame, min_links: int = 20, country: str = "US") -> DataFrame:
    """Undirected state pairs (a < b) linked by at least ``min_links`` event rows whose
    first actor is based in one state and acts in another."""
    a = state_of_region("Actor1Geo_ADM1Code")
    b = state_of_region("ActionGeo_ADM1Code")
    linked = rows.where(
        (F.col("Actor1Geo_CountryCode") == F.lit(country))
        & (F.col("ActionGeo_CountryCode") == F.lit(country))
        & a.rlike(r"^[A-Za-z]{2}\z") & b.rlike(r"^[A-Za-z]{2}\z") & (a != b)
    ).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    return linked.groupBy("a", "b").agg(F.count(F.lit(1)).alias("links")).where(
        F.col("links") >= F.lit(min_links))


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected edges ``a - b`` that has a smaller
    node in its component; the root is the smallest one.

    Each round links every node's larger neighbours to its smallest neighbour, then every
    node's other smaller neighbours to the smallest (large and small stars). The longest
    path about halves per round, and rounds go on until nothing changes.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).where("node != root").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()
        if state == seen:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = small.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct().checkpoint()


def link_components(rows: DataFrame, min_links: int = 20, country: str = "US") -> DataFrame:
    """Each state appearing in any link, with the alphabetically smallest state it is
    connected to through edges of at least ``min_links`` rows (itself if none).

    The events are read once, into the counts of linked state pairs.
    """
    a = state_of_region("Actor1Geo_ADM1Code")
    b = state_of_region("ActionGeo_ADM1Code")
    shared_dir(rows.sparkSession)
    pairs = rows.where(
        (F.col("Actor1Geo_CountryCode") == F.lit(country))
        & (F.col("ActionGeo_CountryCode") == F.lit(country))
        & a.rlike(r"^[A-Za-z]{2}\z") & b.rlike(r"^[A-Za-z]{2}\z") & (a != b)
    ).groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).agg(
        F.count(F.lit(1)).alias("links")).checkpoint()
    states = pairs.select(F.explode(F.array("a", "b")).alias("state")).distinct()
    roots = connected(pairs.where(F.col("links") >= min_links))
    return states.join(roots.withColumnRenamed("node", "state"), "state", "left").select(
        "state", F.coalesce("root", "state").alias("component"))
