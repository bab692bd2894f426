"""Transitive clusters of linked records: connected components of the exact-link graph.

Most records only hang on one or two keys that they share with others. They are peeled off first: each is tied to one of
its neighbours, and its other neighbours are connected with that one instead. What remains is a small graph of keys.

There, every round turns the edges into stars in two steps. The large step connects each node's larger neighbours with
the smallest node it knows, the small step does so with its smaller neighbours and itself. Edges never become more, long
paths shrink by a constant factor or better, and in the end every node has one edge, to the smallest name of its
component. A hub such as a shared kitchen's tax id costs one row of a grouped ``min`` per task. Each round's edges are
checkpointed to the session's checkpoint folder to keep the plan short and to survive lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# First character of the names of hubs; it sorts after every record's name, so no hub names a cluster.
HUB = "~"
PEELS = 2  # times that nodes are peeled off before stars are made; the second takes the keys that few records share


def edges_through_hubs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Edges (src, dst) that connect each ``node`` of ``left`` with each of ``right`` that has equal keys.

    Both link to a hub named after the keys, so m and n records cost m + n edges instead of m * n. A key that only
    one side has gets no hub: it would connect records of the same side. NULL equals nothing.
    """
    def to_hub(df: DataFrame) -> DataFrame:
        # Adding zero makes -0.0 and 0.0 one key, as they are in a join.
        values = [(F.col(k) + 0.0 if dict(df.dtypes)[k] == "double" else F.col(k)).alias(k) for k in keys]
        complete = df.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
        return complete.select(F.col("node").alias("src"), F.concat(F.lit(HUB), F.to_json(F.struct(*values))).alias("dst"))

    a, b = to_hub(left), to_hub(right)
    return a.join(b.select("dst").distinct(), "dst", "left_semi").unionByName(
        b.join(a.select("dst").distinct(), "dst", "left_semi")).select("src", "dst")


def _cut(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before computing clusters")
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours with the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours with the smallest of them; edges lead from ``u`` to smaller ``v``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smallest.withColumnRenamed("m", "v").unionByName(moved).distinct()


def _peel(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, root) of the nodes without a smaller neighbour, tied to their greatest one, and the edges among the rest.

    No two such nodes are neighbours, so all can leave at once. The others of a node's neighbours are connected with its
    greatest one, which keeps together what it connected and makes the edges fewer by one for each node that leaves.
    """
    inner = edges.select(F.col("u").alias("v"), F.lit(True).alias("inner")).distinct()
    top = F.when(F.col("inner").isNull(), F.max("u").over(Window.partitionBy("v")))
    seen = _cut(edges.join(inner, "v", "left").select("u", "v", top.alias("top")))
    stay = seen.where("top IS NULL").select("u", "v")
    moved = seen.where("u != top").select(F.col("top").alias("u"), F.col("u").alias("v"))
    return seen.where("u = top").select(F.col("v").alias("node"), F.col("top").alias("root")), stay.unionByName(moved).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, cluster, cluster_size) for every node; ``edges`` has ``src`` and ``dst`` node names.

    Isolated nodes are clusters of size 1. Edge endpoints missing from ``nodes`` are added, except for hubs, which
    connect records but are none.
    """
    known = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    links = _cut(known.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    stars, peeled = links.where("u != v"), []
    for _ in range(PEELS):
        tied, stars = _peel(stars)
        peeled.append(tied)
    stars, before = _cut(stars), None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before, stars = state, _cut(_small_star(_large_star(stars)))

    rooted = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    for tied in reversed(peeled):
        above = rooted.select(F.col("node").alias("root"), F.col("root").alias("_r"))
        rooted = rooted.unionByName(tied.join(above, "root", "left").select("node", F.coalesce("_r", "root").alias("root")))
    rooted = _cut(rooted)

    def is_record(name: str):
        return ~F.col(name).startswith(HUB)

    # A root has no row of its own in ``rooted``.
    groups = rooted.where(is_record("node")).groupBy(F.col("root").alias("_root")).agg(F.min("node").alias("_min"), F.count("*").alias("_n"))
    groups = groups.select(
        "_root", F.when(is_record("_root"), F.least("_min", "_root")).otherwise(F.col("_min")).alias("_cluster"),
        (F.col("_n") + is_record("_root").cast("long")).alias("_n"))
    lone = F.lit(None).cast("string").alias("root")
    loops = links.where("u = v").select(F.col("u").alias("node"), lone)
    every = nodes.select("node", lone).unionByName(loops).unionByName(rooted).unionByName(rooted.select(F.col("root").alias("node"), lone))
    placed = every.where(is_record("node")).groupBy("node").agg(F.max("root").alias("root"))
    return placed.join(groups, F.coalesce("root", "node") == F.col("_root"), "left").select(
        "node", F.coalesce("_cluster", "node").alias("cluster"), F.coalesce("_n", F.lit(1)).cast("long").alias("cluster_size"))


def carry_over_ids(stored: DataFrame | None, clusters: DataFrame, refresh: str) -> DataFrame:
    """(node, stable_id, previous_id): ids for ``clusters`` that keep those of the refresh before.

    ``stored`` holds the (node, stable_id) of that refresh; None for the first one. A cluster prefers the stored id
    with which it shares most nodes; of several clusters preferring one id, the one sharing most nodes keeps it.
    Ties go to the smaller text. Every other cluster is named after ``refresh`` and its cluster value.
    """
    named = F.concat(F.lit(f"{refresh}:"), F.col("cluster"))
    if stored is None:
        return clusters.select("node", named.alias("stable_id"), F.lit(None).cast("string").alias("previous_id"))
    both = clusters.select("node", "cluster").join(
        stored.select("node", F.col("stable_id").alias("previous_id")), "node", "left"
    )
    shared = both.where("previous_id IS NOT NULL").groupBy("cluster", "previous_id").agg((-F.count("node")).alias("n"))
    wish = shared.groupBy("cluster").agg(F.min(F.struct("n", "previous_id")).alias("w")).select("cluster", "w.*")
    kept = wish.groupBy("previous_id").agg(F.min(F.struct("n", "cluster")).alias("k")).select(
        F.col("k.cluster").alias("cluster"), F.col("previous_id").alias("kept")
    )
    return both.join(kept, "cluster", "left").select("node", F.coalesce("kept", named).alias("stable_id"), "previous_id")


def cluster_size_distribution(clusters: DataFrame) -> DataFrame:
    """Per cluster size: clusters, records and clusters holding nodes of two or more sources."""
    per = clusters.groupBy("cluster").agg(
        F.first("cluster_size").alias("cluster_size"),
        F.count_distinct(F.substring_index("node", ":", 1)).alias("_sources"),
    )
    return per.groupBy("cluster_size").agg(
        F.count(F.lit(1)).alias("clusters"),
        (F.count(F.lit(1)) * F.first("cluster_size")).cast("long").alias("records"),
        F.count(F.when(F.col("_sources") >= 2, 1)).alias("multi_source"),
    )
