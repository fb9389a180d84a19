"""Connected components of an undirected graph given as an edge table.

Alternating large-star and small-star steps (Kiveris et al., *Connected Components in
MapReduce and Beyond*, SoCC 2014) turn every component into a star around its smallest
node in O(log^2 n) rounds. Each step is a group-by and a join; edges are stored once as
(larger, smaller) and checkpointed after every round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()


def _with_low(edges: DataFrame, low: DataFrame) -> DataFrame:
    """``edges`` with ``m`` of their node ``a``.

    Null-safe equality makes Spark deal out both sides anew, and only then can adaptive
    execution split the edges of a hub over several tasks.
    """
    low = low.withColumnRenamed("a", "centre")
    return edges.join(low, F.col("a").eqNullSafe(F.col("centre"))).drop("centre")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    moved = _with_low(both.where(F.col("b") > F.col("a")), low)
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = _with_low(edges, low)
    spokes = joined.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = low.select("a", F.col("m").alias("b"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    heads = edges.select(F.col("a").alias("n")).distinct()
    inner = edges.select(F.col("b").alias("n")).distinct().join(heads, "n")
    multi = edges.groupBy("a").count().where(F.col("count") > 1)
    return inner.limit(1).count() == 0 and multi.limit(1).count() == 0


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node``, ``component`` = smallest node of its component, for every node with an edge.

    ``edges`` has columns ``a`` and ``b`` (any direction, duplicates allowed).
    """
    from tallyrig.session import checkpoint_root

    checkpoint_root(edges.sparkSession)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(roots)


def components(nodes: DataFrame, edges: DataFrame, node: str = "record_id") -> DataFrame:
    """Every node with ``component_id`` (smallest id of its component) and ``component_size``.

    Nodes without edges form components of their own.
    """
    from tallyrig.session import checkpoint_root

    checkpoint_root(nodes.sparkSession)
    labels = component_labels(edges)
    every = nodes.select(F.col(node)).join(labels, nodes[node] == labels["node"], "left")
    every = every.select(node, F.coalesce(F.col("component"), F.col(node)).alias("component_id"))
    sizes = every.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return every.join(sizes, "component_id").select(node, "component_id", "component_size")
