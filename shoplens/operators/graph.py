"""Connected components of large sparse graphs, as DataFrame joins.

The graph arrives as an edge list. Group links (a basket joining products, a
session joining accounts) are turned into stars towards the group's smallest
member first, so a group of n members adds n - 1 edges rather than every
pair.

Components follow the alternating large-star / small-star rounds of Kiveris
et al. (2014): each round moves every node's edges towards the smallest
label in its neighbourhood, and the graph converges to one star per
component, centred on its smallest node, in a logarithmic number of rounds
even along long chains. The edge table is checkpointed after each round, so
a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.storage import ensure_checkpoint_dir

MAX_ROUNDS = 200


def group_star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's smallest member.

    ``members`` holds (group, node) rows; duplicates are fine.
    """
    pairs = members.select(group, node).filter(F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    smallest = pairs.groupBy(group).agg(F.min(node).alias("_root"))
    return (
        pairs.join(smallest, group)
        .filter(F.col(node) != F.col("_root"))
        .select(F.col(node).alias("src"), F.col("_root").alias("dst"))
    )


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (lo, hi) with lo < hi, without loops or repeats."""
    return (
        edges.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
        .filter(F.col("lo") != F.col("hi"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    """Each edge from both of its ends, as (u, v)."""
    return e.select(F.inline(F.array(F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")),
                                     F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")))))


def _large_star(e: DataFrame) -> DataFrame:
    sym = _both_ways(e)
    least_near = sym.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return sym.join(least_near, "u").filter(F.col("v") > F.col("u")).select(
        F.col("m").alias("lo"), F.col("v").alias("hi")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    least_below = e.groupBy("hi").agg(F.min("lo").alias("m"))
    return e.join(least_below, "hi").select(F.inline(F.array(
        F.struct(F.col("m").alias("lo"), F.col("lo").alias("hi")), F.struct(F.col("m").alias("lo"), F.col("hi"))))).filter(
        F.col("lo") != F.col("hi")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when the edges form stars: every larger end has one edge, and no smaller end is a larger end.

    Then each star's centre is its smallest node and the stars are exactly
    the components. One aggregation per node; only a single row, if any,
    reaches the driver.
    """
    per_node = _both_ways(e).groupBy("u").agg(
        F.max(F.col("v") > F.col("u")).alias("_lo"), F.count_if(F.col("v") < F.col("u")).alias("_hi"))
    bad = per_node.filter((F.col("_lo") & (F.col("_hi") > 0)) | (F.col("_hi") > 1))
    return bad.limit(1).count() == 0


def star_forest(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One edge (lo, hi) for every node that is not the smallest of its component: ``lo`` is the smallest.

    ``edges`` holds (src, dst) pairs of node ids. Edges that form such stars
    already take no round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _normalise(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(e):
            return e
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    if _is_star_forest(e):
        return e
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id",
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Adds ``component_id`` (smallest node of the component) and ``component_size`` to ``nodes``.

    ``nodes`` has one row per node in column ``node``; ``edges`` holds
    (src, dst) pairs of node ids. Nodes without edges are their own
    component. The sizes are counted per component and joined back, so even
    a component holding most nodes is counted by a distributed aggregation.
    """
    labels = star_forest(edges, max_rounds).select(F.col("hi").alias(node), F.col("lo").alias("_c"))
    labelled = nodes.select(node).distinct().join(labels, node, "left").select(
        node, F.coalesce("_c", F.col(node)).alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labelled.join(sizes, "component_id").select(node, "component_id", "component_size")
