"""Iterative graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.operators.scale.skew import salted_join
from tallyhouse.runtime import materialize


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, including the start nodes.

    `edges` must be acyclic, with one `(node, next)` row for each node that has a successor. Uses
    pointer jumping: each iteration doubles the distance an edge spans.
    """
    reachable = start_nodes.select("node")
    edges = materialize(edges.select("node", "next"))
    while not edges.isEmpty():
        successors = reachable.join(edges, "node").select(col("next").alias("node"))
        reachable = materialize(reachable.union(successors).distinct())
        next_hops = edges.selectExpr("node AS next", "next AS beyond")
        edges = materialize(
            edges.join(next_hops, "next").selectExpr("node", "beyond AS next")
        )
    return reachable


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected `(a, b)` edges. `root` is the smallest node in `node`'s component.

    Root nodes have no row of their own. Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), until every component is a star.
    """
    directed_edges = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS peer")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges.withColumnRenamed("peer", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("peers"), F.min("peer").alias("lowest"))
    )
    return degrees.filter("lowest < node AND peers > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("peer")
        .agg(expr("least(peer, min(node)) AS lowest"))
    )
    return (
        salted_join(edges, min_neighbours, ["peer"])
        .selectExpr("node", "lowest AS peer")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    joined = salted_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(peer = lowest, node, peer) AS node", "lowest AS peer"
    ).distinct()
