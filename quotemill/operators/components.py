"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.sql import aliased_columns
from quotemill.operators.skew import join_summary
from quotemill.session import checkpoint


def _with_min_neighbour(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    min_neighbours = edges.groupBy("node").agg(
        *aliased_columns(least="least(node, min(parent))")
    )
    return (
        join_summary(edges, min_neighbours, ["node"], spread_by="parent"),
        min_neighbours,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    edges_with_min, _ = _with_min_neighbour(edges.union(edges.select("parent", "node")))
    return (
        edges_with_min.filter("parent > node")
        .selectExpr("parent AS node", "least AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min, min_neighbours = _with_min_neighbour(edges)
    reparented = edges_with_min.filter("parent <> least").selectExpr(
        "parent AS node", "least AS parent"
    )
    return reparented.union(min_neighbours).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    node_roles = edges.selectExpr("node", "true AS is_child").union(
        edges.selectExpr("parent", "false")
    )
    return (
        node_roles.groupBy("node")
        .agg(*aliased_columns(tangled="any(is_child) AND count(*) > 1"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``parent`` to one edge from each node to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The number of iterations is logarithmic in the path length, and no step collects a node's adjacency list.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges
