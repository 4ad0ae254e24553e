"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
list never grows, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martlet.functions.expressions import named_exprs
from martlet.operators.joins import join_lookups
from martlet.operators.skew import find_hot_keys
from martlet.sources.scratch import Scratch, stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    ``input_edges`` must have two non-null columns, the endpoints of an undirected edge.
    """
    edges = input_edges.toDF("one", "other").filter("one != other")
    edges = edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()
    with Scratch(input_edges.sparkSession) as scratch:
        edges = scratch.stage(edges, like=input_edges)
        while not _is_star_forest(edges):
            hot_keys = find_hot_keys(edges, "low") + find_hot_keys(edges, "high")
            edges = scratch.stage(
                _small_star(_large_star(edges, hot_keys), hot_keys), like=edges
            )
        return stage(edges.toDF("node", "root"), like=edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*named_exprs(least_node="min(low)"))
        .withColumnRenamed("high", "low")
    )
    joined = join_lookups(edges, min_neighbours, on="low", hot=hot_keys)
    return joined.selectExpr("high", "coalesce(least_node, low) AS low")


def _small_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(*named_exprs(least_node="min(low)"))
    joined = join_lookups(edges, min_neighbours, on="high", hot=hot_keys)
    return joined.selectExpr(
        "if(low = least_node, high, low) AS high", "least_node AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*named_exprs(degree="count(*)", least_node="min(neighbour)"))
    )
    return node_stats.filter("least_node < node AND degree > 1").isEmpty()
