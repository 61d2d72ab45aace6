"""Graph operators whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.operators.joins import join_lookup
from marksdue.runtime import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve ``node -> target`` edges, at most one per node, to each chain's terminal node.

    Returns ``node``, its final ``target``, the number of ``hops`` and ``ended``, which is false if
    the chain leads into a cycle. A self-loop is terminal. Uses pointer jumping: each iteration
    doubles the distance covered, and once one resolves no new chain, only cycles remain.
    """
    paths = edges.selectExpr(
        "node",
        "target",
        "CAST(node <> target AS bigint) AS hops",
        "node = target AS ended",
    )
    unresolved_count = None
    while True:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        extended = (
            paths.filter("NOT ended")
            .join(next_paths, "target", "left")
            .selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        paths = materialize(
            paths.filter("ended").unionByName(extended).hint("rebalance")
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
        if unresolved_count in (0, previous_count):
            return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    The minimum node itself has no output row. Implements the alternating large-star and
    small-star algorithm of Kiveris et al. (2014). Neighbours are only aggregated or joined, so
    the adjacency list of a high-degree node does not have to fit in one task.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return join_lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = join_lookup(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_lesser) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
