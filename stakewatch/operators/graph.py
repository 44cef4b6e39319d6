"""Connected components and nearest sinks of a graph, computed with iterative joins.

Each iteration is staged to shared storage, which truncates lineage and limits recomputation after an
executor loss to one iteration. High-degree nodes are only aggregated or looked up, so their edges
are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from stakewatch.operators.joins import drop_matched, keep_matched, null_safe_join
from stakewatch.sources.scratch import staged

# Compact the per-iteration route tables once there are this many, to keep query plans small.
_MAX_ROUTE_TABLES = 16


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (source, target) together with its reverse."""
    return edges.selectExpr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, group) for the nodes in ``edges`` (source, target); ``group`` is the component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the iteration count is logarithmic in a chain's length. Throughout,
    edges point from the larger node id to the smaller. Self-loops are ignored.
    """
    oriented_edges = edges.select(
        greatest("source", "target").alias("source"),
        least("source", "target").alias("target"),
    )
    current_edges = staged(oriented_edges.filter("source > target").distinct(), "links")
    while not _is_star_forest(current_edges):
        current_edges = staged(_small_star(_large_star(current_edges)), "links")
    members = current_edges.select(
        explode(array("source", "target")).alias("node"), col("target").alias("group")
    )
    return members.distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source").agg(F.min("target").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its target."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("source", "target")
    return null_safe_join(edges, min_neighbours, ["target"]).select(
        "source", coalesce("least", "target").alias("target")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and connect its other targets to that neighbour."""
    source = when(col("target") == col("least"), col("source")).otherwise(col("target"))
    joined_df = null_safe_join(edges, _get_min_neighbours(edges), ["source"])
    return joined_df.select(
        source.alias("source"), col("least").alias("target")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbours = (
        symmetrize_edges(edges)
        .groupBy("source")
        .agg(F.min("target").alias("least"), count("*").alias("n"))
    )
    return neighbours.filter("least < source AND n > 1").isEmpty()


def find_nearest_sinks(edges: DataFrame) -> DataFrame:
    """Return (node, hops, sink) for the nodes in the directed ``edges`` (source, target).

    A sink has no outgoing edges. ``sink`` is the one reached in the fewest hops, with ties broken by smallest id;
    both columns are null if no sink is reachable. Routes propagate backwards from the sinks. Each iteration joins
    only the routes improved by the previous one, and writes only those that it improves itself.
    """
    weighted_edges = staged(
        edges.select("source", "target")
        .distinct()
        .withColumn("length", lit(1).cast("long")),
        "steps",
    )
    nodes = weighted_edges.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    sinks = drop_matched(
        nodes, weighted_edges.select(col("source").alias("node")), ["node"]
    )
    route_dfs = [
        staged(
            sinks.selectExpr("node", "struct(0L AS hops, node AS sink) AS route"),
            "routes",
        )
    ]
    weighted_edges = _contract_chains(weighted_edges)
    while not route_dfs[-1].isEmpty():
        frontier = staged(
            _relax_routes(route_dfs[-1], weighted_edges, route_dfs), "routes"
        )
        route_dfs = (
            [*route_dfs, frontier]
            if len(route_dfs) < _MAX_ROUTE_TABLES
            else [staged(_select_shortest_routes(route_dfs), "routes"), frontier]
        )
    return null_safe_join(nodes, _select_shortest_routes(route_dfs), ["node"]).select(
        "node", "route.hops", "route.sink"
    )


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Skip non-branching nodes by pointer jumping. Each iteration halves every one-way or two-way chain."""
    edge_stats = edges.agg(count("*"), F.sum("length")).first()
    max_route_length = edge_stats[0]
    for _ in range(max_route_length.bit_length()):
        edges = staged(
            _bypass_chain_nodes(edges).filter(col("length") <= max_route_length),
            "steps",
        )
        if edge_stats == (edge_stats := edges.agg(count("*"), F.sum("length")).first()):
            break
    return edges


def _bypass_chain_nodes(edges: DataFrame) -> DataFrame:
    """Extend each edge whose target has one outgoing edge besides the reverse edge, preserving shortest routes."""
    edge = struct("target", "length")
    out_edges = edges.groupBy("source").agg(
        count("*").alias("n"), F.min(edge).alias("one"), F.max(edge).alias("other")
    )
    low_degree_nodes = out_edges.filter("n <= 2").withColumnRenamed("source", "target")
    next_edge = expr(
        "CASE WHEN n = 1 OR other.target = source THEN one WHEN one.target = source THEN other END"
    )
    extended_edges = null_safe_join(edges, low_degree_nodes, ["target"]).select(
        "source",
        coalesce(next_edge["target"], "target").alias("target"),
        (col("length") + zeroifnull(next_edge["length"])).alias("length"),
    )
    return (
        extended_edges.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.min("length").alias("length"))
    )


def _select_shortest_routes(
    route_dfs: Sequence[DataFrame],
    prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    all_routes = reduce(lambda acc, df: acc.union(df), route_dfs)
    return prefilter(all_routes).groupBy("node").agg(F.min("route").alias("route"))


def _relax_routes(
    frontier: DataFrame, edges: DataFrame, route_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Propagate the frontier's routes to its predecessors, keeping those that improve on the best known route."""
    in_edges = null_safe_join(
        edges, frontier.withColumnRenamed("node", "target"), ["target"], "inner"
    )
    candidates = _select_shortest_routes(
        [
            in_edges.selectExpr(
                "source AS node",
                "struct(route.hops + length AS hops, route.sink) AS route",
            )
        ]
    )
    best_known = _select_shortest_routes(
        route_dfs, lambda routes: keep_matched(routes, candidates, ["node"])
    ).withColumnRenamed("route", "known")
    return (
        null_safe_join(candidates, best_known, ["node"])
        .filter("known IS NULL OR route < known")
        .drop("known")
    )
