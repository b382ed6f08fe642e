"""Modularity-based community detection using a parallel variant of the Louvain method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, first

from skymart.operators.graphs.components import connected_components
from skymart.sources.scratch import materialize, materialize_with


def detect_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each ``node``, its ``strength`` (weighted degree) and its ``community``, labelled by its lowest node.

    Edges need a ``weight`` and are treated as undirected. Nodes move to the neighbouring community with the highest
    modularity gain until the estimated gain of all moves falls below ``tolerance``. Each community is then collapsed
    into one node, and the process repeats until no node moves. Every community is connected, and the result is
    deterministic.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) as (src, dst)", "weight"
    )
    adjacency, metrics = materialize_with(
        _sum_edge_weights(symmetric_edges), total=F.sum("weight")
    )
    nodes = materialize(_init_singleton_communities(adjacency))

    membership = nodes
    level_edges = adjacency
    level_nodes = nodes
    while (
        metrics["total"]
        and (
            assignments := _move_nodes(
                level_edges, level_nodes, metrics["total"], tolerance
            )
        )
        is not None
    ):
        membership = _relabel(membership, "community", assignments)
        level_edges = materialize(
            _sum_edge_weights(
                _relabel(_relabel(level_edges, "src", assignments), "dst", assignments)
            )
        )
        level_nodes = materialize(_init_singleton_communities(level_edges))
    membership = materialize(membership)

    # Moving a node can disconnect its old community. Splitting that into its components always increases modularity.
    endpoints = edges.selectExpr("src", "dst", "src as from_group", "dst as to_group")
    internal_edges = _relabel(
        _relabel(endpoints, "from_group", membership), "to_group", membership
    ).where("from_group = to_group")
    components = connected_components(materialize(internal_edges.select("src", "dst")))
    return nodes.join(components, "node", "left").selectExpr(
        "node", "strength", "coalesce(component, node) as community"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    """Assign each node to its own community. A community's ``size`` is the total strength of its nodes."""
    strengths = edges.groupBy("src").agg(F.sum("weight").alias("strength"))
    return strengths.selectExpr(
        "src as node", "strength", "src as community", "strength as size"
    )


def _relabel(df: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their community labels."""
    labels = nodes.selectExpr(f"node as {column}", "community as _label")
    return df.join(labels, column).drop(column).withColumnRenamed("_label", column)


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total: int, tolerance: float
) -> DataFrame | None:
    """Run the local moving phase and return the new assignments, or None if no move improves modularity."""
    assignments = None
    while True:
        moves = select_compatible_moves(_find_best_moves(edges, nodes, total), total)
        reassigned = nodes.join(moves, "node", "left").withColumn(
            "community", coalesce("target", "community")
        )
        updated = reassigned.withColumn(
            "size", F.sum("strength").over(Window.partitionBy("community"))
        )
        updated, metrics = materialize_with(updated, promise=F.sum("gain") * 2 / total)
        if metrics["promise"] is None:
            return assignments
        nodes = assignments = updated.drop("target", "gain")
        if metrics["promise"] < tolerance:
            return assignments


def _find_best_moves(edges: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Return the best ``target`` and its ``gain``, in units of weight, for each node that gains by moving alone."""
    neighbours = nodes.selectExpr(
        "node as dst", "community as target", "size as target_size"
    )
    community_edges = edges.where("src != dst").join(neighbours, "dst")
    community_edges = community_edges.groupBy(
        col("src").alias("node"), "target", "target_size"
    ).agg(F.sum("weight").alias("tie"))

    # Score each community by the node's edge weight to it, minus the weight expected under the null model.
    score_expr = f"tie - strength / {total}d * target_size"
    candidates = community_edges.join(nodes, "node").groupBy(
        "node", "strength", "community", "size"
    )
    candidates = candidates.agg(
        expr(
            f"max(struct({score_expr} as worth, target)) filter (where target != community) as best"
        ),
        expr("sum(if(target = community, tie, 0)) as own_tie"),
    )
    gain_expr = f"best.worth - (own_tie - strength / {total}d * (size - strength))"
    moves = candidates.selectExpr(
        "node", "strength", "community", "best.target", f"{gain_expr} as gain"
    )
    return moves.where("gain > strength * 1e-9")


def select_compatible_moves(candidate_moves: DataFrame, total: int) -> DataFrame:
    """Return each candidate ``node`` and its ``gain``, with ``target`` set only if the move is accepted.

    Simultaneous moves must not reduce modularity. In one pass, a community therefore either gains or loses nodes,
    depending on its best move, which prevents swaps. Moves into or out of a community are also ranked by gain, and
    each must still have a positive gain if all higher-ranked moves are applied. The best move is always accepted.
    """
    endpoints = candidate_moves.selectExpr(
        "*", "stack(2, community, false, target, true) as (side, enters)"
    )
    gain_window = Window.partitionBy("side").orderBy(desc("gain"), "node")
    accepts_nodes = first("enters").over(gain_window)
    endpoints = endpoints.withColumn("takes", accepts_nodes).withColumn(
        "load", expr("if(enters = takes, strength, 0)")
    )
    ranked = endpoints.withColumn(
        "ahead", F.sum("load").over(gain_window) - col("load")
    )
    allowed_expr = (
        f"bool_and(enters = takes) and gain > strength / {total}d * sum(ahead)"
    )
    evaluated = ranked.groupBy("node", "strength", "gain", "target").agg(
        expr(f"{allowed_expr} as allowed")
    )
    return evaluated.selectExpr("node", "gain", "if(allowed, target, null) as target")
