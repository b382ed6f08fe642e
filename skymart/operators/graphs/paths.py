"""Shortest paths, betweenness centrality and earliest arrival on directed graphs.

Searches from all source nodes run together and expand only the frontier updated by the previous hop. The state has one
row per ``start`` and ``node`` and is partitioned by ``start``. As long as the edges are small enough to broadcast, a
hop therefore needs no shuffle, and all hops in a pass run as a single stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from skymart.sources.scratch import broadcast_if_small, materialize, materialize_with

_HOPS_PER_PASS = 5


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) as node").distinct()


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build the transition table: a self-loop for every state row, plus each outgoing edge for ``active`` rows."""
    self_loops = _distinct_nodes(edges).selectExpr(
        "node", "explode(array(0, 1)) as active", "node as dst", "true as stayed"
    )
    out_edges = edges.withColumnRenamed("src", "node").selectExpr(
        "*", "1 as active", "false as stayed"
    )
    return broadcast_if_small(
        out_edges.unionByName(self_loops, allowMissingColumns=True)
    )


def _advance_one_hop(
    state: DataFrame, transitions: DataFrame, active_expr: str, *aggregates: str
) -> DataFrame:
    """Propagate the state by one hop and aggregate the messages per start and destination node."""
    messages = state.withColumn("active", expr(active_expr).cast("int")).join(
        transitions, ["node", "active"]
    )
    return messages.groupBy("start", col("dst").alias("node")).agg(
        *map(expr, aggregates)
    )


def _previous_value(column: str) -> str:
    """Return a SQL aggregate for the node's value before this hop, which is null for a newly reached node."""
    return f"min(if(stayed, {column}, null))"


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and ``distance`` from each ``start`` to every other reachable ``node``.

    The two are minimized independently. Edges must have a positive ``length``.
    """
    transitions = _build_transitions(edges)
    state = _distinct_nodes(edges).selectExpr(
        "node as start", "node", "0 as hops", "0L as distance", "true as improved"
    )
    min_distance = "min(distance + if(stayed, 0, length))"
    relaxation_aggs = (
        "min(hops + if(stayed, 0, 1)) as hops",
        f"{min_distance} as distance",
        f"{min_distance} is distinct from {_previous_value('distance')} as improved",
    )
    while True:
        state = state.repartition("start")
        for _ in range(_HOPS_PER_PASS):
            state = _advance_one_hop(state, transitions, "improved", *relaxation_aggs)
        state, metrics = materialize_with(state, improved=count_if("improved"))
        if not metrics["improved"]:
            return state.where("start != node").drop("improved")


def betweenness(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its unweighted, unnormalized ``betweenness`` and its count of other ``reachable`` nodes.

    Uses Brandes' algorithm: count the shortest ``paths`` by breadth-first search, then propagate each node's
    dependency (``load``) back to its predecessors in proportion to their path counts. Edges must be unique.
    """
    forward_transitions = _build_transitions(edges.select("src", "dst"))
    visited = _distinct_nodes(edges).selectExpr(
        "node as start", "node", "0 as layer", "1d as paths", "true as new"
    )
    forward_aggs = (
        "min(layer + if(stayed, 0, 1)) as layer",
        f"coalesce({_previous_value('paths')}, sum(paths)) as paths",
        "not bool_or(stayed) as new",
    )
    while True:
        visited = visited.repartition("start")
        for _ in range(_HOPS_PER_PASS):
            visited = _advance_one_hop(
                visited, forward_transitions, "new", *forward_aggs
            )
        visited, metrics = materialize_with(
            visited, new=count_if("new"), depth=expr("coalesce(max(layer), 0)")
        )
        if not metrics["new"]:
            break

    # ``wait`` is the number of hops until a node propagates its dependency to its predecessors.
    backward_transitions = _build_transitions(
        edges.selectExpr("dst as src", "src as dst")
    )
    dependencies = visited.selectExpr(
        "start", "node", f"{metrics['depth']} - layer as wait", "paths", "0d as load"
    )
    dependency_expr = (
        f"{_previous_value('paths')} * sum(if(stayed, 0d, (1 + load) / paths))"
    )
    backward_aggs = (
        f"{_previous_value('wait')} - 1 as wait",
        f"{_previous_value('paths')} as paths",
        f"if({_previous_value('wait')} = 1, {dependency_expr}, {_previous_value('load')}) as load",
    )
    for _ in range(1, metrics["depth"], _HOPS_PER_PASS):
        dependencies = dependencies.repartition("start")
        for _ in range(_HOPS_PER_PASS):
            dependencies = _advance_one_hop(
                dependencies, backward_transitions, "wait = 0", *backward_aggs
            ).where("paths is not null")
        dependencies = materialize(dependencies)

    contributions = dependencies.selectExpr(
        "stack(2, node, if(node = start, 0d, load), 0, start, 0d, if(node = start, 0, 1)) as (node, load, reached)"
    )
    return contributions.groupBy("node").agg(
        F.sum("load").alias("betweenness"), F.sum("reached").alias("reachable")
    )


def earliest_arrivals(
    departures: DataFrame,
    sources: DataFrame,
    graph_keys: Sequence[str],
    min_connection_seconds: int,
) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with the earliest ``moment`` of a journey's last edge into it.

    ``departures`` are edges with a ``moment``. Each edge of a journey must depart at least ``min_connection_seconds``
    after the previous one. Between passes, departures that can no longer improve their destination are pruned. That
    removes nearly all of them once the well-connected nodes are reached.
    """
    node_keys = [*graph_keys, "node"]
    start_sentinel = lit(-(2**62))
    state = sources.select(
        *node_keys, start_sentinel.alias("moment"), lit(True).alias("improved")
    )
    while True:
        frontier = state.where("improved").selectExpr(
            *graph_keys, "node as src", f"moment + {min_connection_seconds} as ready"
        )
        feasible = departures.join(frontier, [*graph_keys, "src"]).where(
            "moment >= ready"
        )
        previous = state.selectExpr(*node_keys, "moment", "moment as before")
        merged = previous.unionByName(
            feasible.selectExpr(*graph_keys, "dst as node", "moment"),
            allowMissingColumns=True,
        )
        merged = merged.groupBy(*node_keys).agg(
            expr("min(moment) as moment"),
            expr("min(moment) is distinct from min(before) as improved"),
        )
        state, metrics = materialize_with(
            merged, improved=count_if("improved"), reached=count("*")
        )
        if not metrics["improved"]:
            return state.where(col("moment") > start_sentinel).drop("improved")
        # Pruning rewrites the departures, which is only worthwhile when a large share of the nodes has just improved.
        if 4 * metrics["improved"] > metrics["reached"]:
            upper_bounds = state.selectExpr(
                *graph_keys, "node as dst", "moment as to_beat"
            )
            remaining = departures.join(
                upper_bounds, [*graph_keys, "dst"], "left"
            ).where("to_beat is null or moment < to_beat")
            departures = materialize(remaining.drop("to_beat"))
