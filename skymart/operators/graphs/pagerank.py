"""PageRank on weighted, directed edges."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from skymart.sources.scratch import broadcast_if_small, materialize, materialize_with

_STEPS = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its total ``outgoing`` weight and PageRank ``score``. Scores sum to 1.

    Dangling nodes distribute their score uniformly, as teleportation does, so the ranks are proportional to the
    solution of ``x = 1 + damping * flow(x)``. Each node tracks its current estimate of ``x`` in ``settled`` and its
    unpropagated residual in ``r0``. Iteration stops when no residual exceeds ``tolerance``, which bounds the relative
    error of every ``x`` by the same amount.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    endpoints = edges.selectExpr("stack(2, src, weight, dst, 0L) as (node, weight)")
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    transitions = edges.withColumnRenamed("src", "node").join(nodes, "node")
    transitions = transitions.select(
        "node", "dst", (damping * col("weight") / col("outgoing")).alias("share")
    )
    # A self-loop with a null share carries each node's state through the aggregation, which avoids a second join.
    transitions = broadcast_if_small(
        transitions.unionByName(
            nodes.selectExpr("node", "node as dst"), allowMissingColumns=True
        )
    )

    index_pairs = list(combinations_with_replacement(range(_STEPS + 1), 2))
    inner_products = expr(
        f"array({', '.join(f'sum(r{i} * r{j} / greatest(settled, 1d))' for i, j in index_pairs)})"
    )
    abs_residual = F.abs(f"r{_STEPS}")
    state = nodes.selectExpr("node", "0d as settled", "1d as r0")
    use_extrapolation = True
    previous_residual = float("inf")
    while True:
        for step in range(1, _STEPS + 1):
            state_aggs = (
                expr(f"sum(if(share is null, {column}, 0d)) as {column}")
                for column in state.columns[1:]
            )
            contributions = state.join(transitions, "node").groupBy(
                col("dst").alias("node")
            )
            state = contributions.agg(
                *state_aggs, expr(f"coalesce(sum(r{step - 1} * share), 0d) as r{step}")
            )
        state, metrics = materialize_with(
            state,
            products=inner_products,
            largest=F.max(abs_residual),
            total=F.sum(abs_residual),
        )
        converged = (metrics["largest"] or 0.0) <= tolerance
        # Plain iteration is guaranteed to reduce the residual. Disable extrapolation once it converges more slowly.
        use_extrapolation = (
            use_extrapolation
            and not converged
            and metrics["total"] <= previous_residual * damping**_STEPS
        )
        state = _extrapolate(
            state,
            (
                _extrapolation_weights(index_pairs, metrics["products"])
                if use_extrapolation
                else np.eye(_STEPS + 1)[-1]
            ),
        )
        if converged:
            break
        previous_residual = metrics["total"]

    total = state.agg(F.sum("settled")).scalar()
    return nodes.join(state, "node").select(
        "node", "outgoing", (col("settled") / total).alias("score")
    )


def _extrapolation_weights(
    index_pairs: list[tuple[int, int]], inner_products: list[float]
) -> np.ndarray:
    """Compute the weights, summing to 1, that minimize the combined residual (reduced rank extrapolation)."""
    gram = np.zeros((_STEPS + 1, _STEPS + 1))
    for (i, j), product in zip(index_pairs, inner_products):
        gram[i, j] = gram[j, i] = product
    weights = np.linalg.solve(
        gram + 1e-14 * np.diag(np.diag(gram)), np.ones(_STEPS + 1)
    )
    return weights / weights.sum()


def _extrapolate(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the weighted mean of the latest iterates and its residual."""
    residual_coefficients = 1 - np.cumsum(weights)
    with_weights = state.withColumns(
        {"w": lit(weights.tolist()), "s": lit(residual_coefficients.tolist())}
    )
    steps = range(len(weights))
    return with_weights.selectExpr(
        "node",
        f"settled + {' + '.join(f's[{step}] * r{step}' for step in steps)} as settled",
        f"{' + '.join(f'w[{step}] * r{step}' for step in steps)} as r0",
    )
