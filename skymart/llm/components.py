"""Connected components for duplicate graphs, which have many small components and possibly one giant component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, min_by, xxhash64

from skymart.llm.intermediates import materialize, materialize_with_metrics

EDGES_PER_TASK = 250_000


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return nodes, nodes[parent]


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(find_local_components(src, dst)), names=["node", "component"]
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with a ``src``-``dst`` edge to a different node.

    A component is identified by one of its nodes. Each round contracts every node into whichever of itself and its
    neighbours ranks first in a pseudo-random order. This removes a constant fraction of the nodes regardless of
    topology (Bögeholz, Brand and Todor, 2020). Once at most ``edges_per_task`` edges remain, a single task labels
    them in memory.
    """
    edges = (
        edges.where("src != dst")
        .selectExpr("least(src, dst) as src", "greatest(src, dst) as dst")
        .distinct()
    )
    edges, metrics = materialize_with_metrics(edges, edges=count("*"))
    if metrics["edges"] <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(_label, "node bigint, component bigint")
        )

    neighbours = edges.selectExpr(
        "stack(4, src, src, src, dst, dst, dst, dst, src) as (node, neighbour)"
    )
    representative = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
    parents = materialize(
        neighbours.groupBy("node").agg(representative.alias("parent"))
    )
    contracted = edges.join(parents.toDF("src", "src_parent"), "src").join(
        parents.toDF("dst", "dst_parent"), "dst"
    )
    parent_labels = connected_components(
        contracted.selectExpr("src_parent as src", "dst_parent as dst"),
        edges_per_task,
        seed + 1,
    )
    labelled = parents.join(parent_labels.toDF("parent", "component"), "parent", "left")
    return materialize(
        labelled.selectExpr("node", "coalesce(component, parent) as component")
    )
