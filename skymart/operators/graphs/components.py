"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skymart.sources.scratch import materialize, materialize_with


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its weakly connected ``component``, labelled by the component's lowest node.

    In each iteration, a node adopts the lowest neighbouring label and propagates it to its parent (hooking), then
    takes its new parent's label (pointer jumping). A long chain therefore converges in a logarithmic number of
    iterations rather than one per edge.
    """
    adjacency = edges.selectExpr("stack(2, src, dst, dst, src) as (node, neighbour)")
    labels = materialize(
        adjacency.groupBy("node").agg(expr("min(least(node, neighbour)) as component"))
    )
    while True:
        candidates = adjacency.join(
            labels.withColumnRenamed("node", "neighbour"), "neighbour"
        )
        candidates = (
            candidates.groupBy("node")
            .agg(F.min("component").alias("offer"))
            .join(labels, "node")
        )
        candidates, metrics = materialize_with(
            candidates, lower=expr("count_if(offer < component)")
        )
        if not metrics["lower"]:
            return labels
        hooks = candidates.selectExpr(
            "explode(array(node, component)) as node", "least(offer, component) as via"
        )
        parents = hooks.groupBy("node").agg(F.min("via").alias("via"))
        labels = materialize(
            parents.join(parents.toDF("via", "component"), "via").drop("via")
        )
