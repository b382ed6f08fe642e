"""Map node names to integer ids, which are faster to join and group on in every iteration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skymart.operators.numbering import assign_row_ids, name_blocks
from skymart.sources.scratch import materialize


@dataclass(frozen=True)
class IndexedGraph:
    """A graph with integer node ids, assigned in name order. ``nodes`` maps each ``node`` id to its ``name``."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_named_edges(
        cls, edges: DataFrame, graph_keys: Sequence[str] = ()
    ) -> IndexedGraph:
        """Index the nodes of ``edges``. Names are scoped by ``graph_keys``, so many graphs can be processed as one."""
        edges = materialize(edges)
        names = edges.selectExpr(
            *graph_keys, "explode(array(src, dst)) as name"
        ).distinct()
        indexed = assign_row_ids(
            names, "node", [*graph_keys, "name"], blocks=name_blocks("name")
        )
        nodes = materialize(indexed.withColumn("node", col("node").cast("int")))
        for endpoint in ("src", "dst"):
            edges = edges.join(
                nodes.withColumnRenamed("name", endpoint), [*graph_keys, endpoint]
            )
            edges = edges.drop(endpoint).withColumnRenamed("node", endpoint)
        return cls(nodes, materialize(edges.drop(*graph_keys)))

    def with_names(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in ``columns`` with their names."""
        result = df
        for column in columns:
            names = self.nodes.selectExpr(f"node as {column}", "name")
            result = (
                result.join(names, column)
                .drop(column)
                .withColumnRenamed("name", column)
            )
        return result.select(*df.columns)
