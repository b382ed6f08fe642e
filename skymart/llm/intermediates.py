"""Materialize small intermediate tables without writing one small file per shuffle partition."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame

from skymart.sources import scratch

_INPUT_BYTES_PER_FILE = 32 << 20
_AQE_COALESCE_CONFIGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def _compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition a result with small inputs to as few as one file per core, unless AQE coalescing is enabled."""
    spark = rows.sparkSession
    if all(
        spark.conf.get(config_key).lower() == "true"
        for config_key in _AQE_COALESCE_CONFIGS
    ):
        return rows
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        plan_leaves.apply(i).stats().sizeInBytes() for i in range(plan_leaves.size())
    )
    n_files = max(
        input_bytes // _INPUT_BYTES_PER_FILE, spark.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(n_files)
        if 4 * n_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else rows
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared scratch directory and read them back."""
    return scratch.materialize(_compact_small_output(rows))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and return them with the aggregate metrics collected during the write."""
    return scratch.materialize_with(_compact_small_output(rows), **metrics)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-width rows, adding a broadcast hint only if the row count is small enough."""
    return scratch.broadcast_if_small(_compact_small_output(rows))
