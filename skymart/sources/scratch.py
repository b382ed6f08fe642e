"""Materialize intermediate results in a scratch directory shared by the cluster.

Reused results are written under ``spark.checkpoint.dir``, where they survive executor loss. They are read lazily,
so a job cannot tell when they are safe to delete. Use an age-based retention policy to clean up the directory.
"""

from __future__ import annotations

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skymart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_get_scratch_dir(spark)}/skymart/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back.

    This truncates the lineage. Unlike a checkpoint, it also gives the optimizer accurate size statistics, so later
    joins broadcast the rows only if they fit ``spark.sql.autoBroadcastJoinThreshold`` and shuffle them otherwise.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return aggregate metrics observed during the write, without an extra scan."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def broadcast_if_small(rows: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Materialize narrow, fixed-width rows and add a broadcast hint if there are at most ``max_rows``."""
    materialized_df, metrics = materialize_with(rows, rows=count("*"))
    return (
        broadcast(materialized_df) if metrics["rows"] <= max_rows else materialized_df
    )
