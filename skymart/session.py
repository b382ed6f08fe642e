"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Exceptions raised by a failed read, write or job. Programming errors in the caller are not included.
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the command line and tests. No job depends on this configuration."""
    builder = SparkSession.builder.appName("skymart").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Submit one Spark action per item concurrently, since running small jobs sequentially underutilizes the cluster.

    Results are returned in the order of ``items``. The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return tuple(map_concurrently(spark, lambda action: action(), actions))


def describe_failure(error: Exception) -> str:
    """Return a one-line error message for a job report, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
