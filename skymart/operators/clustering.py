"""k-means with custom initial cluster assignments, which Spark ML's ``KMeans`` does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, struct

Centres = dict[int, Sequence[float]]


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``cluster`` (lowest ID on ties)."""

    def build_distance_sql(cluster: int) -> str:
        distance = " + ".join(
            f"pow({name} - ({value!r}d), 2)"
            for name, value in zip(features, centres[cluster])
        )
        return f"struct({distance} as distance, {cluster} as cluster)"

    return expr(f"array_min(array({', '.join(map(build_distance_sql, centres))}))")


def refine_clusters(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Run Lloyd's algorithm to convergence, starting from the assignments (1 to ``k``) in the ``cluster`` column.

    The sum of squared distances never increases, so the result is no worse than the initial assignment. An empty
    cluster is reseeded at the farthest point, which requires at least ``k`` distinct points. Each iteration runs one
    aggregation, and only the centres are collected to the driver.
    """
    centres: Centres = {}
    while True:
        means = (
            points.groupBy("cluster").agg(*(avg(name) for name in features)).collect()
        )
        prev_centres, centres = centres, {cluster: mean for cluster, *mean in means}
        if len(centres) == len(prev_centres) == k and all(
            _all_close(centres[key], prev_centres[key]) for key in centres
        ):
            return points
        for empty_cluster in sorted(set(range(1, k + 1)) - set(centres)):
            farthest = F.max(
                struct(_nearest_centre(features, centres)["distance"], *features)
            )
            centres[empty_cluster] = points.agg(farthest).first()[0][1:]
        points = points.drop("cluster").withColumn(
            "cluster", _nearest_centre(features, centres)["cluster"]
        )


def _all_close(left: Sequence[float], right: Sequence[float]) -> bool:
    return all(abs(a - b) < 1e-9 for a, b in zip(left, right))
