"""Clustering of airports into peer groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    expr,
    lit,
    log,
    stddev_pop,
    when,
)

from skymart.functions.measures import (
    group_count,
    group_flag_rate,
    group_mean,
    has_multiple_values,
)
from skymart.operators.clustering import refine_clusters
from skymart.operators.numbering import assign_row_ids, name_blocks
from skymart.operators.star import StarSchema
from skymart.sources.catalog import Source
from skymart.sources.scratch import materialize


def airport_profile_clusters(
    spark: SparkSession, source: Source, clusters: int = 4, more_than: int = 50
) -> DataFrame:
    """Cluster airports with over ``more_than`` flights by volume, cancellation rate, departure delay and distance.

    All four features are standardized, with volume on a log scale. Clusters are initialized as equal-sized groups
    ordered by volume, so no random seed is needed and smaller airports tend to have lower cluster IDs.
    """
    profiles_df = StarSchema.open(spark, source).summarize(
        ["origin_code"],
        more_than,
        flights=group_count(),
        cancellation_rate=group_flag_rate("cancelled_flag"),
        mean_delay=group_mean("departure_delay"),
        mean_distance=group_mean("distance"),
    )
    profiles_df = materialize(
        profiles_df.dropna().withColumnRenamed("origin_code", "airport_code")
    )
    features = {
        "z_size": log("flights"),
        **{f"z_{name}": F.col(name) for name in profiles_df.columns[2:]},
    }
    num_airports, num_distinct, *feature_stats = profiles_df.agg(
        count("*"),
        count_distinct(*features.values()),
        *(
            array(avg(col), when(has_multiple_values(col), stddev_pop(col)))
            for col in features.values()
        ),
    ).first()
    if not num_airports:
        return profiles_df.withColumn("cluster", lit(1))

    k = min(clusters, num_distinct)
    standardized = {
        name: (col - mean) / stddev if stddev else lit(0.0)
        for (name, col), (mean, stddev) in zip(features.items(), feature_stats)
    }
    points_df = assign_row_ids(
        profiles_df,
        "place",
        ["flights", "airport_code"],
        start=0,
        blocks=name_blocks("airport_code"),
    )
    points_df = materialize(
        points_df.withColumns(
            {**standardized, "cluster": _ntile_from_position("place", num_airports, k)}
        )
    )
    return refine_clusters(points_df, [*features], k).select(
        *profiles_df.columns, "cluster"
    )


def _ntile_from_position(index_col: str, num_rows: int, num_buckets: int) -> Column:
    """Compute ``ntile`` from a zero-based row index, avoiding an unpartitioned window."""
    size, remainder = divmod(num_rows, num_buckets)
    return expr(
        f"cast(1 + greatest({index_col} div {size + 1}, ({index_col} - {remainder}) div {size}) as int)"
    )
