"""Approximate aggregations using Spark's built-in sketches, which are mergeable and bounded in size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    split,
    xxhash64,
)

from skymart.functions.cells import null_if_missing
from skymart.operators.star import StarSchema, star_join
from skymart.schemas import FEED_FLIGHTS, STAGED_FLIGHTS
from skymart.sources.catalog import Source, Target, open_target, scan_table

# These sketch sizes give a KLL rank error of about 0.15% and an HLL standard error of about 0.8%.
_KLL_K = 2048
_HLL_BITS = 14
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def _group_by_year_and_overall(sketches_df: DataFrame, key: str):
    return sketches_df.groupingSets([[key, "source_year"], [key]], key, "source_year")


def approx_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each airline's p50, p90 and p99 arrival delay per source year and overall (null ``source_year``).

    The overall quantiles come from merging the yearly sketches, which avoids a second pass over the fact table.
    """
    star = StarSchema.open(spark, source).arrived()
    yearly_df = star.facts.groupBy("airline_key", "source_year").agg(
        count("*").alias("flights"),
        kll_sketch_agg_bigint("arrival_delay", _KLL_K).alias("sketch"),
    )
    merged_df = _group_by_year_and_overall(
        star_join(yearly_df, star.tables, ["airline_code"]), "airline_code"
    ).agg(
        F.sum("flights").alias("flights"),
        kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch"),
    )
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        .cast("double")
        .alias(f"p{percentile}")
        for percentile in (50, 90, 99)
    )
    return merged_df.select("airline_code", "source_year", "flights", *quantiles)


def approx_distinct_aircraft(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate the distinct aircraft departing each airport per source year and overall (null ``source_year``).

    The yearly sketches are saved as ``aircraft_sketches``, so any other set of years or airports can be counted
    later without rescanning the flights.
    """
    flights_df = scan_table(spark, source, STAGED_FLIGHTS).dropna(
        subset=["origin_airport", "tail_number"]
    )
    # Hash the tail number because the sketch ignores empty strings.
    yearly_df = flights_df.groupBy("origin_airport", "source_year").agg(
        count("*").alias("flights"),
        hll_sketch_agg(xxhash64("tail_number"), _HLL_BITS).alias("sketch"),
    )
    saved_df = open_target(spark, target).save("aircraft_sketches", yearly_df)
    return _group_by_year_and_overall(saved_df, "origin_airport").agg(
        F.sum("flights").alias("flights"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
    )


def approx_busiest_routes(
    spark: SparkSession, source: Source, one_in_n: int = 500
) -> DataFrame:
    """Find routes that make up at least ``1 / one_in_n`` of the raw feed, using a frequent-items sketch.

    Raw airport codes are unvalidated, so route cardinality is unbounded, while the sketch size is bounded. The sketch
    never undercounts, and with 16 counters per reportable route it overcounts by less than 25% of the threshold.
    """
    airport_cols = ["origin_airport", "destination_airport"]
    feed_df = scan_table(spark, source, FEED_FLIGHTS)
    routes_df = feed_df.select(
        *(null_if_missing(col(name)).alias(name) for name in airport_cols)
    ).dropna()
    # The sketch takes a single string. Prefix the origin's length so the key is unambiguous for any airport codes.
    encoded_df = routes_df.selectExpr(
        "concat(length(origin_airport), ':', origin_airport, destination_airport) as route",
        f"spark_partition_id() % {_MERGE_GROUPS} as merge_group",
    )
    num_counters = 16 * one_in_n
    partial_df = encoded_df.groupBy("merge_group").agg(
        count("*").alias("flights"),
        expr(f"approx_top_k_accumulate(route, {num_counters}) as sketch"),
    )
    # Group by a constant so an empty feed returns no rows. A global aggregate would have no sketch to read.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("flights").alias("total_flights"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
    )
    top_df = merged_df.selectExpr(
        "total_flights", f"inline(approx_top_k_estimate(sketch, {2 * one_in_n}))"
    )
    frequent_df = top_df.where(
        col("count") * one_in_n >= col("total_flights")
    ).withColumn("parts", split("item", ":", 2))
    return frequent_df.selectExpr(
        "left(parts[1], cast(parts[0] as int)) as origin_airport",
        "substring(parts[1], cast(parts[0] as int) + 1) as destination_airport",
        "count as estimated_flights",
        "total_flights",
    )
