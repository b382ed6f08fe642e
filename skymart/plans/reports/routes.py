"""Route reports: delay percentiles, market concentration and network changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from skymart.functions.measures import group_count
from skymart.operators.quantiles import histogram_quantiles
from skymart.operators.star import StarSchema
from skymart.sources.catalog import Source


def route_delay_percentiles(
    spark: SparkSession, source: Source, more_than: int = 50
) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay for routes whose flight count exceeds ``more_than``."""
    route_keys = ["origin_code", "dest_code"]
    delay_histogram = (
        StarSchema.open(spark, source)
        .arrived()
        .summarize([*route_keys, "arrival_delay"], flights=group_count())
    )
    percentiles = histogram_quantiles(
        delay_histogram,
        route_keys,
        "arrival_delay",
        "flights",
        p50=50,
        p90=90,
        p99=99,
        max_delay=100,
    )
    return percentiles.where(col("flights") > more_than)


def route_market_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the leading airline and the Herfindahl index (10,000 for a monopoly) for each airport pair and year."""
    flown = (
        StarSchema.open(spark, source)
        .flown()
        .where("origin_airport_key != dest_airport_key")
        .with_attributes("year")
    )
    routes = flown.summarize(
        ["year", "origin_code", "dest_code", "airline_code"], flights=group_count()
    )
    airline_counts = routes.groupBy(
        "year",
        least("origin_code", "dest_code").alias("airport_a"),
        greatest("origin_code", "dest_code").alias("airport_b"),
        "airline_code",
    ).agg(F.sum("flights").alias("own"))
    return airline_counts.groupBy("year", "airport_a", "airport_b").agg(
        expr("sum(own) as flights"),
        expr("cast(count(*) as int) as airlines"),
        expr("min_by(airline_code, struct(-own, airline_code)) as leader_code"),
        expr("100d * max(own) / sum(own) as leader_share"),
        expr("10000d * sum(pow(own, 2)) / pow(sum(own), 2) as concentration"),
    )


def route_network_changes(
    spark: SparkSession, source: Source, before: int = 2022, after: int = 2023
) -> DataFrame:
    """Classify each airline's routes as opened, closed or kept between two source years."""
    year = col("source_year")
    flown = StarSchema.open(spark, source).flown().where(year.isin(before, after))
    routes = flown.summarize(
        ["airline_code", "origin_code", "dest_code"],
        flights_before=group_count(year == before),
        flights_after=group_count(year == after),
    )
    status = expr(
        "case when flights_before = 0 then 'opened' when flights_after = 0 then 'closed' else 'kept' end"
    )
    return routes.withColumn("status", status)
