"""Join, aggregation and sort steps used by the reports.

The measures are computed on staging data here, so the results can be reconciled with the loaded warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.functions.measures import (
    Measure,
    group_count,
    group_flag_rate,
    group_int_avg,
    group_sum,
)
from skymart.operators.grouping import (
    having_min_count,
    sort_by_measure,
    sort_by_period,
    summarize,
)
from skymart.operators.star import StarSchema, star_join, union_airport_roles
from skymart.schemas import STAGED_FLIGHTS
from skymart.sources.catalog import Source, scan_table


def facts_with_airline_and_date(spark: SparkSession, source: Source) -> DataFrame:
    """Join facts to the airline and date dimensions, as in the monthly airline reports."""
    attributes = ("airline", "year", "month", "day")
    return (
        StarSchema.open(spark, source)
        .join(*attributes)
        .select("flight_id", *attributes)
    )


def facts_with_route(spark: SparkSession, source: Source) -> DataFrame:
    """Join facts to the airport dimension for both origin and destination, as in the route reports."""
    attributes = ("origin", "origin_state", "destination", "dest_state")
    return (
        StarSchema.open(spark, source)
        .join(*attributes)
        .select("flight_id", *attributes)
    )


def facts_by_airport_role(spark: SparkSession, source: Source) -> DataFrame:
    """Return two rows per fact: the origin with its departure delay and the destination with its arrival delay."""
    star = StarSchema.open(spark, source)
    facts_by_role = star_join(
        union_airport_roles(star.facts), star.tables, ["airport_name", "state"]
    )
    delay_expr = "if(airport_role = 'Origin', departure_delay, arrival_delay) as delay"
    return facts_by_role.selectExpr(
        "flight_id", "airport_name", "state", "airport_role", delay_expr
    )


def _aggregate_by_airline(
    spark: SparkSession, source: Source, **measures: Measure
) -> DataFrame:
    return summarize(
        scan_table(spark, source, STAGED_FLIGHTS),
        ["source_year", "airline"],
        **measures,
    )


def staged_flight_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged flights by source year and airline code."""
    return _aggregate_by_airline(spark, source, flights=group_count())


def staged_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Sum staged flight distance in miles by source year and airline code."""
    return _aggregate_by_airline(spark, source, total_distance=group_sum("distance"))


def staged_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average staged flight delays in whole minutes by source year and airline code."""
    delay_measures = {
        f"avg_{column}": group_int_avg(column)
        for column in ("arrival_delay", "departure_delay")
    }
    return _aggregate_by_airline(spark, source, **delay_measures)


def staged_cancellation_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cancellation percentage of staged flights by source year and airline code."""
    return _aggregate_by_airline(
        spark, source, cancellation_rate=group_flag_rate("cancelled")
    )


def staged_busy_routes(
    spark: SparkSession, source: Source, count_threshold: int = 50
) -> DataFrame:
    """Return flight counts for staged routes with more than ``count_threshold`` flights, as in the route reports."""
    flights = scan_table(spark, source, STAGED_FLIGHTS)
    return having_min_count(
        flights,
        ["origin_airport", "destination_airport"],
        count_threshold,
        flights=group_count(),
    )


def staged_origins_by_size(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged departures by airport code, sorted by descending count."""
    origin_counts = summarize(
        scan_table(spark, source, STAGED_FLIGHTS),
        ["origin_airport"],
        flights=group_count(),
    )
    return sort_by_measure(origin_counts, "flights")


def staged_months(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged flights by month and airline code, sorted chronologically and then by descending count."""
    monthly_counts = summarize(
        scan_table(spark, source, STAGED_FLIGHTS),
        ["year", "month", "airline"],
        flights=group_count(),
    )
    return sort_by_period(monthly_counts, "flights")
