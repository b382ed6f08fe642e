"""Airline performance reports: rankings, route-level competitor benchmarks and year-over-year comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    nullif,
    rank,
    row_number,
    trim,
    when,
)

from skymart.functions.measures import (
    LATE_THRESHOLD_MINUTES,
    group_count,
    group_mean,
    group_sum,
    percentage,
)
from skymart.functions.text import ascii_lower
from skymart.operators.grouping import summarize
from skymart.operators.star import StarSchema
from skymart.sources.catalog import Source
from skymart.sources.scratch import materialize


def airline_on_time_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank airlines each month by the share of all their flights that arrived less than 15 minutes late.

    Cancelled flights and flights without a reported delay count against the airline. Equal rates share a rank.
    """
    is_flown = ~col("cancelled_flag")
    delay = col("arrival_delay")
    monthly_counts = StarSchema.open(spark, source).summarize(
        ["year", "month", "airline_code"],
        flights=group_count(),
        on_time=group_count(is_flown & (delay < LATE_THRESHOLD_MINUTES)),
        late=group_count(is_flown & (delay >= LATE_THRESHOLD_MINUTES)),
        unreported=group_count(is_flown & delay.isNull()),
        cancelled=group_count("cancelled_flag"),
    )
    monthly_rates = monthly_counts.withColumn(
        "on_time_rate", percentage(col("on_time"), col("flights"))
    )
    rank_window = Window.partitionBy("year", "month").orderBy(desc("on_time_rate"))
    return monthly_rates.withColumn("month_rank", rank().over(rank_window))


def cancellation_reason_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Break each airline's yearly cancellations down by reason, ignoring case and surrounding spaces."""
    reason = coalesce(
        nullif(ascii_lower(trim("cancel_reason")), lit("")), lit("unknown")
    )
    cancelled = (
        StarSchema.open(spark, source)
        .where("cancelled_flag")
        .with_columns(reason=reason)
    )
    group_keys = ["airline_code", "year"]
    reason_counts = materialize(
        cancelled.summarize([*group_keys, "reason"], cancellations=group_count())
    )
    # Reasons are free text with unbounded cardinality, so join the totals instead of computing them over a window.
    totals = summarize(reason_counts, group_keys, yearly=group_sum("cancellations"))
    share = percentage(col("cancellations"), col("yearly"))
    return (
        reason_counts.join(totals, group_keys).withColumn("share", share).drop("yearly")
    )


def worst_routes_per_airline(
    spark: SparkSession, source: Source, top_n: int = 5
) -> DataFrame:
    """Return the top routes by total arrival delay for each airline and year. Early arrivals do not offset delays."""
    delayed = (
        StarSchema.open(spark, source)
        .flown()
        .where("arrival_delay > 0")
        .with_attributes("year")
    )
    routes = delayed.summarize(
        ["airline_code", "year", "origin_code", "dest_code"],
        delayed_flights=group_count(),
        delay_minutes=group_sum("arrival_delay"),
    )
    airline_year_window = Window.partitionBy("airline_code", "year")
    rank_window = airline_year_window.orderBy(
        desc("delay_minutes"), "origin_code", "dest_code"
    )
    ranked = routes.select(
        "airline_code",
        "year",
        row_number().over(rank_window).alias("place"),
        "origin_code",
        "dest_code",
        "delayed_flights",
        "delay_minutes",
        percentage(
            col("delay_minutes"), F.sum("delay_minutes").over(airline_year_window)
        ).alias("share"),
    )
    return ranked.where(col("place") <= top_n)


def year_over_year_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each airline's monthly flights and delay with the same month exactly one year earlier."""
    monthly_stats = StarSchema.open(spark, source).summarize(
        ["airline_code", "year", "month"],
        flights=group_count(),
        mean_arrival_delay=group_mean("arrival_delay"),
    )
    yoy_window = Window.partitionBy("airline_code", "month").orderBy("year")
    has_prior_year = lag("year").over(yoy_window).cast("bigint") + 1 == col("year")
    with_prior_year = monthly_stats.withColumns(
        {
            f"prior_{name}": when(has_prior_year, lag(name).over(yoy_window))
            for name in ("flights", "mean_arrival_delay")
        }
    )
    return with_prior_year.withColumn(
        "flights_change",
        percentage(expr("flights - prior_flights"), col("prior_flights")),
    )


def airline_delay_vs_rivals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each airline's arrival delay with that of the other airlines on the same routes in the same months.

    To avoid a flight-level self-join, competitor totals are computed as the route totals minus the airline's own,
    then compared with a histogram of the airline's delays.
    """
    market_keys = ["origin_airport_key", "dest_airport_key", "year", "month"]
    arrived = StarSchema.open(spark, source).arrived().with_attributes("year", "month")
    delay_histogram = arrived.summarize(
        [*market_keys, "airline_code", "arrival_delay"], flights=group_count()
    )
    delay_histogram = delay_histogram.withColumn(
        "minutes", expr("flights * arrival_delay")
    )

    market_window = Window.partitionBy(*market_keys)
    airline_window = Window.partitionBy(*market_keys, "airline_code")
    with_rival_totals = delay_histogram.withColumns(
        {
            f"rival_{name}": F.sum(name).over(market_window)
            - F.sum(name).over(airline_window)
            for name in ("flights", "minutes")
        }
    ).where("rival_flights > 0")
    return with_rival_totals.groupBy("airline_code", "year").agg(
        expr("sum(flights) as compared_flights"),
        expr(
            "sum(if(arrival_delay * rival_flights < rival_minutes, flights, 0)) as better_flights"
        ),
        expr("sum(minutes) / sum(flights) as own_mean_delay"),
        expr(
            "sum(flights * (rival_minutes / rival_flights)) / sum(flights) as rival_mean_delay"
        ),
    )
