"""Airport time-series reports: hourly profiles, rolling seven-day metrics and disruption periods.

Windows run over one row per airport and day, so partition size is bounded by the date range, not flight volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    row_number,
    substring,
    try_divide,
    unix_date,
    weekday,
)

from skymart.functions.measures import group_count, group_mean, group_sum, is_late
from skymart.operators.star import StarSchema
from skymart.sources.catalog import Source


def departure_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each airport's departures and delays by weekday (1 is Monday) and hour of the day."""
    departed = StarSchema.open(spark, source).departed().with_attributes("flight_date")
    hour = substring("departure_time", 1, 2).try_cast("int")
    return departed.with_columns(
        weekday=weekday("flight_date") + 1, departure_hour=hour
    ).summarize(
        ["origin_code", "weekday", "departure_hour"],
        departures=group_count(),
        late_departures=group_count(is_late("departure_delay")),
        mean_departure_delay=group_mean("departure_delay"),
    )


def rolling_airport_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each airport's flights, cancellations and mean departure delay over a trailing 7-calendar-day window."""
    daily_stats = StarSchema.open(spark, source).summarize(
        ["origin_code", "flight_date"],
        flights=group_count(),
        cancelled=group_count("cancelled_flag"),
        minutes=group_sum("departure_delay"),
        reported=group_count(isnotnull("departure_delay")),
    )
    week_window = (
        Window.partitionBy("origin_code")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    return daily_stats.select(
        "origin_code",
        "flight_date",
        "flights",
        F.sum("flights").over(week_window).alias("week_flights"),
        F.sum("cancelled").over(week_window).alias("week_cancelled"),
        try_divide(
            F.sum("minutes").over(week_window), F.sum("reported").over(week_window)
        ).alias("week_mean_delay"),
    )


def airport_disruption_spells(
    spark: SparkSession, source: Source, min_flights: int = 5
) -> DataFrame:
    """Find runs of consecutive days on which at least a third of an airport's departures were late or cancelled."""
    daily_counts = StarSchema.open(spark, source).summarize(
        ["origin_code", "flight_date"],
        flights=group_count(),
        disrupted=group_count(col("cancelled_flag") | is_late("departure_delay")),
        cancelled=group_count("cancelled_flag"),
    )
    disrupted_days = daily_counts.where(col("flights") >= min_flights).where(
        "disrupted * 3 >= flights"
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies each run.
    run_id = unix_date("flight_date") - row_number().over(
        Window.partitionBy("origin_code").orderBy("flight_date")
    )
    runs = disrupted_days.withColumn("spell", run_id).groupBy("origin_code", "spell")
    return runs.agg(
        F.min("flight_date").alias("start_date"),
        F.max("flight_date").alias("end_date"),
        count("*").cast("int").alias("days"),
        *(F.sum(name).alias(name) for name in ("flights", "disrupted", "cancelled")),
    ).drop("spell")
