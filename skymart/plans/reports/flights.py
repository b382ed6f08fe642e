"""Reports with one row per flight.

Comparison metrics are pre-aggregated by route, day or second and joined back to the flights, which avoids
self-joining a hub's flights or shuffling them all into one window partition. Windows over individual flights are
partitioned by airport and day, and are used only where row counts show that no such partition is too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from skymart.functions.measures import group_count, group_sum
from skymart.functions.times import to_epoch_seconds
from skymart.operators.grouping import summarize
from skymart.operators.quantiles import histogram_quantiles
from skymart.operators.star import StarSchema, star_join
from skymart.operators.timelines import trailing_sums
from skymart.sources.catalog import Source
from skymart.sources.scratch import materialize, scratch_path

DETAIL_ATTRIBUTES = (
    *("airline_code", "airline"),
    *("origin_code", "origin", "origin_city", "origin_state"),
    *("dest_code", "destination", "dest_city", "dest_state"),
)
DETAIL_MEASURES = (
    "distance",
    "arrival_delay",
    "departure_delay",
    "cancelled_flag",
    "departure_time",
    "cancel_reason",
)

_SALT_BUCKETS = 64


def flight_detail_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export flights denormalized with date, airline and airport attributes, for tools that cannot join.

    Writes plain Parquet, partitioned by year and month, to the ``target`` directory, which must not already exist.
    """
    star = StarSchema.open(spark, source)
    # The writer needs each task's rows sorted by the partition columns. Sorting is cheaper before joins widen the rows.
    sorted_flights = star.join("year", "month", "day").sortWithinPartitions(
        "year", "month"
    )
    details = star_join(sorted_flights, star.tables, DETAIL_ATTRIBUTES)
    details = details.select(
        "flight_id", "year", "month", "day", *DETAIL_ATTRIBUTES, *DETAIL_MEASURES
    )
    target = target or scratch_path(spark, "flight-details")
    details.write.partitionBy("year", "month").parquet(target)
    return spark.read.schema(details.schema).parquet(target).select(*details.columns)


def delay_outliers(
    spark: SparkSession, source: Source, more_than: int = 50, spreads: int = 3
) -> DataFrame:
    """Find flights whose arrival delay is more than ``spreads`` interquartile ranges outside their route's quartiles."""
    route_keys = ["origin_airport_key", "dest_airport_key"]
    flights = StarSchema.open(spark, source).arrived().facts
    delay_histogram = summarize(
        flights, [*route_keys, "arrival_delay"], flights=group_count()
    )
    quartiles = histogram_quantiles(
        delay_histogram, route_keys, "arrival_delay", "flights", q1=25, q3=75
    )
    quartiles = materialize(quartiles.where(col("flights") > more_than))

    delay = col("arrival_delay")
    q1 = col("q1").cast("bigint")
    q3 = col("q3").cast("bigint")
    outlier_side = when(delay > q3 + spreads * (q3 - q1), "high").when(
        delay < q1 - spreads * (q3 - q1), "low"
    )
    classified = flights.join(quartiles, route_keys).select(
        "flight_id", *route_keys, delay, "q1", "q3", outlier_side.alias("side")
    )
    return classified.where("side is not null")


def departure_congestion(
    spark: SparkSession, source: Source, seconds: int = 1800
) -> DataFrame:
    """For each departure, compute the count and mean delay of its airport's departures in the preceding ``seconds``."""
    star = StarSchema.open(spark, source).where("origin_airport_key is not null")
    departure_epoch = to_epoch_seconds(col("flight_date"), col("departure_time"))
    departures = (
        star.departed().join("flight_date").withColumn("moment", departure_epoch)
    )
    is_skewed = col("origin_airport_key").isin(
        _find_skewed_airports(star.flown().facts)
    )
    rolling_totals = _rolling_totals_by_flight(departures.where(~is_skewed), seconds)
    rolling_totals = rolling_totals.unionByName(
        _rolling_totals_by_second(departures.where(is_skewed), seconds)
    )
    return rolling_totals.where("flight_id is not null").selectExpr(
        "flight_id",
        "origin_airport_key",
        "departures as recent_departures",
        "try_divide(minutes, reported) as recent_mean_delay",
    )


def _find_skewed_airports(flights: DataFrame) -> list[int]:
    """Return the keys of airports whose peak daily flight count exceeds half the average shuffle partition size.

    This threshold limits the result to fewer than two airports per shuffle partition.
    """
    num_partitions = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily_counts = summarize(
        flights, ["origin_airport_key", "date_key"], flights=group_count()
    )
    peak_day_share = expr("max(flights) / sum(sum(flights)) over () as share")
    skewed_airports = (
        daily_counts.groupBy("origin_airport_key")
        .agg(peak_day_share)
        .where(col("share") > 0.5 / num_partitions)
    )
    return [airport.origin_airport_key for airport in skewed_airports.collect()]


def _rolling_totals_by_flight(departures: DataFrame, seconds: int) -> DataFrame:
    """Add rolling totals of prior ``departures``, delay ``minutes`` and ``reported`` (non-null) delays in one shuffle."""
    aggregations = {
        "departures": count("*"),
        "minutes": F.sum("departure_delay"),
        "reported": count("departure_delay"),
    }
    return trailing_sums(departures, ["origin_airport_key"], aggregations, seconds)


def _rolling_totals_by_second(departures: DataFrame, seconds: int) -> DataFrame:
    """Add rolling totals for skewed airports by windowing over per-second aggregates and joining back to flights."""
    # Salt the join key to spread out hot timestamps. Nearby flight IDs share a salt, so most timestamps are not split.
    join_keys = ["origin_airport_key", "moment", "salt"]
    salted = departures.withColumn(
        "salt", pmod(shiftright("flight_id", 12), lit(_SALT_BUCKETS))
    )
    per_second_totals = summarize(
        salted,
        join_keys,
        departures=group_count(),
        minutes=group_sum("departure_delay"),
        reported=group_count(isnotnull("departure_delay")),
    )
    rolling_totals = trailing_sums(
        per_second_totals,
        ["origin_airport_key"],
        ["departures", "minutes", "reported"],
        seconds,
    )
    return salted.join(rolling_totals, join_keys).drop("salt")


def cancelled_next_service(
    spark: SparkSession, source: Source, max_wait_days: int = 7
) -> DataFrame:
    """For each cancellation, find the airline's next operated flight on that route, 1 to ``max_wait_days`` days later."""
    service_keys = ["airline_key", "origin_airport_key", "dest_airport_key"]
    flights = StarSchema.open(spark, source).join("flight_date")
    daily_service = flights.groupBy(*service_keys, "flight_date").agg(
        expr("min(if(cancelled_flag, null, flight_id)) as first_flown"),
        expr("bool_or(cancelled_flag) as any_cancelled"),
    )
    # Dates are sorted descending, so the last non-null value in the frame is the next day with an operated flight.
    later_days_window = (
        Window.partitionBy(*service_keys)
        .orderBy(desc("flight_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flown_day = when(isnotnull("first_flown"), struct("flight_date", "first_flown"))
    next_flights = (
        daily_service.withColumn(
            "next", last(flown_day, ignorenulls=True).over(later_days_window)
        )
        .where("any_cancelled")
        .selectExpr(
            *service_keys,
            "flight_date",
            "next.first_flown as next_flight_id",
            "datediff(next.flight_date, flight_date) as wait_days",
        )
        .where(col("wait_days") <= max_wait_days)
    )
    cancelled = flights.where("cancelled_flag").join(
        next_flights, [*service_keys, "flight_date"], "left"
    )
    return cancelled.select("flight_id", "flight_date", "next_flight_id", "wait_days")
