"""Streaming reports that are updated incrementally as rows arrive.

Spark keeps the running aggregates as streaming state and emits the groups that each micro-batch changed. Only those
groups are upserted into the stored report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    substring,
    when,
)

from skymart.functions.dates import month_key
from skymart.functions.measures import (
    group_count,
    group_flag_rate,
    group_int_avg,
    is_late,
)
from skymart.operators.grouping import summarize
from skymart.operators.legs import TIMING_COLUMNS, get_valid_departures
from skymart.operators.star import star_join
from skymart.schemas import FACT_FLIGHT, STAGED_FLIGHTS, Table
from skymart.sources.catalog import Source, Target, open_tables, open_target
from skymart.sources.store import Transaction
from skymart.sources.tables import Tables
from skymart.streaming.jobs import StreamJob, upsert
from skymart.streaming.replay import replay

AIRLINE_MONTHS = Table(
    "airline_months",
    "airline string, year int, month int, total_flights bigint, avg_arrival_delay int, avg_departure_delay int, "
    "cancellation_rate double",
)
HOURLY_DEPARTURES = Table(
    "hourly_departures",
    "origin_airport string, flight_date date, departure_hour int, departures bigint, late_departures bigint, "
    "max_delay int, month_key int",
    "month_key",
)
CANCELLATION_ALERTS = Table(
    "cancellation_alerts",
    "dest_state string, window_start date, flights bigint, cancelled bigint, cancellation_rate double",
)


def airline_monthly_job(dimensions: Tables, more_than: int = 100) -> StreamJob:
    """Build a job that maintains the three monthly airline reports in one table.

    The cancellation rate is null when an airline has ``more_than`` flights or fewer in a month.
    """
    group_keys = ["airline", "year", "month"]

    def transform(facts: DataFrame) -> DataFrame:
        monthly_stats = summarize(
            star_join(facts, dimensions, group_keys),
            group_keys,
            total_flights=group_count(),
            avg_arrival_delay=group_int_avg("arrival_delay"),
            avg_departure_delay=group_int_avg("departure_delay"),
            rate=group_flag_rate("cancelled_flag"),
        )
        return monthly_stats.withColumn(
            "cancellation_rate", when(col("total_flights") > more_than, col("rate"))
        )

    def write(transaction: Transaction, monthly_stats: DataFrame) -> None:
        upsert(transaction, AIRLINE_MONTHS, monthly_stats, group_keys)

    source = FACT_FLIGHT.only(
        "date_key", "airline_key", "arrival_delay", "departure_delay", "cancelled_flag"
    )
    return StreamJob(
        "airline_monthly", source, [AIRLINE_MONTHS], write, transform, "update"
    )


def stream_airline_monthly_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stream the fact table and return each airline's stored monthly flights, delays and cancellation rate."""
    tables = open_tables(spark, source)
    store, _ = replay(airline_monthly_job(tables), tables, open_target(spark, target))
    return store.scan(AIRLINE_MONTHS)


def hourly_departures_job() -> StreamJob:
    """Build a job that counts departures per airport and hour. Late-arriving rows update their hour, however old."""
    group_keys = ["origin_airport", "flight_date", "departure_hour"]

    def transform(flights: DataFrame) -> DataFrame:
        departures = get_valid_departures(flights.where("origin_airport is not null"))
        with_hour = departures.withColumn(
            "departure_hour", substring("departure_time", 1, 2).try_cast("int")
        )
        hourly_stats = with_hour.groupBy(*group_keys).agg(
            count("*").alias("departures"),
            count_if(is_late("departure_delay")).alias("late_departures"),
            F.max("departure_delay").alias("max_delay"),
        )
        return hourly_stats.withColumn("month_key", month_key(col("flight_date")))

    def write(transaction: Transaction, hourly_stats: DataFrame) -> None:
        upsert(transaction, HOURLY_DEPARTURES, hourly_stats, group_keys)

    source = STAGED_FLIGHTS.only(*TIMING_COLUMNS, "origin_airport", "departure_delay")
    return StreamJob(
        "hourly_departures", source, [HOURLY_DEPARTURES], write, transform, "update"
    )


def stream_hourly_departures(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stream staged flights and return the stored departures, late departures and max delay per airport and hour."""
    store, _ = replay(
        hourly_departures_job(), open_tables(spark, source), open_target(spark, target)
    )
    return store.scan(HOURLY_DEPARTURES).drop("month_key")


def cancellation_alerts_job(
    dimensions: Tables, days: int = 3, at_least: int = 2, percent: int = 5
) -> StreamJob:
    """Build a job that alerts on cancellations per destination state over a sliding window of ``days`` days.

    The window slides by one day. An alert requires the cancellation count to reach ``at_least`` and the cancellation
    rate to reach ``percent``. It is deleted if later rows bring the rate below that threshold.
    """
    group_keys = ["dest_state", "window_start"]
    should_alert = (col("cancelled") >= at_least) & (
        col("cancelled") * 100 >= col("flights") * percent
    )

    def transform(facts: DataFrame) -> DataFrame:
        window_starts = explode(
            array(*(date_sub("flight_date", offset) for offset in range(days)))
        )
        return summarize(
            star_join(facts, dimensions, ["dest_state", "flight_date"]).withColumn(
                "window_start", window_starts
            ),
            group_keys,
            flights=group_count(),
            cancelled=group_count("cancelled_flag"),
            cancellation_rate=group_flag_rate("cancelled_flag"),
        )

    def write(transaction: Transaction, window_stats: DataFrame) -> None:
        upsert(
            transaction,
            CANCELLATION_ALERTS,
            window_stats,
            group_keys,
            keep=should_alert,
        )

    source = FACT_FLIGHT.only("date_key", "dest_airport_key", "cancelled_flag")
    return StreamJob(
        "cancellation_alerts", source, [CANCELLATION_ALERTS], write, transform, "update"
    )


def stream_cancellation_alerts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stream the fact table and return the alerts that are still active after the last micro-batch."""
    tables = open_tables(spark, source)
    store, _ = replay(
        cancellation_alerts_job(tables), tables, open_target(spark, target)
    )
    return store.scan(CANCELLATION_ALERTS)
