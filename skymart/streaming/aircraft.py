"""Maintain the current state of each aircraft from out-of-order flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, floor, lit, pmod, struct

from skymart.functions.dates import month_key
from skymart.functions.times import HOUR, epoch_to_time, epoch_to_date
from skymart.operators.legs import TIMING_COLUMNS, get_valid_departures
from skymart.operators.timelines import merge_periods
from skymart.schemas import STAGED_FLIGHTS, Table
from skymart.sources.catalog import Source, Target, open_tables, open_target
from skymart.sources.scratch import materialize, materialize_with
from skymart.sources.store import Transaction
from skymart.streaming.jobs import StreamJob, upsert
from skymart.streaming.replay import replay

AIRCRAFT_STATUS = Table(
    "aircraft_status",
    "tail_number string, last_date date, last_time string, airline string, last_airport string, "
    "last_arrival_delay int, flights bigint, bucket int",
    "bucket",
)
DUTY_PERIODS = Table(
    "duty_periods",
    "tail_number string, first_moment bigint, last_moment bigint, flights bigint, total_distance bigint, end_month int",
    "end_month",
)

_STATUS_BUCKETS_KEY = "stream/aircraft_status/buckets"


def aircraft_status_job(buckets: int = 32) -> StreamJob:
    """Track each aircraft's latest flight by departure time, so late-arriving data never overwrites a newer status.

    The table is hash-partitioned by tail number, and each batch rewrites only the affected buckets. The number of
    ``buckets`` is fixed on the first write to a store.
    """
    detail_columns = (
        "source_year",
        "flight_id",
        "airline",
        "destination_airport",
        "arrival_delay",
    )

    def transform(flights_df: DataFrame) -> DataFrame:
        flight_struct = struct("moment", *detail_columns)
        by_aircraft = get_valid_departures(
            flights_df.where("tail_number is not null")
        ).groupBy("tail_number")
        return by_aircraft.agg(
            F.max(flight_struct).alias("latest"), count("*").alias("flights")
        ).select(
            "tail_number",
            epoch_to_date(col("latest.moment")).alias("last_date"),
            epoch_to_time(col("latest.moment")).alias("last_time"),
            "latest.airline",
            col("latest.destination_airport").alias("last_airport"),
            col("latest.arrival_delay").alias("last_arrival_delay"),
            "flights",
        )

    def write(txn: Transaction, status_df: DataFrame) -> None:
        num_buckets = txn.store.marks.get(_STATUS_BUCKETS_KEY, buckets)
        txn.mark(_STATUS_BUCKETS_KEY, num_buckets)
        bucketed_df = status_df.withColumn(
            "bucket", pmod(F.hash("tail_number"), lit(num_buckets))
        )
        upsert(txn, AIRCRAFT_STATUS, bucketed_df, ["tail_number"])

    source = STAGED_FLIGHTS.only(*TIMING_COLUMNS, "tail_number", *detail_columns)
    return StreamJob(
        "aircraft_status", source, [AIRCRAFT_STATUS], write, transform, "update"
    )


def stream_aircraft_status(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stream staged flights and return each aircraft's latest destination, departure time and arrival delay."""
    store, _ = replay(
        aircraft_status_job(), open_tables(spark, source), open_target(spark, target)
    )
    return store.scan(AIRCRAFT_STATUS).drop("bucket")


def duty_periods_job(gap_seconds: int = 6 * HOUR) -> StreamJob:
    """Sessionize each aircraft's flights into duty periods separated by gaps longer than ``gap_seconds``.

    Spark's session windows require a watermark, which would drop a late-arriving record that bridges two periods.
    The stored periods serve as the state instead. They are partitioned by end month, and each batch re-merges only
    its own aircraft's periods near its flights. A partition is rewritten only if one of its periods changes.
    """

    def transform(flights_df: DataFrame) -> DataFrame:
        return get_valid_departures(flights_df.where("tail_number is not null")).select(
            "tail_number", "moment", "distance"
        )

    def write(txn: Transaction, flights_df: DataFrame) -> None:
        # Flights in one gap-sized slot always share a period, so pre-aggregate to one row per aircraft and slot.
        slots_df = flights_df.groupBy(
            "tail_number", floor(col("moment") / gap_seconds).alias("slot")
        ).agg(
            F.min("moment").alias("first_moment"),
            F.max("moment").alias("last_moment"),
            count("*").alias("flights"),
            F.sum("distance").alias("total_distance"),
        )
        _merge_into_periods(txn, slots_df.drop("slot"), gap_seconds)

    source = STAGED_FLIGHTS.only(*TIMING_COLUMNS, "tail_number", "distance")
    return StreamJob("duty_periods", source, [DUTY_PERIODS], write, transform)


def _merge_into_periods(
    txn: Transaction, batch_df: DataFrame, gap_seconds: int
) -> None:
    bounds = {
        "since": F.min("first_moment") - gap_seconds,
        "until": F.max("last_moment") + gap_seconds,
    }
    batch_df, batch_metrics = materialize_with(
        batch_df, month=month_key(epoch_to_date(bounds["since"])), until=bounds["until"]
    )
    if batch_metrics["until"] is None:
        return
    existing_df = txn.store.scan(DUTY_PERIODS)
    candidates_df = existing_df.where(
        f"end_month >= {batch_metrics['month']} and first_moment <= {batch_metrics['until']}"
    )
    bounds_df = batch_df.groupBy("tail_number").agg(
        *(bound.alias(name) for name, bound in bounds.items())
    )
    overlapping_df = candidates_df.join(bounds_df, "tail_number").where(
        "last_moment >= since and first_moment <= until"
    )
    overlapping_df = materialize(DUTY_PERIODS.shape(overlapping_df))

    intervals_df = overlapping_df.drop("end_month").unionByName(batch_df)
    merged_df = merge_periods(
        intervals_df, ["tail_number"], ["flights", "total_distance"], gap_seconds
    )
    merged_df = materialize(
        merged_df.withColumn("end_month", month_key(epoch_to_date(col("last_moment"))))
    )
    join_keys = ["tail_number", "first_moment", "flights"]
    stale_df = overlapping_df.join(merged_df, join_keys, "left_anti")
    stale_df, stale_metrics = materialize_with(
        stale_df, months=collect_set("end_month")
    )

    unchanged_df = existing_df.where(
        col("end_month").isin(stale_metrics["months"])
    ).join(stale_df, join_keys, "left_anti")
    output_df = merged_df.join(overlapping_df, join_keys, "left_anti").unionByName(
        unchanged_df
    )
    txn.clear_partitions(DUTY_PERIODS, stale_metrics["months"])
    txn.append(DUTY_PERIODS, output_df.hint("rebalance", "end_month"))


def stream_aircraft_duty_periods(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stream staged flights and return each duty period's start, duration, flight count and distance in miles."""
    store, _ = replay(
        duty_periods_job(), open_tables(spark, source), open_target(spark, target)
    )
    start = col("first_moment")
    return store.scan(DUTY_PERIODS).select(
        "tail_number",
        epoch_to_date(start).alias("start_date"),
        epoch_to_time(start).alias("start_time"),
        (col("last_moment") - start).alias("span_seconds"),
        "flights",
        "total_distance",
    )
