"""Delay propagation across an aircraft's legs within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    lag,
    min_by,
    stddev_pop,
    when,
)

from skymart.functions.measures import is_late, has_multiple_values
from skymart.functions.times import epoch_to_time
from skymart.operators.legs import get_aircraft_legs
from skymart.schemas import STAGED_FLIGHTS
from skymart.sources.catalog import Source, scan_table


def _aircraft_day_window() -> WindowSpec:
    return Window.partitionBy("tail_number", "flight_date").orderBy("moment")


def delay_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Count late arrivals followed by a late departure for each airline, and correlate inbound and outbound delays.

    A *turn* is an arrival followed on the same day by that aircraft's departure from the same airport.
    """
    columns = [
        "airline",
        "origin_airport",
        "destination_airport",
        "arrival_delay",
        "departure_delay",
    ]
    legs_df = get_aircraft_legs(scan_table(spark, source, STAGED_FLIGHTS), columns)
    lag_exprs = {
        "landed_at": lag("destination_airport"),
        "inbound_delay": lag("arrival_delay"),
    }
    turns_df = legs_df.withColumns(
        {name: expr.over(_aircraft_day_window()) for name, expr in lag_exprs.items()}
    )
    turns_df = turns_df.where("landed_at = origin_airport").dropna(
        subset=["airline", "inbound_delay", "departure_delay"]
    )

    # ``corr`` raises in ANSI mode when either delay has zero variance.
    has_variance = has_multiple_values("inbound_delay") & has_multiple_values(
        "departure_delay"
    )
    stddev_product = when(
        has_variance, stddev_pop("inbound_delay") * stddev_pop("departure_delay")
    )
    return turns_df.groupBy("airline").agg(
        count("*").alias("turns"),
        count_if(is_late("inbound_delay")).alias("late_inbound"),
        count_if(is_late("inbound_delay") & is_late("departure_delay")).alias(
            "passed_on"
        ),
        (covar_pop("inbound_delay", "departure_delay") / stddev_product).alias(
            "correlation"
        ),
    )


def delay_chains(spark: SparkSession, source: Source, min_legs: int = 2) -> DataFrame:
    """Find chains of consecutive late arrivals per aircraft and day, with the first departure of each chain."""
    legs_df = get_aircraft_legs(
        scan_table(spark, source, STAGED_FLIGHTS), ["origin_airport", "arrival_delay"]
    )
    arrived_late = is_late("arrival_delay")
    # Gaps and islands: legs in the same chain share a running count of on-time legs.
    late_df = legs_df.withColumn(
        "chain", count_if(~arrived_late).over(_aircraft_day_window())
    ).where(arrived_late)
    chains_df = late_df.groupBy("tail_number", "flight_date", "chain").agg(
        epoch_to_time(F.min("moment")).alias("start_time"),
        min_by("origin_airport", "moment").alias("root_airport"),
        count("*").alias("legs"),
        F.sum("arrival_delay").alias("delay_minutes"),
        F.max("arrival_delay").alias("worst_delay"),
    )
    return chains_df.where(col("legs") >= min_legs).drop("chain")
