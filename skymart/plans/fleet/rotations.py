"""Aircraft rotation and utilization reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    count,
    floor,
    when,
)

from skymart.functions.times import DAY
from skymart.operators.legs import get_aircraft_legs
from skymart.operators.numbering import with_previous_row
from skymart.schemas import STAGED_FLIGHTS
from skymart.sources.catalog import Source, scan_table


def aircraft_rotations(spark: SparkSession, source: Source) -> DataFrame:
    """Sequence each aircraft's legs. ``connected`` is false when the origin differs from the previous destination."""
    legs_df = get_aircraft_legs(
        scan_table(spark, source, STAGED_FLIGHTS),
        ["origin_airport", "destination_airport"],
    )
    time_bucket = floor(col("moment") / (28 * DAY))
    return with_previous_row(
        legs_df, ["tail_number"], "moment", time_bucket, ["destination_airport"]
    ).selectExpr(
        "tail_number",
        "place as leg_no",
        "source_year",
        "flight_id",
        "origin_airport",
        "previous.destination_airport as previous_destination",
        "moment - previous.moment as gap_seconds",
        "origin_airport = previous.destination_airport as connected",
    )


def aircraft_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly leg counts, active days, distinct airports and total miles for each aircraft."""
    legs_df = get_aircraft_legs(
        scan_table(spark, source, STAGED_FLIGHTS),
        ["origin_airport", "destination_airport", "distance"],
    )
    group_cols = ["tail_number", "year", "month"]
    dated_df = legs_df.selectExpr(
        "*",
        "year(flight_date) as year",
        "month(flight_date) as month",
        "day(flight_date) as day",
    )
    # The input is distributed by ``moment``, so map-side aggregation would hold an entry for nearly every leg.
    # Repartition by aircraft and month first. Each group has at most one leg per second, regardless of input size.
    repartitioned_df = dated_df.repartition(*group_cols)
    # Avoid ``count_if``, which would add one column per day to every row before the sort.
    daily_counts = [count(when(col("day") == day, 1)) for day in range(1, 32)]
    monthly_df = repartitioned_df.groupBy(*group_cols).agg(
        count("*").alias("legs"),
        array(*daily_counts).alias("daily_legs"),
        array_union(
            collect_set("origin_airport"), collect_set("destination_airport")
        ).alias("visited"),
        F.sum("distance").alias("total_distance"),
    )
    return monthly_df.selectExpr(
        *group_cols,
        "legs",
        "size(array_remove(daily_legs, 0L)) as active_days",
        "array_max(daily_legs) as busiest_day_legs",
        "cast(size(visited) as bigint) as airports",
        "total_distance",
    )
