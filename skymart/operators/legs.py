"""Derive departure timestamps and aircraft legs from staged flights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skymart.functions.cells import cancelled_flag
from skymart.functions.dates import try_make_date
from skymart.functions.times import epoch_to_date, is_valid_time, to_epoch_seconds
from skymart.operators.grouping import first_per_key

# The staged columns that determine whether and when a flight departed.
TIMING_COLUMNS = ("year", "month", "day", "departure_time", "cancelled")


def get_valid_departures(flights: DataFrame) -> DataFrame:
    """Keep non-cancelled flights with a valid date and time, adding ``flight_date`` and ``moment`` (epoch seconds)."""
    departure_time = col("departure_time")
    departed = flights.where(
        ~cancelled_flag(col("cancelled")) & is_valid_time(departure_time)
    )
    with_date = departed.withColumn("flight_date", try_make_date()).where(
        "flight_date is not null"
    )
    return with_date.withColumn(
        "moment", to_epoch_seconds(col("flight_date"), departure_time)
    )


def get_aircraft_legs(flights: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``tail_number`` and ``moment``, with ``flight_date``, the staging key and ``columns``.

    An aircraft cannot depart twice at once, so duplicates are dropped in favour of the first staged row. This also
    caps an aircraft at 86,400 legs per day, even if many flights share a placeholder tail number.
    """
    dedup_keys = ["tail_number", "moment"]
    staging_order = ["source_year", "flight_id"]
    departures = get_valid_departures(flights.where("tail_number is not null")).select(
        *dedup_keys, *staging_order, *columns
    )
    return first_per_key(departures, dedup_keys, staging_order).withColumn(
        "flight_date", epoch_to_date(col("moment"))
    )
