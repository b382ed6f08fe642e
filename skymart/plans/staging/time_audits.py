"""Departure time audits. Flights are never rejected for an invalid time, so only these audits report the problem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, row_number, when

from skymart.functions.cells import null_if_blank, null_if_missing
from skymart.functions.times import (
    NO_FRACTION,
    format_time_ms,
    is_valid_time,
    normalize_time_text,
)
from skymart.operators.feeds import clean_lookup_feeds, fk_semi_filter
from skymart.operators.numbering import assign_row_ids
from skymart.schemas import FEED_FLIGHTS, STAGED_FLIGHTS
from skymart.sources.catalog import Source, open_tables, scan_table
from skymart.sources.scratch import materialize


def _first_n_per_year(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows per year. Spark also applies the rank limit in each task, reducing shuffle size."""
    ranked = df.withColumn(
        "sample_no",
        row_number().over(Window.partitionBy("source_year").orderBy(order_by)),
    )
    return ranked.where(col("sample_no") <= n)


def invalid_time_summary(
    spark: SparkSession, source: Source, samples: int = 10
) -> DataFrame:
    """Count loadable feed rows whose time does not match ``dd:dd:dd`` and sample the first distinct values, per year."""
    feeds = open_tables(spark, source)
    departure_time = col("departure_time")
    invalid = feeds.scan(FEED_FLIGHTS).where(
        ~is_valid_time(departure_time, NO_FRACTION, check_range=False)
    )
    invalid = fk_semi_filter(invalid, *clean_lookup_feeds(feeds))
    value_counts = invalid.groupBy(
        "source_year", null_if_missing(departure_time).alias("departure_time")
    )
    value_counts = materialize(
        value_counts.agg(
            count("*").alias("occurrences"), F.min("row_id").alias("first_row_id")
        )
    )

    totals = value_counts.groupBy("source_year").agg(
        F.sum("occurrences").alias("invalid_total")
    )
    sampled = _first_n_per_year(value_counts, "first_row_id", samples).join(
        totals, "source_year"
    )
    return sampled.select(
        "source_year", "sample_no", "departure_time", "occurrences", "invalid_total"
    )


def invalid_time_sample(
    spark: SparkSession, source: Source, samples: int = 10
) -> DataFrame:
    """Count staged flights with a malformed time per year and return the first ``samples`` with their row positions."""
    flights = scan_table(spark, source, STAGED_FLIGHTS).select(
        "source_year", "flight_id", "departure_time"
    )
    is_malformed = ~is_valid_time(col("departure_time"), check_range=False)
    invalid = flights.where(is_malformed)
    totals = invalid.groupBy("source_year").agg(count("*").alias("invalid_total"))
    sampled = _first_n_per_year(invalid, "flight_id", samples)
    year_stats = materialize(
        sampled.groupBy("source_year")
        .agg(F.max("flight_id").alias("last"))
        .join(totals, "source_year")
    )

    # A row position depends only on preceding flights, so skip numbering those after the last sample.
    leading_flights = flights.join(year_stats, "source_year").where("flight_id <= last")
    numbered = assign_row_ids(
        leading_flights, "row_position", ["flight_id"], ["source_year"], start=0
    ).where(is_malformed)
    return numbered.select(
        "source_year", "row_position", "flight_id", "departure_time", "invalid_total"
    )


def normalize_departure_times(spark: SparkSession, source: Source) -> DataFrame:
    """Convert feed times to the warehouse format and label each ``valid``, ``out_of_range``, ``missing`` or ``malformed``."""
    departure_time = col("departure_time")
    times = scan_table(spark, source, FEED_FLIGHTS).withColumns(
        {
            "shaped_text": normalize_time_text(departure_time, check_range=False),
            "time_ms": format_time_ms(departure_time),
        }
    )
    status = (
        when(isnotnull("time_ms"), "valid")
        .when(isnotnull("shaped_text"), "out_of_range")
        .when(isnull(null_if_blank(departure_time)), "missing")
        .otherwise("malformed")
    )
    return times.select(
        "source_year", "row_id", status.alias("verdict"), "shaped_text", "time_ms"
    )
