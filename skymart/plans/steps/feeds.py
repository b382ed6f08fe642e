"""Intermediate results of each staging loader step on the flight feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skymart.functions.cells import null_if_blank
from skymart.functions.times import normalize_time_text, nullify_invalid_time
from skymart.operators.checks import project_columns
from skymart.operators.conform import conform_types
from skymart.operators.feeds import (
    FLIGHT_CELL_TYPES,
    exclude_row_range,
    clean_lookup_feeds,
    fk_semi_filter,
    head_rows,
)
from skymart.plans.staging.screening import (
    EXCLUDED_ROWS,
    ROW_KEY,
    ROW_LIMIT,
    with_row_positions,
)
from skymart.schemas import FEED_FLIGHTS, FLIGHT
from skymart.sources.catalog import Source, open_tables, scan_table


def flight_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Select only the 13 flight columns from the feed."""
    return project_columns(scan_table(spark, source, FEED_FLIGHTS), FLIGHT.columns)


def rows_within_limit(
    spark: SparkSession, source: Source, row_limit: int = ROW_LIMIT
) -> DataFrame:
    """Return the positions of the first ``row_limit`` rows in each year's feed."""
    return head_rows(
        with_row_positions(scan_table(spark, source, FEED_FLIGHTS).select(*ROW_KEY)),
        row_limit,
    )


def rows_outside_range(
    spark: SparkSession, source: Source, excluded: range = EXCLUDED_ROWS
) -> DataFrame:
    """Return the row positions that remain after excluding a range of corrupt rows."""
    return exclude_row_range(
        with_row_positions(scan_table(spark, source, FEED_FLIGHTS).select(*ROW_KEY)),
        excluded,
    )


def typed_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the feed to its target column types, dropping rows with nonconforming values."""
    typed, _ = conform_types(scan_table(spark, source, FEED_FLIGHTS), FLIGHT_CELL_TYPES)
    return typed


def rows_with_known_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return feed rows whose airline and airport codes all exist in that year's lookups."""
    feeds = open_tables(spark, source)
    return fk_semi_filter(feeds.scan(FEED_FLIGHTS), *clean_lookup_feeds(feeds))


def _compare_departure_times(
    spark: SparkSession, source: Source, output_column: str, expr: Column
) -> DataFrame:
    return scan_table(spark, source, FEED_FLIGHTS).select(
        *ROW_KEY, "departure_time", expr.alias(output_column)
    )


def staging_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw departure time with the value that staging would store."""
    return _compare_departure_times(
        spark, source, "staged_time", nullify_invalid_time(col("departure_time"))
    )


def filled_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each departure time before and after converting blanks and the string "null" to null."""
    return _compare_departure_times(
        spark, source, "filled_text", null_if_blank(col("departure_time"))
    )


def shaped_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each departure time before and after converting malformed values to null, without a range check."""
    return _compare_departure_times(
        spark,
        source,
        "shaped_text",
        normalize_time_text(col("departure_time"), check_range=False),
    )
