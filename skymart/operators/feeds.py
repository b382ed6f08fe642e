"""Validation rules that feed rows must pass before staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from skymart.functions.cells import null_if_missing
from skymart.functions.text import names_where
from skymart.operators.conform import (
    CLOCK_TIME,
    FLAG,
    INTEGER,
    CellTypes,
    all_cells_valid,
    convert_cells,
    invalid_column_names,
    bounded_text,
)
from skymart.operators.grouping import aggregate_lookup
from skymart.schemas import FEED_AIRLINES, FEED_AIRPORTS
from skymart.sources.tables import Tables

# Staging column types and maximum lengths in characters.
CODE = bounded_text(10)
AIRLINE_CELL_TYPES = {"iata_code": CODE, "airline": bounded_text(100)}
AIRPORT_CELL_TYPES = {
    "iata_code": CODE,
    "airport": bounded_text(100),
    "city": bounded_text(50),
    "state": bounded_text(50),
}
FLIGHT_CELL_TYPES = {
    "year": INTEGER,
    "month": INTEGER,
    "day": INTEGER,
    "airline": CODE,
    "tail_number": bounded_text(20),
    "origin_airport": CODE,
    "destination_airport": CODE,
    "distance": INTEGER,
    "arrival_delay": INTEGER,
    "departure_delay": INTEGER,
    "departure_time": CLOCK_TIME,
    "cancelled": FLAG,
    "cancellation_reason": bounded_text(50),
}


def clean_lookup_feeds(feeds: Tables) -> list[DataFrame]:
    """Read the airline and airport feeds, replacing missing-value tokens in ``iata_code`` with null."""
    code = null_if_missing(col("iata_code"))
    return [
        feeds.scan(table).withColumn("iata_code", code)
        for table in (FEED_AIRLINES, FEED_AIRPORTS)
    ]


def _lookups(airlines: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    return {
        "airline": airlines,
        "origin_airport": airports,
        "destination_airport": airports,
    }


def fk_semi_filter(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Keep flights whose airline, origin and destination all match exactly in the lookups for their source year."""
    matched = flights
    for column, lookup in _lookups(airlines, airports).items():
        codes = lookup.selectExpr("source_year", f"iata_code as {column}")
        matched = matched.join(codes, ["source_year", column], "left_semi")
    return matched.select(*flights.columns)


def with_unknown_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add ``unknown_codes``, listing any columns whose code is null or missing from that source year's lookups."""
    joined = flights
    lookups = _lookups(airlines, airports)
    for column, lookup in lookups.items():
        codes = aggregate_lookup(lookup, ["source_year", "iata_code"], lit(True))
        joined = joined.join(
            codes.toDF("source_year", column, f"_known_{column}"),
            ["source_year", column],
            "left",
        )
    unknown_codes = names_where(
        {column: isnull(f"_known_{column}") for column in lookups}
    )
    return joined.select(*flights.columns, unknown_codes.alias("unknown_codes"))


def validate_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    cell_types: CellTypes = FLIGHT_CELL_TYPES,
) -> DataFrame:
    """Validate raw feed rows, adding the ``unknown_codes`` and ``outcome`` columns.

    In order of precedence, the outcome is ``unknown_code``, ``bad_value`` or ``staged``. An invalid time never causes
    a rejection.
    """
    outcome = (
        when(col("unknown_codes") != "", "unknown_code")
        .when(all_cells_valid(cell_types), "staged")
        .otherwise("bad_value")
    )
    return with_unknown_codes(flights, airlines, airports).withColumn(
        "outcome", outcome
    )


def get_valid_flights(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, converted to the staging types."""
    return convert_cells(validated.where("outcome = 'staged'"), FLIGHT_CELL_TYPES).drop(
        "unknown_codes", "outcome"
    )


def rejected_flights(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values, listing the failing columns in ``reason``.

    A malformed CSV line (``broken`` is set) has no parsed cells. It gets the outcome ``malformed_line``, along with
    its parse error and raw text.
    """
    corrupt_record = (
        col("broken")
        if "broken" in validated.columns
        else lit(None).cast("struct<fault string, line string>")
    )
    failed_columns = when(
        col("outcome") == "bad_value", invalid_column_names(FLIGHT_CELL_TYPES)
    ).otherwise(col("unknown_codes"))
    outcome = when(corrupt_record.isNull(), col("outcome")).otherwise("malformed_line")
    reject_details = {
        "reason": coalesce(corrupt_record.fault, failed_columns),
        "outcome": outcome,
        "line": corrupt_record.line,
    }
    return (
        validated.where("outcome != 'staged'")
        .withColumns(reject_details)
        .drop("unknown_codes")
    )


def head_rows(
    df: DataFrame, limit: int | None, position_column: str = "row_position"
) -> DataFrame:
    """Keep the rows at the first ``limit`` zero-based positions, or all rows if ``limit`` is None.

    Filters by position because ``DataFrame.limit`` does not guarantee an order.
    """
    return df if limit is None else df.where(col(position_column) < limit)


def exclude_row_range(
    df: DataFrame, excluded: range | None, position_column: str = "row_position"
) -> DataFrame:
    """Drop a range of rows known to be corrupt. The remaining rows keep their positions."""
    return (
        df.where(~col(position_column).between(excluded[0], excluded[-1]))
        if excluded
        else df
    )
