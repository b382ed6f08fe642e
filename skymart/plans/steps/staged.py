"""Intermediate results of each warehouse load step on the staged flights. All queries are read-only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from skymart.functions.cells import cancelled_flag, flag_to_int
from skymart.functions.dates import date_key
from skymart.functions.measures import group_count
from skymart.functions.times import format_time_ms
from skymart.operators.checks import check_unique_key, count_table_rows
from skymart.operators.dimensions import build_dim_date, build_dim_members
from skymart.operators.facts import (
    fk_rejects,
    assign_fact_ids,
    project_fact,
    resolve_surrogate_keys,
)
from skymart.operators.grouping import summarize
from skymart.operators.numbering import next_id
from skymart.plans.warehouse.dimensions import unseen_members
from skymart.schemas import (
    DIM_AIRPORT,
    DIM_DATE,
    FACT_FLIGHT,
    FACT_FOREIGN_KEYS,
    STAGED_AIRLINES,
    STAGED_AIRPORTS,
    STAGED_FLIGHTS,
    STAGING_TABLES,
)
from skymart.sources.catalog import Source, open_tables, scan_table
from skymart.sources.tables import Tables

FLIGHT_KEY = ["source_year", "flight_id"]
_AIRPORT_CODES = ("origin_airport", "destination_airport")


def _select_per_flight(
    spark: SparkSession, source: Source, output_column: str, expr: Column
) -> DataFrame:
    return scan_table(spark, source, STAGED_FLIGHTS).select(
        *FLIGHT_KEY, expr.alias(output_column)
    )


def date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's date key, or null if its date is invalid."""
    return _select_per_flight(spark, source, "date_key", date_key())


def cancelled_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's non-null cancellation flag, as stored in the fact table."""
    return _select_per_flight(
        spark, source, "cancelled_flag", cancelled_flag(col("cancelled"))
    )


def cancellation_tallies(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's cancellation flag as 1 or 0, for use in cancellation counts."""
    return _select_per_flight(
        spark, source, "cancellations", flag_to_int(cancelled_flag(col("cancelled")))
    )


def warehouse_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's departure time in the fact table format."""
    return _select_per_flight(
        spark, source, "time_ms", format_time_ms(col("departure_time"))
    )


def double_booked_aircraft(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate staged departures per aircraft and classify them as exact duplicates or conflicts."""
    departure_key = ["tail_number", "year", "month", "day", "departure_time"]
    flights = scan_table(spark, source, STAGED_FLIGHTS).dropna(subset=departure_key)
    return check_unique_key(flights.drop("flight_id"), departure_key)


def staged_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Build date dimension members from the staged flights."""
    return build_dim_date(scan_table(spark, source, STAGED_FLIGHTS))


def unseen_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return date dimension members that are in staging but not yet in the warehouse."""
    tables = open_tables(spark, source)
    return unseen_members(DIM_DATE, tables, tables)


def _with_reference_counts(
    members: DataFrame, tables: Tables, *code_columns: str
) -> DataFrame:
    """Add the number of staged flight references to each dimension member, defaulting to 0."""
    referenced_codes = tables.scan(STAGED_FLIGHTS).select(
        explode(array(*code_columns)).alias("iata_code")
    )
    reference_counts = summarize(
        referenced_codes, ["iata_code"], mentions=group_count()
    )
    return members.join(reference_counts, "iata_code", "left").fillna({"mentions": 0})


def staged_airline_members(spark: SparkSession, source: Source) -> DataFrame:
    """Build airline dimension members from staging, with their staged flight counts."""
    tables = open_tables(spark, source)
    return _with_reference_counts(
        build_dim_members(tables.scan(STAGED_AIRLINES)), tables, "airline"
    )


def staged_airport_members(spark: SparkSession, source: Source) -> DataFrame:
    """Build airport dimension members from staging, with their total staged departures and arrivals."""
    tables = open_tables(spark, source)
    return _with_reference_counts(
        build_dim_members(tables.scan(STAGED_AIRPORTS)), tables, *_AIRPORT_CODES
    )


def next_airport_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the next load's surrogate keys for new airports, with their total staged departures and arrivals."""
    tables = open_tables(spark, source)
    return _with_reference_counts(
        unseen_members(DIM_AIRPORT, tables, tables), tables, *_AIRPORT_CODES
    )


def _resolve_staged_flights(tables: Tables) -> DataFrame:
    return resolve_surrogate_keys(tables.scan(STAGED_FLIGHTS), tables)


def resolved_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four foreign keys of each flight that resolves against the existing dimensions."""
    return _resolve_staged_flights(open_tables(spark, source)).select(
        *FLIGHT_KEY, *FACT_FOREIGN_KEYS
    )


def unresolved_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full rows of flights that fail a dimension lookup, with a flag for each unresolved key."""
    tables = open_tables(spark, source)
    return fk_rejects(tables.scan(STAGED_FLIGHTS), tables)


def projected_facts(
    spark: SparkSession, source: Source, keep_fraction: bool = False
) -> DataFrame:
    """Project the resolved flights to fact rows."""
    return project_fact(
        _resolve_staged_flights(open_tables(spark, source)), keep_fraction
    )


def next_flight_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the warehouse ID that would be assigned to each resolved flight."""
    tables = open_tables(spark, source)
    numbered = assign_fact_ids(
        project_fact(_resolve_staged_flights(tables)),
        next_id(tables.scan(FACT_FLIGHT), "flight_id"),
    )
    return numbered.select("source_year", "staged_id", "flight_id")


def staging_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-year row counts for each staging table and for flights that would be resolved or skipped."""
    tables = open_tables(spark, source)
    flights_by_status = {
        "resolved_flights": _resolve_staged_flights(tables),
        "skipped_flights": unresolved_flights(spark, tables),
    }
    return count_table_rows(
        {
            **{table.name: tables.scan(table) for table in STAGING_TABLES},
            **flights_by_status,
        },
        by=["source_year"],
    )
