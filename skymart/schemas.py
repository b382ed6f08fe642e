"""Table definitions for the feed, staging and warehouse layers."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# Source years to load when none are specified.
DEFAULT_YEARS = (2015, 2022, 2023)


@dataclass(frozen=True)
class Table:
    """A flat table definition: its name, its schema as ``name type`` pairs, and an optional partition column."""

    name: str
    schema: str
    partition_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, partition_by: str | None = None) -> Table:
        return cls(
            name,
            ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes),
            partition_by,
        )

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def only(self, *columns: str) -> Table:
        """Return a copy of this table definition with its schema pruned to ``columns``."""
        return replace(
            self,
            schema=", ".join(f"{column} {self.types[column]}" for column in columns),
        )

    def shape(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to this table's schema: select the columns by name, in schema order, and cast them."""
        return df.selectExpr(
            *(
                f"cast({column} as {dtype}) as {column}"
                for column, dtype in self.types.items()
            )
        )


_AIRLINE_SCHEMA = "iata_code string, airline string"
_AIRPORT_SCHEMA = "iata_code string, airport string, city string, state string"

FLIGHT = Table(
    "flight",
    "year int, month int, day int, airline string, tail_number string, origin_airport string, "
    "destination_airport string, distance int, arrival_delay int, departure_delay int, departure_time string, "
    "cancelled boolean, cancellation_reason string",
)
FLIGHT_STRING_SCHEMA = ", ".join(f"{column} string" for column in FLIGHT.columns)

FLIGHT_CSV_LINES = Table(
    "flight_csv_lines", "file_name string, line_no bigint, line string"
)
FEED_FLIGHTS = Table(
    "feed_flights",
    f"row_id bigint, source_year int, {FLIGHT_STRING_SCHEMA}",
    "source_year",
)
FEED_AIRLINES = Table(
    "feed_airlines", f"source_year int, {_AIRLINE_SCHEMA}", "source_year"
)
FEED_AIRPORTS = Table(
    "feed_airports", f"source_year int, {_AIRPORT_SCHEMA}", "source_year"
)

STAGED_FLIGHTS = Table(
    "staged_flights",
    f"flight_id bigint, source_year int, {FLIGHT.schema}",
    "source_year",
)
STAGED_AIRLINES = Table(
    "staged_airlines", f"source_year int, {_AIRLINE_SCHEMA}", "source_year"
)
STAGED_AIRPORTS = Table(
    "staged_airports", f"source_year int, {_AIRPORT_SCHEMA}", "source_year"
)
STAGING_TABLES = (STAGED_FLIGHTS, STAGED_AIRLINES, STAGED_AIRPORTS)
# ``line`` holds the raw text of a record that could not be parsed into fields.
REJECTED_FLIGHTS = Table(
    "rejected_flights",
    f"{FEED_FLIGHTS.schema}, outcome string, reason string, line string",
    "source_year",
)
# Audit tables written alongside the staged flights when loading files with differing headers.
DELIVERED_FILES = Table(
    "delivered_files",
    "source_year int, file_name string, accepted boolean, missing_columns string, data_lines bigint",
    "source_year",
)
REJECTED_LINES = Table(
    "rejected_lines",
    f"source_year int, {FLIGHT_CSV_LINES.schema}, outcome string, reason string",
    "source_year",
)
NULLED_TIMES = Table(
    "nulled_times",
    "source_year int, invalid_times bigint, samples array<string>",
    "source_year",
)
FILE_REPORT_TABLES = (DELIVERED_FILES, REJECTED_LINES, NULLED_TIMES)
UPSTREAM_TABLES = (
    FLIGHT_CSV_LINES,
    FEED_FLIGHTS,
    FEED_AIRLINES,
    FEED_AIRPORTS,
    *STAGING_TABLES,
    REJECTED_FLIGHTS,
    *FILE_REPORT_TABLES,
)

# ``added_by_year`` is the source year whose load inserted the member. It is null for members loaded by other means.
DIM_DATE = Table(
    "dim_date", "date_key bigint, year int, month int, day int, added_by_year int"
)
DIM_AIRLINE = Table(
    "dim_airline", f"airline_key bigint, {_AIRLINE_SCHEMA}, added_by_year int"
)
DIM_AIRPORT = Table(
    "dim_airport", f"airport_key bigint, {_AIRPORT_SCHEMA}, added_by_year int"
)
FACT_FLIGHT = Table(
    "fact_flight",
    "flight_id bigint, date_key bigint, airline_key bigint, origin_airport_key bigint, dest_airport_key bigint, "
    "distance int, arrival_delay int, departure_delay int, cancelled_flag boolean, departure_time string, "
    "cancel_reason string, source_year int",
    "source_year",
)
DIMENSIONS = (DIM_DATE, DIM_AIRLINE, DIM_AIRPORT)
WAREHOUSE = (*DIMENSIONS, FACT_FLIGHT)
FACT_FOREIGN_KEYS = (
    "date_key",
    "airline_key",
    "origin_airport_key",
    "dest_airport_key",
)
SKIPPED_FLIGHTS = Table(
    "skipped_flights",
    f"{STAGED_FLIGHTS.schema}, bad_date boolean, unknown_airline boolean, unknown_origin boolean, unknown_dest boolean",
    "source_year",
)
# The conflicting lookup rows, as JSON, for the codes that caused a year to be rejected.
CONFLICTING_CODES = Table(
    "conflicting_codes",
    "source_year int, lookup string, iata_code string, description string",
    "source_year",
)
