"""Stage the airline and airport feeds.

Flights depend on the integrity of the lookups they reference, so each lookup feed is loaded in full or not at all.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skymart.operators.checks import (
    check_unique_key,
    count_table_rows,
    union_with_label,
)
from skymart.operators.conform import CellTypes, all_cells_valid, convert_cells
from skymart.operators.feeds import AIRLINE_CELL_TYPES, AIRPORT_CELL_TYPES
from skymart.schemas import (
    FEED_AIRLINES,
    FEED_AIRPORTS,
    STAGED_AIRLINES,
    STAGED_AIRPORTS,
    STAGING_TABLES,
    Table,
)
from skymart.sources.catalog import Source, Target, open_tables, open_target
from skymart.sources.store import Transaction
from skymart.sources.tables import Tables, create_report_df

LOOKUP_KEY = ["source_year", "iata_code"]


@dataclass(frozen=True)
class Lookup:
    name: str
    feed: Table
    staged: Table
    cells: CellTypes

    def rows(self, feeds: Tables) -> DataFrame:
        """Read the feed, converting missing values to null."""
        return convert_cells(feeds.scan(self.feed), self.cells)


# In load order.
LOOKUPS = (
    Lookup("airlines", FEED_AIRLINES, STAGED_AIRLINES, AIRLINE_CELL_TYPES),
    Lookup("airports", FEED_AIRPORTS, STAGED_AIRPORTS, AIRPORT_CELL_TYPES),
)


class UncheckedLookups(Tables):
    """A staging source that reads airlines and airports directly from their feeds, dropping rows with a null code."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self._lookups = {lookup.staged: lookup for lookup in LOOKUPS}

    def _origin(self, table: Table) -> Table:
        return self._lookups[table].feed if table in self._lookups else table

    def has(self, table: Table) -> bool:
        return self._tables.has(self._origin(table))

    def require_columns(self, table: Table, year: int) -> None:
        self._tables.require_columns(self._origin(table), year)

    def scan(self, table: Table) -> DataFrame:
        if table in self._lookups:
            return (
                self._lookups[table].rows(self._tables).where("iata_code is not null")
            )
        return self._tables.scan(table)


@dataclass(frozen=True)
class LookupLoad:
    """The load result for one feed and year: ``loaded``, ``failed``, or ``skipped`` if an earlier feed failed."""

    source_year: int
    feed: str
    rows_read: int
    bad_rows: int
    status: str


def _count_invalid_rows(feeds: Tables, existing: Tables) -> DataFrame:
    """Count rows per feed and year that have a null, duplicate or already staged code, or text that is too long."""
    incoming_codes = {
        lookup.name: lookup.rows(feeds).select(
            *LOOKUP_KEY, all_cells_valid(lookup.cells).alias("fits")
        )
        for lookup in LOOKUPS
    }
    existing_codes = {
        lookup.name: existing.scan(lookup.staged).selectExpr(
            *LOOKUP_KEY, "true as held"
        )
        for lookup in LOOKUPS
    }
    codes = union_with_label("feed", incoming_codes).groupBy("feed", *LOOKUP_KEY)
    codes = codes.agg(
        expr("count(*) as copies"), expr("count_if(not fits) as overlong")
    )
    codes = codes.join(
        union_with_label("feed", existing_codes), ["feed", *LOOKUP_KEY], "left"
    )
    return codes.groupBy("feed", "source_year").agg(
        expr("sum(copies) as rows_read"),
        expr(
            "sum(if(iata_code is null or copies > 1 or held, copies, overlong)) as bad_rows"
        ),
    )


def validate_lookups(feeds: Tables, existing: Tables) -> list[LookupLoad]:
    """Validate both feeds for every year, checking for invalid rows and conflicts with ``existing`` codes."""
    counts_df = _count_invalid_rows(feeds, existing)
    counts = {
        (row.source_year, row.feed): (row.rows_read, row.bad_rows)
        for row in counts_df.collect()
    }
    years = sorted({year for year, _ in counts})

    loads, failed_years = [], set()
    for lookup in LOOKUPS:
        for year in years:
            rows_read, bad_rows = counts.get((year, lookup.name), (0, 0))
            status = (
                "skipped"
                if year in failed_years
                else "failed" if bad_rows else "loaded"
            )
            loads.append(LookupLoad(year, lookup.name, rows_read, bad_rows, status))
            if bad_rows:
                failed_years.add(year)
    return loads


def write_lookups(txn: Transaction, feeds: Tables, loads: list[LookupLoad]) -> None:
    for lookup in LOOKUPS:
        if valid_years := [
            load.source_year
            for load in loads
            if (load.feed, load.status) == (lookup.name, "loaded")
        ]:
            txn.append(
                lookup.staged,
                lookup.rows(feeds).where(col("source_year").isin(valid_years)),
            )


def validate_and_write_lookups(
    txn: Transaction, feeds: Tables, existing: Tables
) -> list[LookupLoad]:
    """Write the feeds that pass ``validate_lookups`` and return the validation results."""
    loads = validate_lookups(feeds, existing)
    write_lookups(txn, feeds, loads)
    return loads


def stage_lookup_feeds(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stage the airline and airport feeds for all years, and report each load's status and row counts."""
    staging = open_target(spark, target)
    staging.create(*STAGING_TABLES)
    with staging.change() as txn:
        loads = validate_and_write_lookups(txn, open_tables(spark, source), staging)

    schema = (
        "source_year int, feed string, rows_read bigint, bad_rows bigint, status string"
    )
    stored_counts = count_table_rows(
        {lookup.name: staging.scan(lookup.staged) for lookup in LOOKUPS},
        by=["source_year"],
    )
    stored_counts = stored_counts.toDF("feed", "source_year", "rows_stored")
    report = create_report_df(spark, map(asdict, loads), schema).join(
        stored_counts, ["source_year", "feed"], "left"
    )
    return report.fillna({"rows_stored": 0})


def lookup_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the missing, duplicate and conflicting codes that would make a year's lookup feed fail."""
    feeds = open_tables(spark, source)
    return union_with_label(
        "feed",
        {
            lookup.name: check_unique_key(lookup.rows(feeds), LOOKUP_KEY)
            for lookup in LOOKUPS
        },
    )
