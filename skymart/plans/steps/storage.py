"""Steps that read, write, create and reset tables. Write steps output to ``target`` and read the result back."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skymart.operators.checks import count_table_rows, require_columns
from skymart.operators.feeds import fk_semi_filter
from skymart.plans.staging.extracts import limit_rows
from skymart.plans.staging.loader import create_staging
from skymart.plans.staging.lookups import validate_and_write_lookups
from skymart.plans.warehouse.dimensions import load_dimensions
from skymart.plans.warehouse.etl import (
    REMARKS,
    create_warehouse,
    build_load_report,
    reset_warehouse,
    run_etl,
)
from skymart.plans.warehouse.layout import layout_fact
from skymart.plans.warehouse.publish import publish_tables
from skymart.schemas import (
    DEFAULT_YEARS,
    DIMENSIONS,
    FACT_FLIGHT,
    FEED_AIRLINES,
    FEED_AIRPORTS,
    FEED_FLIGHTS,
    STAGED_AIRLINES,
    STAGED_AIRPORTS,
    STAGED_FLIGHTS,
    STAGING_TABLES,
    WAREHOUSE,
    Table,
)
from skymart.sources.catalog import (
    Source,
    Target,
    open_tables,
    open_target,
    scan_table,
    open_working_copy,
)
from skymart.sources.jdbc import Database, default_database
from skymart.sources.tables import ParquetFolder, Tables, create_report_df, union_years


def _count_table_rows(
    source: Tables, tables: Sequence[Table], by: Sequence[str] = ()
) -> DataFrame:
    return count_table_rows({table.name: source.scan(table) for table in tables}, by)


def all_staged_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return all staged flights, as extracted by the warehouse load."""
    return scan_table(spark, source, STAGED_FLIGHTS)


def some_staged_flights(
    spark: SparkSession, source: Source, limit: int = 1000
) -> DataFrame:
    """Return up to ``limit`` arbitrary staged flights as a preview."""
    return limit_rows(scan_table(spark, source, STAGED_FLIGHTS), limit)


def flights_of_years(
    spark: SparkSession, source: Source, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return the staged flights for the given source years. Missing years are ignored."""
    return open_tables(spark, source).scan_years(STAGED_FLIGHTS, years)


def united_years(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each source year as if from a separate database, then union the results, tagged by year."""
    staging = open_tables(spark, source)
    flights_by_year = {
        year: staging.scan_years(STAGED_FLIGHTS, [year])
        for year in staging.source_years(STAGED_FLIGHTS)
    }
    return (
        union_years(flights_by_year)
        if flights_by_year
        else staging.scan(STAGED_FLIGHTS)
    )


def checked_table_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Validate required columns in a Parquet folder's feed, staging and fact tables, and return their row counts.

    Reports read with an explicit schema, so a missing column would otherwise be silently read as nulls.
    """
    folder = ParquetFolder(spark, source)
    tables = (FEED_FLIGHTS, FEED_AIRLINES, FEED_AIRPORTS, *STAGING_TABLES, FACT_FLIGHT)
    require_columns(
        {
            table.name: (spark.read.parquet(folder.path_of(table)), table.columns)
            for table in tables
        }
    )
    return _count_table_rows(folder, tables)


def adopted_staging(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Initialize a staging store over existing tables, preserving their rows, and return row counts by year."""
    staging = create_staging(
        spark,
        open_working_copy(spark, open_tables(spark, source), STAGING_TABLES, target),
    )
    return _count_table_rows(staging, STAGING_TABLES, ["source_year"])


def adopted_warehouse(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Initialize a warehouse store over an existing star schema, preserving its rows, and return row counts."""
    warehouse = create_warehouse(
        spark, open_working_copy(spark, open_tables(spark, source), WAREHOUSE, target)
    )
    return _count_table_rows(warehouse, WAREHOUSE)


def sizes_around_reset(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reset a copy of the warehouse and return each table's row count before and after."""
    warehouse = open_working_copy(spark, open_tables(spark, source), WAREHOUSE, target)
    counts_before = _count_table_rows(warehouse, WAREHOUSE).toDF(
        "table_name", "rows_before"
    )
    reset_warehouse(warehouse)
    return counts_before.join(
        _count_table_rows(warehouse, WAREHOUSE).toDF("table_name", "rows_after"),
        "table_name",
    )


def stored_lookups(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write the valid lookup feeds and return per-year counts of lookup rows and matching flight feed rows."""
    feeds = open_tables(spark, source)
    staging = create_staging(spark, target)
    with staging.change() as change:
        validate_and_write_lookups(change, feeds, staging)
    lookups = {
        table.name: staging.scan(table) for table in (STAGED_AIRLINES, STAGED_AIRPORTS)
    }
    matched_flights = fk_semi_filter(feeds.scan(FEED_FLIGHTS), *lookups.values())
    return count_table_rows(
        {**lookups, "covered_flights": matched_flights}, by=["source_year"]
    )


def appended_flights(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Append the staged flights to another staging store, partitioned by year."""
    staging = open_target(spark, target)
    staging.append(
        STAGED_FLIGHTS, scan_table(spark, source, STAGED_FLIGHTS), rows_per_file
    )
    return staging.scan(STAGED_FLIGHTS)


def facts_in_key_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact rows in the order the layout job writes them."""
    return layout_fact(scan_table(spark, source, FACT_FLIGHT))


def loaded_dimension_sizes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load new members from all staged years into a copy of the three dimensions and return their row counts."""
    tables = open_tables(spark, source)
    warehouse = open_working_copy(spark, tables, DIMENSIONS, target)
    load_dimensions(tables, warehouse)
    return _count_table_rows(warehouse, DIMENSIONS)


def load_log(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Run the ETL on a copy of the existing warehouse and return each year's load status and counts."""
    tables = open_tables(spark, source)
    load_results = run_etl(
        spark, tables, open_working_copy(spark, tables, WAREHOUSE, target), years
    )
    return build_load_report(spark, load_results).drop(
        "max_airline_key", "max_airport_key", *REMARKS
    )


def published_star_sizes(
    spark: SparkSession,
    source: Source,
    database: Database | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Publish the full star schema to a database, dimensions first, and return the resulting row counts."""
    tables = open_tables(spark, source)
    database = database or default_database(spark)
    prefix = f"trial_{uuid4().hex[:8]}_" if prefix is None else prefix
    row_counts = publish_tables(spark, tables, database, WAREHOUSE, prefix)
    records = (
        {"table_name": name, "row_count": row_count}
        for name, row_count in row_counts.items()
    )
    return create_report_df(spark, records, "table_name string, row_count bigint")
