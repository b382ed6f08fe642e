"""Load and maintain the date, airline and airport dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
)

from skymart.functions.text import names_where
from skymart.operators.dimensions import (
    assign_dim_keys,
    build_dim_date,
    build_dim_members,
    find_new_members,
)
from skymart.operators.grouping import first_per_key
from skymart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIMENSIONS,
    STAGED_AIRLINES,
    STAGED_AIRPORTS,
    STAGED_FLIGHTS,
    Table,
)
from skymart.session import map_concurrently
from skymart.sources.catalog import (
    Source,
    Target,
    open_tables,
    open_target,
    scan_table,
    open_working_copy,
)
from skymart.sources.scratch import materialize
from skymart.sources.store import Store
from skymart.sources.tables import Tables

LOOKUP_BY_DIMENSION = {DIM_AIRLINE: STAGED_AIRLINES, DIM_AIRPORT: STAGED_AIRPORTS}
AIRPORT_ATTRIBUTES = ("airport", "city", "state")


def unseen_members(dimension: Table, staging: Tables, warehouse: Tables) -> DataFrame:
    """Return the rows that loading ``staging`` would insert into a dimension, including their keys."""
    existing = warehouse.scan(dimension)
    if dimension == DIM_DATE:
        return find_new_members(
            build_dim_date(staging.scan(STAGED_FLIGHTS)), existing, "date_key"
        )
    new_members = find_new_members(
        build_dim_members(staging.scan(LOOKUP_BY_DIMENSION[dimension])),
        existing,
        "iata_code",
    )
    return assign_dim_keys(new_members, existing, dimension.columns[0])


def load_dimensions(
    staging: Tables, warehouse: Store, dimensions: Sequence[Table] = DIMENSIONS
) -> list[int]:
    """Insert new members into the dimensions in one transaction and return the number inserted into each."""
    with warehouse.change() as txn:
        return map_concurrently(
            warehouse.spark,
            lambda table: txn.append(table, unseen_members(table, staging, warehouse)),
            dimensions,
        )


def _load_dimension(
    spark: SparkSession, source: Source, target: Target, dimension: Table
) -> DataFrame:
    tables = open_tables(spark, source)
    warehouse = open_working_copy(spark, tables, [dimension], target)
    load_dimensions(tables, warehouse, [dimension])
    return warehouse.scan(dimension)


def load_dim_date(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Insert new dates from all staged flights into the date dimension and return the dimension."""
    return _load_dimension(spark, source, target, DIM_DATE)


def load_dim_airline(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Insert new airline codes from all staged years and return the dimension. Later renames are ignored."""
    airlines = _load_dimension(spark, source, target, DIM_AIRLINE)
    return airlines.select("iata_code", "airline_key", "airline", "added_by_year")


def load_dim_airport(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Insert new airport codes from all staged years and return the dimension. Later changes are ignored."""
    airports = _load_dimension(spark, source, target, DIM_AIRPORT)
    return airports.select(
        "iata_code", "airport_key", *AIRPORT_ATTRIBUTES, "added_by_year"
    )


def upsert_dim_airport(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert the latest staged airport names, cities and states (SCD Type 1) and return each member's outcome.

    This applies the changes that the insert-only load ignores. No member is deleted, and existing keys are preserved.
    """
    tables = open_tables(spark, source)
    warehouse = open_working_copy(spark, tables, [DIM_AIRPORT], target)
    existing = warehouse.scan(DIM_AIRPORT)
    latest = first_per_key(
        tables.scan(STAGED_AIRPORTS), ["iata_code"], ["source_year"], last=True
    )

    attributes = struct(*AIRPORT_ATTRIBUTES)
    joined = existing.join(
        latest.select("iata_code", attributes.alias("offer")), "iata_code", "left"
    )
    joined = joined.withColumn("offer", coalesce("offer", attributes))
    changed_cols = names_where(
        {
            name: expr(f"offer.{name} is distinct from {name}")
            for name in AIRPORT_ATTRIBUTES
        }
    )
    refreshed = joined.withColumn(
        "changed_columns", nullif(changed_cols, lit(""))
    ).selectExpr(
        "iata_code",
        "airport_key",
        "offer.*",
        "if(changed_columns is null, 'unchanged', 'updated') as outcome",
        "changed_columns",
        "added_by_year",
    )
    new_members = find_new_members(
        latest.withColumnRenamed("source_year", "added_by_year"), existing, "iata_code"
    )
    inserted = assign_dim_keys(new_members, existing, "airport_key").withColumn(
        "outcome", lit("inserted")
    )

    merged = materialize(refreshed.unionByName(inserted, allowMissingColumns=True))
    with warehouse.change() as txn:
        txn.replace(DIM_AIRPORT, merged)
    return merged.drop("added_by_year")


def airport_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write the SCD Type 2 history of each airport's name, city and state, valid from ``from_year`` to ``until_year``.

    ``until_year`` is exclusive, and null for the current version. A version stays open if a year omits the airport.
    """
    window = Window.partitionBy("iata_code").orderBy("source_year")
    attributes = struct(*AIRPORT_ATTRIBUTES)
    airports = scan_table(spark, source, STAGED_AIRPORTS)
    changes = airports.withColumn(
        "same", attributes.eqNullSafe(lag(attributes).over(window))
    ).where("not same")
    versions = changes.select(
        "iata_code",
        row_number().over(window).alias("version_no"),
        *AIRPORT_ATTRIBUTES,
        col("source_year").alias("from_year"),
        lead("source_year").over(window).alias("until_year"),
    )
    return open_target(spark, target).save("airport_history", versions)
