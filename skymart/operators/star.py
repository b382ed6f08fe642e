"""Star schema joins between the fact table and its dimensions.

These joins use no broadcast hints. Spark broadcasts a dimension if it fits within
``spark.sql.autoBroadcastJoinThreshold``, and otherwise uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skymart.functions.dates import try_make_date
from skymart.functions.measures import Measure, group_count
from skymart.functions.times import MILLISECONDS, is_valid_time
from skymart.operators.grouping import (
    filter_by_group_size,
    merged_columns,
    partial_columns,
)
from skymart.schemas import DIM_AIRLINE, DIM_AIRPORT, DIM_DATE, FACT_FLIGHT, Table
from skymart.sources.catalog import Source, open_tables
from skymart.sources.tables import Tables


@dataclass(frozen=True)
class DimensionRole:
    """A role played by a dimension: its foreign key in the fact table and its column aliases in that role."""

    dimension: Table
    fact_key: str
    attributes: Mapping[str, str]

    def members(self, tables: Tables, attribute_names: Sequence[str]) -> DataFrame:
        dim_df = tables.scan(self.dimension)
        if "flight_date" in attribute_names:
            dim_df = dim_df.withColumn("flight_date", try_make_date()).where(
                "flight_date is not null"
            )
        key_expr = f"{self.dimension.columns[0]} as {self.fact_key}"
        return dim_df.selectExpr(
            key_expr,
            *(f"{self.attributes[name]} as {name}" for name in attribute_names),
        )


def _airport_role(
    fact_key: str, code: str, name: str, city: str, state: str
) -> DimensionRole:
    return DimensionRole(
        DIM_AIRPORT,
        fact_key,
        {code: "iata_code", name: "airport", city: "city", state: "state"},
    )


ROLES = (
    DimensionRole(
        DIM_DATE,
        "date_key",
        {"year": "year", "month": "month", "day": "day", "flight_date": "flight_date"},
    ),
    DimensionRole(
        DIM_AIRLINE, "airline_key", {"airline_code": "iata_code", "airline": "airline"}
    ),
    _airport_role(
        "origin_airport_key", "origin_code", "origin", "origin_city", "origin_state"
    ),
    _airport_role(
        "dest_airport_key", "dest_code", "destination", "dest_city", "dest_state"
    ),
    _airport_role("airport_key", "airport_code", "airport_name", "city", "state"),
)


def star_join(df: DataFrame, tables: Tables, attributes: Sequence[str]) -> DataFrame:
    """Add the requested dimension attributes from ``ROLES`` to a DataFrame that has the fact table's foreign keys.

    Only the required dimensions are joined. These are inner joins, so unmatched rows are dropped.
    Requesting ``flight_date`` also drops rows with invalid calendar dates.
    """
    for role in ROLES:
        role_attributes = [name for name in attributes if name in role.attributes]
        if role_attributes:
            df = df.join(role.members(tables, role_attributes), role.fact_key)
    return df


def union_airport_roles(df: DataFrame) -> DataFrame:
    """Unpivot each row into origin and destination rows in one scan, adding ``airport_role`` and ``airport_key``."""
    stack = "stack(2, 'Origin', origin_airport_key, 'Destination', dest_airport_key) as (airport_role, airport_key)"
    return df.selectExpr("*", stack)


@dataclass(frozen=True)
class StarSchema:
    """A fact DataFrame, optionally filtered, with access to its dimension tables."""

    tables: Tables
    facts: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> StarSchema:
        tables = open_tables(spark, source)
        return cls(tables, tables.scan(FACT_FLIGHT))

    def where(self, condition: Column | str) -> StarSchema:
        return replace(self, facts=self.facts.where(condition))

    def flown(self) -> StarSchema:
        return self.where("not cancelled_flag")

    def arrived(self) -> StarSchema:
        """Filter to non-cancelled flights with a non-null arrival delay."""
        return self.where("not cancelled_flag and arrival_delay is not null")

    def departed(self) -> StarSchema:
        """Filter to non-cancelled flights with a valid departure time."""
        return self.flown().where(is_valid_time(col("departure_time"), MILLISECONDS))

    def with_columns(self, **columns: Column) -> StarSchema:
        return replace(self, facts=self.facts.withColumns(columns))

    def with_attributes(self, *attributes: str) -> StarSchema:
        """Join attributes before aggregating. Useful when they have far lower cardinality than their key, e.g. year."""
        return replace(self, facts=self.join(*attributes))

    def join(self, *attributes: str) -> DataFrame:
        """Return the unaggregated fact rows with the requested dimension attributes."""
        return star_join(self.facts, self.tables, attributes)

    def partials(self, by: Sequence[str], **measures: Measure) -> DataFrame:
        """Pre-aggregate facts on the surrogate keys for ``by``, then join dimensions, as input to ``merged_columns``.

        Aggregating first means the scan hashes only a few integers per fact row, and the joins process one row per
        key combination regardless of fact table size or skew.
        """
        key_map = {
            name: role.fact_key
            for role in ROLES
            for name in role.attributes
            if name not in self.facts.columns
        }
        group_keys = dict.fromkeys(key_map.get(name, name) for name in by)
        partial_df = self.facts.groupBy(*group_keys).agg(*partial_columns(measures))
        return star_join(
            partial_df, self.tables, [name for name in by if name in key_map]
        )

    def summarize(
        self, by: Sequence[str], more_than: int | None = None, **measures: Measure
    ) -> DataFrame:
        """Aggregate by attributes and fact columns, optionally keeping only groups with over ``more_than`` fact rows.

        Grouping is by attribute value, so dimension members with the same name are combined.
        """
        if more_than is not None:
            return filter_by_group_size(
                self.summarize(by, **measures, group_size=group_count()), more_than
            )
        return self.partials(by, **measures).groupBy(*by).agg(*merged_columns(measures))
