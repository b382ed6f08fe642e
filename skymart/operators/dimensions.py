"""Build dimension members and assign their surrogate keys.

Dimensions are insert-only: a code keeps the attributes from the first batch that contains it, and keys never change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, struct, to_json

from skymart.functions.dates import date_key
from skymart.operators.checks import union_with_label
from skymart.operators.grouping import first_per_key
from skymart.operators.numbering import next_id


def union_lookups(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Union lookups as ``lookup``, ``source_year``, ``iata_code`` and a JSON ``description`` of the other columns."""

    def serialize_attributes(df: DataFrame) -> DataFrame:
        attributes = struct(*df.drop("source_year", "iata_code").columns)
        return df.select(
            "source_year", "iata_code", to_json(attributes).alias("description")
        )

    return union_with_label(
        "lookup", {name: serialize_attributes(df) for name, df in lookups.items()}
    )


def flag_conflicts(
    incoming: DataFrame, existing_dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per incoming code, with ``conflict`` set if the code is new and its rows differ.

    Exact duplicates are not conflicts. Neither are differing rows for a code in ``existing_dims``, since loads ignore
    them.
    """
    existing_codes = union_with_label(
        "lookup",
        {name: members.select("iata_code") for name, members in existing_dims.items()},
    )
    codes = incoming.unionByName(existing_codes, allowMissingColumns=True).groupBy(
        "lookup", "iata_code"
    )
    conflict_expr = "every(description is not null and iata_code is not null) and min(description) != max(description)"
    flagged = codes.agg(
        count("description").alias("rows"), expr(conflict_expr).alias("conflict")
    )
    return flagged.where("rows > 0").drop("rows")


def build_dim_date(flights: DataFrame) -> DataFrame:
    """Build one member per valid flight date, even for flights with unknown codes. Calendar gaps are not filled."""
    dates = flights.groupBy("year", "month", "day").agg(
        F.min("source_year").alias("added_by_year")
    )
    return dates.select(date_key().alias("date_key"), "*").where("date_key is not null")


def build_dim_members(lookup: DataFrame) -> DataFrame:
    """Deduplicate a staged airline or airport table by code, keeping the row from the earliest source year."""
    return first_per_key(lookup, ["iata_code"], ["source_year"]).withColumnRenamed(
        "source_year", "added_by_year"
    )


def find_new_members(
    incoming: DataFrame, existing: DataFrame, natural_key: str
) -> DataFrame:
    """Return the incoming members whose natural key is not in ``existing``."""
    return incoming.join(existing.select(natural_key), natural_key, "left_anti")


def assign_dim_keys(new_members: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Assign consecutive surrogate keys after the highest existing key, ordered by year and then code.

    The unpartitioned window holds only one row per new airline or airport, regardless of the number of flights.
    """
    numbered = new_members.withColumn(
        key, row_number().over(Window.orderBy("added_by_year", "iata_code"))
    )
    return numbered.withColumn(key, col(key) + next_id(existing, key) - 1)
