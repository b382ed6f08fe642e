"""Transform staged flights into fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skymart.functions.cells import cancelled_flag
from skymart.functions.dates import date_key
from skymart.functions.times import format_time_ms, normalize_time_text
from skymart.operators.grouping import aggregate_lookup
from skymart.operators.numbering import assign_row_ids, id_blocks
from skymart.schemas import DIM_AIRLINE, DIM_AIRPORT, FACT_FOREIGN_KEYS, STAGED_FLIGHTS
from skymart.sources.tables import Tables

# Maps each code column to its dimension and the corresponding foreign key in the fact table.
_CODE_DIMENSIONS = {
    "airline": (DIM_AIRLINE, "airline_key"),
    "origin_airport": (DIM_AIRPORT, "origin_airport_key"),
    "destination_airport": (DIM_AIRPORT, "dest_airport_key"),
}
REJECT_FLAGS = dict(
    zip(
        ("bad_date", "unknown_airline", "unknown_origin", "unknown_dest"),
        FACT_FOREIGN_KEYS,
    )
)
KEYS_RESOLVED_PREDICATE = " and ".join(
    f"{key} is not null" for key in FACT_FOREIGN_KEYS
)


def resolve_dim_keys(flights: DataFrame, dimensions: Tables) -> DataFrame:
    """Add the four foreign keys, null where unresolved. A duplicated code maps to its lowest key to avoid fan-out."""
    resolved = flights.withColumn("date_key", date_key())
    for code_column, (dimension, key) in _CODE_DIMENSIONS.items():
        members = aggregate_lookup(
            dimensions.scan(dimension), ["iata_code"], F.min(dimension.columns[0])
        )
        resolved = resolved.join(members.toDF(code_column, key), code_column, "left")
    return resolved


def resolve_surrogate_keys(flights: DataFrame, dimensions: Tables) -> DataFrame:
    """Add the four foreign keys, keeping only staged flights with a valid date and three known codes.

    The date key is computed rather than looked up; loads write the date dimension before the facts.
    """
    return resolve_dim_keys(flights, dimensions).where(KEYS_RESOLVED_PREDICATE)


def fk_rejects(flights: DataFrame, dimensions: Tables) -> DataFrame:
    """Return one full staged row per flight that ``resolve_surrogate_keys`` drops, with a flag for each reason."""
    unresolved = resolve_dim_keys(flights, dimensions).where(
        f"not ({KEYS_RESOLVED_PREDICATE})"
    )
    flags = (f"{key} is null as {flag}" for flag, key in REJECT_FLAGS.items())
    return unresolved.selectExpr(*STAGED_FLIGHTS.columns, *flags)


def project_fact(resolved: DataFrame, keep_fraction: bool = False) -> DataFrame:
    """Project resolved flights onto the fact schema, with ``staged_id`` in place of a warehouse id.

    Times are formatted as ``HH:MM:SS.fff``, or keep their original precision with ``keep_fraction``. Invalid times
    become null.
    """
    convert_time = normalize_time_text if keep_fraction else format_time_ms
    return resolved.select(
        "source_year",
        col("flight_id").alias("staged_id"),
        *FACT_FOREIGN_KEYS,
        "distance",
        "arrival_delay",
        "departure_delay",
        cancelled_flag(col("cancelled")).alias("cancelled_flag"),
        convert_time(col("departure_time")).alias("departure_time"),
        col("cancellation_reason").alias("cancel_reason"),
    )


def assign_fact_ids(
    facts: DataFrame,
    start: Column | int,
    block_sizes: DataFrame | None = None,
    dense: bool = False,
) -> DataFrame:
    """Assign consecutive ``flight_id`` values from ``start``, ordered by source year and staged id.

    Pass ``block_sizes`` if the row counts per id block are already known, and set ``dense`` if there are few blocks.
    """
    order_by = ["source_year", "staged_id"]
    blocks = id_blocks("staged_id", dense)
    return assign_row_ids(
        facts, "flight_id", order_by, start=start, blocks=blocks, subtotals=block_sizes
    )
