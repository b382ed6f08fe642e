"""Load the fact table, and quarantine and replay flights with unresolved dimension keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from skymart.functions.measures import group_count
from skymart.operators.checks import union_with_label
from skymart.operators.facts import (
    REJECT_FLAGS,
    fk_rejects,
    assign_fact_ids,
    project_fact,
    resolve_surrogate_keys,
)
from skymart.operators.grouping import summarize
from skymart.operators.star import StarSchema
from skymart.plans.warehouse.dimensions import load_dimensions
from skymart.plans.warehouse.layout import layout_fact
from skymart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIMENSIONS,
    FACT_FLIGHT,
    SKIPPED_FLIGHTS,
    STAGED_FLIGHTS,
    Table,
)
from skymart.session import run_concurrently
from skymart.sources.catalog import (
    Source,
    Target,
    open_tables,
    open_target,
    open_working_copy,
)
from skymart.sources.store import Transaction, Store

log = logging.getLogger(__name__)

LAST_FLIGHT_ID = "last_flight_id"


def last_flight_id(warehouse: Store) -> int:
    """Return the highest flight id assigned so far. The fact table is scanned only if no load has recorded it."""
    high_water_mark = warehouse.marks.get(LAST_FLIGHT_ID)
    if high_water_mark is not None:
        return high_water_mark
    return (
        warehouse.scan(FACT_FLIGHT).agg(coalesce(F.max("flight_id"), lit(0))).first()[0]
    )


def append_facts(
    txn: Transaction,
    flights: DataFrame,
    block_sizes: DataFrame | None = None,
    dense: bool = False,
) -> int:
    """Append the staged flights whose dimension keys resolve to the fact table and return the number inserted.

    Output files are sorted by key. ``block_sizes`` and ``dense`` are passed to ``assign_fact_ids``.
    """
    warehouse = txn.store
    last_id = last_flight_id(warehouse)
    facts = assign_fact_ids(
        project_fact(resolve_surrogate_keys(flights, warehouse)),
        last_id + 1,
        block_sizes,
        dense,
    )
    inserted = txn.append(FACT_FLIGHT, layout_fact(facts))
    txn.mark(LAST_FLIGHT_ID, last_id + inserted)
    return inserted


def append_or_quarantine(txn: Transaction, flights: DataFrame) -> tuple[int, int]:
    """Route each flight to the fact table or ``skipped_flights`` and return the inserted and quarantined counts."""
    return run_concurrently(
        txn.store.spark,
        lambda: append_facts(txn, flights),
        lambda: txn.append(SKIPPED_FLIGHTS, fk_rejects(flights, txn.store)),
    )


def replay_quarantine(warehouse: Store) -> int:
    """Move quarantined flights whose keys now resolve into the fact table and return the number moved.

    Both tables are updated in one transaction, so each flight is always in exactly one and the replay is idempotent.
    """
    with warehouse.change() as txn:
        txn.clear(SKIPPED_FLIGHTS)
        recovered, _ = append_or_quarantine(
            txn, STAGED_FLIGHTS.shape(warehouse.scan(SKIPPED_FLIGHTS))
        )
    return recovered


def load_facts(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Write all staged flights that resolve against the stored airline and airport dimensions to ``keyed_flights``.

    The fact rows keep their staged id, so each can be traced to its source. The date dimension is loaded first.
    """
    tables = open_tables(spark, source)
    warehouse = open_working_copy(spark, tables, DIMENSIONS, target)
    flights = tables.scan(STAGED_FLIGHTS)
    staged_count, _ = run_concurrently(
        spark, flights.count, lambda: load_dimensions(tables, warehouse, [DIM_DATE])
    )

    facts = project_fact(resolve_surrogate_keys(flights, warehouse))
    table = Table.like("keyed_flights", facts, "source_year")
    with warehouse.change() as txn:
        loaded_count = txn.replace(table, facts)
        txn.mark(
            table.name, {"loaded": loaded_count, "skipped": staged_count - loaded_count}
        )
    log.info(
        "Keyed %d flights and skipped %d", loaded_count, staged_count - loaded_count
    )
    return warehouse.scan(table)


def fact_key_rejects(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Quarantine the staged flights with unresolved dimension keys and return them with all rejection reasons."""
    tables = open_tables(spark, source)
    rejects = fk_rejects(tables.scan(STAGED_FLIGHTS), tables)
    stored = open_target(spark, target).save(
        SKIPPED_FLIGHTS.name, rejects, SKIPPED_FLIGHTS.partition_by
    )
    return stored.select(
        "source_year",
        "flight_id",
        "airline",
        "origin_airport",
        "destination_airport",
        *REJECT_FLAGS,
    )


def replay_skipped_facts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load flights, then load the late-arriving airlines and airports and replay the quarantined flights.

    Returns the number of flights loaded initially, recovered and still quarantined, per source year and airline.
    """
    tables = open_tables(spark, source)
    warehouse = open_working_copy(spark, tables, [DIM_AIRLINE, DIM_AIRPORT], target)
    warehouse.create(DIM_DATE, FACT_FLIGHT, SKIPPED_FLIGHTS)
    load_dimensions(tables, warehouse, [DIM_DATE])
    with warehouse.change() as txn:
        append_or_quarantine(txn, tables.scan(STAGED_FLIGHTS))
    in_initial_load = col("flight_id") <= last_flight_id(warehouse)

    load_dimensions(tables, warehouse, [DIM_AIRLINE, DIM_AIRPORT])
    log.info("Recovered %d skipped flights", replay_quarantine(warehouse))
    if missed_count := replay_quarantine(warehouse):
        raise RuntimeError(
            f"{missed_count} loadable flights were still in quarantine after a replay"
        )

    facts = (
        StarSchema.open(spark, warehouse)
        .join("airline_code")
        .withColumnRenamed("airline_code", "airline")
    )
    outcomes = {
        "loaded_first": facts.where(in_initial_load),
        "recovered": facts.where(~in_initial_load),
        "still_skipped": warehouse.scan(SKIPPED_FLIGHTS),
    }
    group_cols = ["source_year", "airline"]
    flights = union_with_label(
        "fate", {outcome: df.select(*group_cols) for outcome, df in outcomes.items()}
    )
    return summarize(
        flights,
        group_cols,
        **{outcome: group_count(col("fate") == outcome) for outcome in outcomes},
    )
