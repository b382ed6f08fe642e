"""Warehouse load modes, exposed as queries.

Each reads staging and the stored warehouse from ``source`` and writes to a working copy in ``target``, so it acts as
a dry run: the result shows what ``run_etl`` would do to the real warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, inline

from skymart.functions.measures import group_count, group_sum
from skymart.operators.grouping import summarize
from skymart.operators.star import StarSchema
from skymart.plans.staging.lookups import UncheckedLookups
from skymart.plans.warehouse.etl import (
    REMARKS,
    YearLoad,
    build_load_report,
    raise_on_failure,
    run_etl,
)
from skymart.plans.warehouse.facts import last_flight_id
from skymart.schemas import (
    DEFAULT_YEARS,
    DIM_AIRLINE,
    DIM_AIRPORT,
    FACT_FLIGHT,
    WAREHOUSE,
)
from skymart.sources.catalog import (
    Source,
    Target,
    open_tables,
    open_target,
    open_working_copy,
)
from skymart.sources.scratch import scratch_path


def load_warehouse(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    years: Sequence[int] = DEFAULT_YEARS,
    drop_target: bool = False,
) -> DataFrame:
    """Append staged years to the stored warehouse and return the new facts with their airline and airport codes."""
    tables = open_tables(spark, source)
    warehouse = open_working_copy(spark, tables, WAREHOUSE, target)
    loads = raise_on_failure(run_etl(spark, tables, warehouse, years, drop_target))
    inserted = sum(load.facts_inserted for load in loads)
    new_facts = StarSchema.open(spark, warehouse).where(
        col("flight_id") > last_flight_id(warehouse) - inserted
    )
    codes = ("airline_code", "origin_code", "dest_code")
    measures = (
        "distance",
        "arrival_delay",
        "departure_delay",
        "cancelled_flag",
        "departure_time",
        "cancel_reason",
    )
    return new_facts.join(*codes).select(
        "flight_id", "source_year", "date_key", *codes, *measures
    )


def rebuild_warehouse(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Truncate the warehouse, reload it from staging and return each year's counts. Raises if a year fails."""
    tables = open_tables(spark, source)
    loads = run_etl(
        spark,
        tables,
        open_working_copy(spark, tables, WAREHOUSE, target),
        years,
        drop_target=True,
    )
    return build_load_report(spark, raise_on_failure(loads)).drop(
        "step", "status", *REMARKS
    )


def load_listed_years(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    years: Sequence[int] = (2023, 2019, 2015),
) -> DataFrame:
    """Load the given years in order, skipping any that are missing, and return each year's status."""
    tables = open_tables(spark, source)
    loads = run_etl(
        spark, tables, open_working_copy(spark, tables, WAREHOUSE, target), years
    )
    return build_load_report(spark, loads).drop(
        "new_dates", "max_airline_key", "max_airport_key", *REMARKS
    )


def guarded_warehouse_load(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    years: Sequence[int] = (2024, 2023, 2022, 2021, 2015),
) -> DataFrame:
    """Build a warehouse from staged flights and unvalidated lookup feeds, rejecting years with conflicting codes.

    ``target`` must not already contain a warehouse. A year with conflicting attributes for a new code is reported as
    ``failed`` and writes no dimension members or facts; any other failure raises. An empty year is reported as
    ``loaded``. For either status, ``sample_ids`` lists the year's first flights without a valid departure time, with
    details in the ``invalid_time_samples`` table. Member and fact counts are read back from the written tables.
    """
    warehouse = open_target(spark, target)
    if any(map(warehouse.has, WAREHOUSE)):
        raise ValueError(f"{warehouse.root} holds a warehouse already")
    loads = run_etl(
        spark, UncheckedLookups(open_tables(spark, source)), warehouse, years
    )
    raise_on_failure([load for load in loads if not load.conflicting_codes])
    report = build_load_report(spark, loads)
    warehouse.save(
        "invalid_time_samples", report.select("source_year", inline("time_samples"))
    )

    table_by_metric = {
        "new_airlines": DIM_AIRLINE,
        "new_airports": DIM_AIRPORT,
        "facts_inserted": FACT_FLIGHT,
    }
    for metric, table in table_by_metric.items():
        counts = (
            warehouse.scan(table)
            .groupBy("source_year" if table == FACT_FLIGHT else "added_by_year")
            .count()
        )
        report = report.drop(metric).join(
            counts.toDF("source_year", metric), "source_year", "left"
        )
    return report.fillna(0, [*table_by_metric]).selectExpr(
        "source_year",
        "if(status = 'missing', 'loaded', status) as status",
        *(
            "conflicting_codes",
            "new_airlines",
            "new_airports",
            "flights_read",
            "facts_inserted",
            "invalid_times",
        ),
        "array_join(cast(time_samples.flight_id as array<string>), ',') as sample_ids",
    )


def replace_source_year(
    spark: SparkSession, source: Source, target: Target = None, year: int = 2022
) -> DataFrame:
    """Overwrite one source year from staging and return the whole fact table's totals by source year and date.

    The overwrite runs twice as an idempotency check: the second run must leave the fact count unchanged.
    """
    tables = open_tables(spark, source)
    warehouse = open_working_copy(spark, tables, WAREHOUSE, target)
    first_load, second_load = run_etl(
        spark, tables, warehouse, [year, year], replace=True, clear_missing=True
    )
    if (
        second_load.status != "loaded"
        or second_load.total_facts != first_load.total_facts
    ):
        raise RuntimeError(
            f"Restating {year} did not settle: {first_load}, then {second_load}"
        )
    return summarize(
        warehouse.scan(FACT_FLIGHT),
        ["source_year", "date_key"],
        flights=group_count(),
        cancelled=group_count("cancelled_flag"),
        total_distance=group_sum("distance"),
    )


class _SimulatedInterruption(Exception):
    """Raised to interrupt a load deliberately when testing crash recovery."""


def resume_warehouse_load(
    spark: SparkSession,
    source: Source,
    years: Sequence[int] = DEFAULT_YEARS,
    stop_in: int = 2022,
) -> DataFrame:
    """Test crash recovery by interrupting a load into an empty warehouse, then rerunning it twice.

    The failure is injected at the worst-case point: the dimension members of year ``stop_in`` are committed, and its
    facts are written but uncommitted. Each run relies only on persisted state. Returns the final fact totals by source
    year, date and airline, where ``distinct_ids`` would be less than ``flights`` if duplicate ids had been assigned.
    """
    target = scratch_path(spark, "restart-drill")

    def inject_failure(load: YearLoad) -> None:
        if load.source_year == stop_in:
            raise _SimulatedInterruption

    with suppress(_SimulatedInterruption):
        run_etl(
            spark, source, target, years, run_id="drill", before_commit=inject_failure
        )
    for _ in range(2):
        raise_on_failure(run_etl(spark, source, target, years, run_id="drill"))

    facts = StarSchema.open(spark, target).join("airline_code")
    return facts.groupBy("source_year", "date_key", "airline_code").agg(
        count("*").alias("flights"),
        count_distinct("flight_id").alias("distinct_ids"),
        count_if("cancelled_flag").alias("cancelled"),
        F.sum("distance").alias("total_distance"),
    )
