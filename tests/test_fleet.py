from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from skymart.plans.fleet.knock_on import delay_chains, delay_propagation
from skymart.plans.fleet.rotations import aircraft_rotations, aircraft_utilization
from skymart.schemas import STAGED_FLIGHTS
from skymart.sources.tables import DataFrameSource, create_report_df
from tests.support import (
    with_sequential_ids,
    physical_plan,
    collect_sorted_rows,
    staged,
)


def staging(spark, *flights: dict) -> DataFrameSource:
    return DataFrameSource(
        staged_flights=create_report_df(
            spark, with_sequential_ids(flights), STAGED_FLIGHTS.schema
        )
    )


def iter_aggregation_metrics(plan) -> Iterator[tuple[str, int]]:
    """Yield the grouping keys and output row count (summed over tasks) of each aggregation in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        yield from iter_aggregation_metrics(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from iter_aggregation_metrics(plan.plan())
    elif node_name.endswith("Aggregate"):
        yield plan.groupingExpressions().toString(), plan.longMetric(
            "numOutputRows"
        ).value()
    for index in range(plan.children().size()):
        yield from iter_aggregation_metrics(plan.children().apply(index))


def test_rotations_span_years_and_deduplicate_by_departure_timestamp(spark):
    first_leg = staged(year=2022)
    duplicate_leg = staged(
        year=2022, departure_time="08:00:00.5", destination_airport="P09"
    )
    rotations_df = aircraft_rotations(
        spark,
        staging(
            spark, first_leg, duplicate_leg, staged(origin_airport="P02"), staged(day=6)
        ),
    )
    assert collect_sorted_rows(
        rotations_df, "leg_no", "flight_id", "gap_seconds", "connected"
    ) == [
        (1, 1, None, None),
        (2, 3, 365 * 86_400, True),
        (3, 4, 86_400, False),
    ]


def test_rotations_scan_flights_once(spark, sample_tables):
    rotations_df = aircraft_rotations(spark, sample_tables)
    rotations_df.collect()
    assert (
        physical_plan(rotations_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_utilization_aggregates_one_group_per_aircraft_month_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    departures = [*((day, "08:00:00") for day in range(1, 32)), (31, "23:59:59")]
    legs = [
        staged(
            tail_number=f"T{tail}",
            day=day,
            departure_time=time,
            destination_airport=f"P{day:02}",
        )
        for tail in range(5)
        for day, time in departures
    ]
    utilization_df = aircraft_utilization(session, staging(session, *legs))
    assert collect_sorted_rows(utilization_df) == [
        (f"T{tail}", 2023, 1, 32, 31, 2, 31, 3200) for tail in range(5)
    ]
    metrics = iter_aggregation_metrics(
        utilization_df._jdf.queryExecution().executedPlan()
    )
    assert {group_count for keys, group_count in metrics if "month" in keys} == {5}


def test_utilization_counts_distinct_airports_by_exact_code_and_ignores_nulls(spark):
    null_airport_leg = staged(month=2, origin_airport=None, destination_airport=None)
    legs = (
        staged(destination_airport="P01 "),
        staged(day=6, origin_airport="p01", destination_airport="P01"),
        null_airport_leg,
    )
    assert collect_sorted_rows(
        aircraft_utilization(spark, staging(spark, *legs)), "month", "airports"
    ) == [(1, 3), (2, 0)]


def test_null_delay_breaks_delay_chain(spark):
    delays = enumerate([20, 15, None, 30, 14, 40, 50, 60])
    legs = [
        staged(departure_time=f"0{hour}:00:00", arrival_delay=delay)
        for hour, delay in delays
    ]
    assert collect_sorted_rows(delay_chains(spark, staging(spark, *legs))) == [
        ("T1", date(2023, 1, 5), "00:00:00", "P01", 2, 35, 20),
        ("T1", date(2023, 1, 5), "05:00:00", "P01", 3, 150, 60),
    ]


def test_constant_delay_has_null_correlation_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    common_fields = {"destination_airport": "P01", "arrival_delay": 29}
    legs = [
        staged(
            airline=str(fleet_size),
            tail_number=f"{fleet_size}/{tail}",
            departure_time=time,
            departure_delay=tail,
            **common_fields,
        )
        for fleet_size in range(20, 60)
        for tail in range(fleet_size)
        for time in ("08:00:00", "09:00:00")
    ]
    assert (
        collect_sorted_rows(
            delay_propagation(session, staging(session, *legs)), "correlation"
        )
        == [(None,)] * 40
    )
