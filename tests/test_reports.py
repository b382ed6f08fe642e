"""Report tests for what unordered row comparisons miss: threshold boundaries, row ordering, and query plans."""

from __future__ import annotations

import re

import pytest

from skymart.plans.reports import flights, standard
from tests.support import (
    assert_matches_sql,
    fact,
    physical_plan,
    collect_sorted_rows,
    write_star_schema,
    get_reference_sql,
    stored,
    write_tables,
)


def test_averages_truncate_toward_zero_unless_exact(spark, tmp_path):
    delays = {1: (-3, -4, None), 2: (3, 4), 3: (None,)}
    source = write_star_schema(
        tmp_path,
        [fact(airline_key=key, arrival_delay=d) for key in delays for d in delays[key]],
    )
    assert [
        row.avg_arrival_delay
        for row in standard.airline_monthly_delay(spark, source).collect()
    ] == [3, -3, None]
    exact_df = standard.airline_monthly_delay(spark, source, exact=True)
    assert [row.avg_arrival_delay for row in exact_df.collect()] == [3.5, -3.5, None]


@pytest.mark.parametrize(
    ("report", "threshold", "kept"),
    [
        (standard.route_avg_delay, 50, "Port 2"),
        (standard.airport_role_delay, 50, "Port 2"),
        (standard.route_cancellation_rate, 50, "Port 2"),
        (standard.dest_state_cancellation_rate, 50, "State 2"),
        (standard.airline_monthly_cancellation_rate, 100, "Airline 2"),
    ],
)
def test_group_size_threshold_is_exclusive(spark, tmp_path, report, threshold, kept):
    facts = [fact(1, 1)] * threshold + [
        fact(2, 2, airline_key=2, cancelled_flag=True)
    ] * (threshold + 1)
    assert {
        row[0] for row in report(spark, write_star_schema(tmp_path, facts)).collect()
    } == {kept}


def test_airports_are_grouped_by_name_unless_report_includes_state(spark, tmp_path):
    airports = [
        {
            "airport_key": key,
            "iata_code": f"P{key}",
            "airport": "Twin",
            "state": f"S{key}",
        }
        for key in (1, 2)
    ]
    source = write_star_schema(tmp_path, [fact(1, 1), fact(2, 1)], dim_airport=airports)
    assert standard.route_avg_delay(spark, source, more_than=0).count() == 2
    assert collect_sorted_rows(standard.route_total_distance(spark, source)) == [
        ("Twin", "Twin", 200)
    ]


def test_day_of_month_aggregates_across_months_and_years(spark, tmp_path):
    cancelled = [
        fact(date_key=key, cancelled_flag=True) for key in (20150105, 20230305)
    ]
    source = write_star_schema(tmp_path, [*cancelled, fact(date_key=20230230)])
    assert collect_sorted_rows(standard.day_of_month_cancellations(spark, source)) == [
        (5, 2),
        (30, 0),
    ]


@pytest.mark.parametrize("report", standard.STANDARD_REPORTS)
def test_rows_are_sorted_by_period_then_measure_descending(
    spark, awkward_tables, report
):
    result = report(spark, awkward_tables)
    measure_col = next(
        column
        for column in result.columns
        if re.match("avg_|total_|daily_|cancellation_", column)
    )
    period_cols = ["year", "month"] if "month" in result.columns else []
    sort_keys = [
        (
            *(row[name] for name in period_cols),
            row[measure_col] is None,
            -(row[measure_col] or 0),
        )
        for row in result.collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_report_prunes_fact_columns_and_aggregates_before_joining(spark, sample_tables):
    plan = physical_plan(standard.route_avg_delay(spark, sample_tables))
    assert (
        "ReadSchema: struct<origin_airport_key:bigint,dest_airport_key:bigint,arrival_delay:int>"
        in plan
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert (
        "HashAggregate(keys=[origin_airport_key"
        in plan[plan.rindex("BroadcastHashJoin") :]
    )


def test_both_airport_roles_share_one_fact_scan(spark, sample_tables):
    assert (
        physical_plan(standard.airport_role_delay(spark, sample_tables)).count(
            "FileScan"
        )
        == 2
    )


@pytest.mark.parametrize("query", [standard.route_avg_delay, flights.delay_outliers])
def test_joins_respect_auto_broadcast_threshold(spark, awkward_tables, query):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = query(session, awkward_tables)
    assert "Broadcast" not in physical_plan(result)
    assert_matches_sql(result, awkward_tables, get_reference_sql(query))


def test_congestion_shuffles_unskewed_departures_once(spark, sample_tables):
    plan = physical_plan(flights.departure_congestion(spark, sample_tables))
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Join") == 1


@pytest.mark.parametrize("others", [0, 500], ids=["crowded", "ordinary"])
def test_congestion_handles_null_keys_and_duplicate_ids_regardless_of_skew(
    spark, tmp_path, others
):
    facts = [
        fact(
            flight_id=None,
            date_key=20230104,
            departure_time="23:45:00.000",
            departure_delay=9,
        ),
        *[fact(flight_id=1, departure_time="00:00:00.000", departure_delay=3)] * 2,
        fact(flight_id=2, departure_time="00:00:00.999"),
        fact(flight_id=3, departure_time="00:15:00.000"),
        fact(flight_id=4, departure_time="00:15:01.000"),
        fact(flight_id=5, departure_time="00:45:00.000"),
        fact(flight_id=6, departure_time=None),
        fact(flight_id=7, departure_time="00:10:00.000", cancelled_flag=None),
        fact(None, flight_id=8, departure_time="00:10:00.000"),
        *(fact(2, flight_id=100 + i) for i in range(others)),
    ]
    dates = [
        {"date_key": 20230100 + day, "year": 2023, "month": 1, "day": day}
        for day in (4, 5)
    ]
    source = write_tables(tmp_path, fact_flight=facts, dim_date=dates)
    result = flights.departure_congestion(spark, source).where(
        "origin_airport_key is distinct from 2"
    )
    assert collect_sorted_rows(result) == [
        *[(1, 1, 1, 9.0)] * 2,
        (2, 1, 1, 9.0),
        (3, 1, 4, 5.0),
        (4, 1, 4, 3.0),
        (5, 1, 2, None),
    ]


def test_publishing_overwrites_previous_results(spark, awkward_tables, tmp_path):
    target = str(tmp_path / "published")
    standard.publish_reports(
        spark, write_star_schema(tmp_path / "old", [fact()]), target
    )
    standard.publish_reports(spark, awkward_tables, target)
    for report in standard.STANDARD_REPORTS:
        assert_matches_sql(
            stored(spark, target, report.__name__),
            awkward_tables,
            get_reference_sql(report),
        )
