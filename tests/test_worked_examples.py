"""Test queries against hand-calculated results for edge cases: ties, nulls and boundary values.

Malformed codes and times are synthetic test data.
"""

from __future__ import annotations

from datetime import date

import pytest
from pytest import approx

from skymart.queries import all_queries
from tests.support import (
    fact,
    with_sequential_ids,
    collect_sorted_rows,
    write_star_schema,
    staged,
)

QUERIES = all_queries()
CANCELLED = {"cancelled_flag": True}
FEED_LOOKUPS = {
    "feed_airlines": [
        {"source_year": 2023, "iata_code": code} for code in ("AA", "AA", "NA")
    ],
    "feed_airports": [{"source_year": 2023, "iata_code": "P01"}],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, facts=(), **tables) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[query_name](spark, write_star_schema(tmp_path, facts, **tables))
        )

    return run_query


def january_date(day: int) -> date:
    return date(2023, 1, day)


def fact_on_day(day: int, *route: int, **overrides) -> dict:
    return fact(*route, date_key=20230100 + day, **overrides)


def feed(*rows: dict) -> list[dict]:
    defaults = {
        "source_year": 2023,
        "airline": "AA",
        "origin_airport": "P01",
        "destination_airport": "P01",
    }
    return with_sequential_ids([{**defaults, **row} for row in rows], "row_id")


def test_load_facts(run):
    flights = [
        staged(airline="A1", month=2, day=30, departure_time="23:59:59.1239"),
        staged(
            airline="A1",
            cancelled=True,
            departure_time="24:00:00",
            cancellation_reason=" fog",
        ),
        staged(airline="a1"),
        staged(airline="A1", day=100),
    ]
    assert run("load_facts", [fact()], staged_flights=with_sequential_ids(flights)) == [
        (2023, 1, 20230230, 1, 1, 2, 100, None, None, False, "23:59:59.123", None),
        (2023, 2, 20230105, 1, 1, 2, 100, None, None, True, None, " fog"),
    ]


def test_fact_key_rejects(run):
    flights = [staged(airline="A1", day=99), staged(airline="A1", day=None)]
    flights += [staged(airline=None, origin_airport="P01 ")]
    assert run(
        "fact_key_rejects", [fact()], staged_flights=with_sequential_ids(flights)
    ) == [
        (2023, 2, "A1", "P01", "P02", True, False, False, False),
        (2023, 3, None, "P01 ", "P02", False, True, True, False),
    ]


def test_invalid_time_summary(run):
    times = ["24:00:00", "08:00:00.5", "NA", None, "08:00:00.5", *map(str, range(9))]
    flights = feed(
        {"airline": "ZZ", "departure_time": "x"},
        *({"departure_time": time} for time in times),
    )
    top_value_counts = [
        ("08:00:00.5", 2),
        (None, 2),
        *((str(digit), 1) for digit in range(8)),
    ]
    expected = [
        (2023, rank, *value_count, 13)
        for rank, value_count in enumerate(top_value_counts, 1)
    ]
    assert run("invalid_time_summary", feed_flights=flights, **FEED_LOOKUPS) == expected


def test_invalid_time_sample(run):
    times = ["99:99:99.1234567", "08:00:00.12345678", "08:00:00", *[None] * 10]
    flights = [
        staged(flight_id=10 * i, departure_time=time) for i, time in enumerate(times)
    ]
    expected = [(2023, i, 10 * i, times[i], 11) for i in (1, *range(3, 12))]
    assert (
        run(
            "invalid_time_sample",
            staged_flights=[*flights, staged(flight_id=1, source_year=2022)],
        )
        == expected
    )


def test_feed_unknown_codes(run):
    padded_row = {"airline": " aa"}
    flights = feed(
        {},
        padded_row,
        {**padded_row, "origin_airport": "X"},
        {"airline": "NA"},
        {"airline": ""},
    )
    assert run("feed_unknown_codes", feed_flights=flights, **FEED_LOOKUPS) == [
        (2023, "airline", None, 2, 4, None),
        (2023, "airline", " aa", 2, 2, "AA"),
        (2023, "origin", "X", 1, 3, None),
    ]


def test_feed_column_profile(run):
    flights = feed(
        *(
            {"distance": value}
            for value in ("12.0", "12", "12.0", "12", "é", "NaN", None)
        )
    )
    profile = {
        row[1]: row[2:] for row in run("feed_column_profile", feed_flights=flights)
    }
    assert len(profile) == 13
    assert (profile["distance"], profile["day"]) == (
        (7, 2, 3, 1, 4, "12", 2),
        (7, 7, 0, None, None, None, None),
    )


def test_flight_detail_export(run):
    airport = ("P01", "Port", None, "State")
    airports = [
        dict(
            zip(("airport_key", "iata_code", "airport", "city", "state"), (1, *airport))
        )
    ]
    facts = [fact(1, 1, date_key=20230230, **CANCELLED), fact(1, 2)]
    assert run("flight_detail_export", facts, dim_airport=airports) == [
        (
            1,
            2023,
            2,
            30,
            "A1",
            "Airline 1",
            *airport,
            *airport,
            100,
            None,
            None,
            True,
            "08:00:00.000",
            None,
        )
    ]


def test_warehouse_integrity_audit(run):
    facts = [
        fact(1, 1, distance=0, cancel_reason=""),
        fact(1, 9, distance=None, arrival_delay=0, **CANCELLED),
        fact(date_key=20220229),
    ]
    actual = run(
        "warehouse_integrity_audit",
        facts,
        dim_airport=[{"airport_key": key} for key in (1, 2, 3, 4)],
    )
    fact_checks = "same_airport nonpositive_distance reason_not_cancelled orphan_dest cancelled_but_arrived year_mismatch"
    expected = dict.fromkeys(fact_checks.split(), (3, 1)) | {
        "impossible_date": (2, 1),
        "unused_airport": (4, 2),
    }
    assert (
        len(actual) == 13 and {row[0]: row[1:] for row in actual if row[2]} == expected
    )


def test_delay_cube(run):
    facts = [
        fact(arrival_delay=-3),
        fact(arrival_delay=-4),
        fact(airline_key=2, distance=None, **CANCELLED),
    ]
    actual = run(
        "delay_cube", facts, dim_airport=[{"airport_key": 1, "iata_code": "P01"}]
    )
    assert len(actual) == 4 * 2 + 4
    assert actual[:2] == [
        (0, "A1", None, 2023, 2, 0, 200, -3),
        (0, "A2", None, 2023, 1, 1, None, None),
    ]
    assert actual[-2:] == [
        (6, None, None, 2023, 3, 1, 200, -3),
        (7, None, None, None, 3, 1, 200, -3),
    ]


def test_airport_traffic_rollup(run):
    airports = [
        {"airport_key": key, "iata_code": f"P0{key}", "city": "Town"} for key in (1, 2)
    ]
    facts = [fact(1, 2), fact(1, 9), fact(9, 1), fact(**CANCELLED)]
    assert run("airport_traffic_rollup", facts, dim_airport=airports) == [
        (0, None, None, None, 2, 2, None),
        (1, None, None, None, 2, 2, 100),
        (2, None, "Town", None, 2, 2, 100),
        (3, None, "Town", "P01", 2, 1, 75),
        (3, None, "Town", "P02", 0, 1, 25),
    ]


def test_airline_on_time_ranking(run):
    facts = [
        fact(arrival_delay=14),
        fact(arrival_delay=15),
        fact(airline_key=2, arrival_delay=-5),
        fact(airline_key=2),
    ]
    assert run(
        "airline_on_time_ranking",
        [*facts, fact(airline_key=3, arrival_delay=0, **CANCELLED)],
    ) == [
        (2023, 1, "A1", 2, 1, 1, 0, 0, 50, 1),
        (2023, 1, "A2", 2, 1, 0, 1, 0, 50, 1),
        (2023, 1, "A3", 1, 0, 0, 0, 1, 0, 3),
    ]


def test_route_delay_percentiles(run):
    facts = [fact(arrival_delay=delay) for delay in range(1, 52)] + [
        fact(),
        fact(arrival_delay=99, **CANCELLED),
    ]
    facts += [fact(2, 1, arrival_delay=0)] * 50 + [
        fact(1, 3, arrival_delay=delay) for delay in range(1, 101)
    ]
    assert run("route_delay_percentiles", facts) == [
        ("P01", "P02", 51, 26, 46, 51, 51),
        ("P01", "P03", 100, 50, 90, 99, 100),
    ]


def test_departure_hour_profile(run):
    facts = [
        fact_on_day(1, departure_delay=14),
        fact_on_day(1, departure_delay=15, departure_time="08:59:59.999"),
        fact_on_day(1),
    ]
    facts += [
        fact_on_day(2, departure_time="00:00:00.000"),
        fact_on_day(2, departure_time="08:00:00"),
        fact_on_day(32),
        fact_on_day(2, **CANCELLED),
    ]
    assert run("departure_hour_profile", facts) == [
        ("P01", 1, 0, 1, 0, None),
        ("P01", 7, 8, 3, 1, 14.5),
    ]


def test_cancellation_reason_mix(run):
    facts = [
        fact(cancel_reason=reason, **CANCELLED)
        for reason in (" FOG ", "fog", None, "  ", "\tÉ")
    ]
    assert run("cancellation_reason_mix", [*facts, fact(cancel_reason="fog")]) == [
        ("A1", 2023, "\tÉ", 1, 20),
        ("A1", 2023, "fog", 2, 40),
        ("A1", 2023, "unknown", 2, 40),
    ]


def test_worst_routes_per_airline(run):
    facts = [fact(1, dest, arrival_delay=10) for dest in range(2, 8)]
    facts += [fact(9, 1, arrival_delay=delay) for delay in (15, 25, 0, -60)]
    tied_routes = [
        ("A1", 2023, rank, "P01", f"P0{rank}", 1, 10, 10) for rank in range(2, 6)
    ]
    assert run("worst_routes_per_airline", facts) == [
        ("A1", 2023, 1, "P09", "P01", 2, 40, 40),
        *tied_routes,
    ]


def test_year_over_year_traffic(run):
    facts = [
        fact(date_key=20200105),
        *(fact(date_key=20220105, arrival_delay=delay) for delay in (1, 2)),
        fact(**CANCELLED),
    ]
    assert run("year_over_year_traffic", facts) == [
        ("A1", 2020, 1, 1, None, None, None, None),
        ("A1", 2022, 1, 2, 1.5, None, None, None),
        ("A1", 2023, 1, 1, None, 2, 1.5, -50),
    ]


def test_rolling_airport_delay(run):
    facts = [
        fact_on_day(1, departure_delay=30),
        fact_on_day(1, departure_delay=0),
        fact_on_day(7, departure_delay=3),
        fact_on_day(8, **CANCELLED),
        fact_on_day(15),
    ]
    assert run("rolling_airport_delay", facts) == [
        ("P01", january_date(1), 2, 2, 0, 15),
        ("P01", january_date(7), 1, 3, 0, 11),
        ("P01", january_date(8), 1, 2, 1, 3),
        ("P01", january_date(15), 1, 1, 0, None),
    ]


def test_airport_disruption_spells(run):
    def make_daily_facts(
        day: int, num_delayed: int, num_cancelled: int, num_on_time: int
    ) -> list[dict]:
        operated_flights = [fact_on_day(day, departure_delay=15)] * num_delayed + [
            fact_on_day(day, departure_delay=14)
        ] * num_on_time
        return operated_flights + [fact_on_day(day, **CANCELLED)] * num_cancelled

    facts = (
        make_daily_facts(1, 1, 1, 4)
        + make_daily_facts(2, 5, 0, 0)
        + make_daily_facts(3, 2, 0, 5)
        + make_daily_facts(4, 4, 0, 0)
        + make_daily_facts(5, 0, 5, 0)
        + make_daily_facts(7, 2, 0, 3)
    )
    assert run("airport_disruption_spells", facts) == [
        ("P01", january_date(1), january_date(2), 2, 11, 7, 1),
        ("P01", january_date(5), january_date(5), 1, 5, 5, 5),
        ("P01", january_date(7), january_date(7), 1, 5, 2, 0),
    ]


def test_route_market_concentration(run):
    facts = [
        fact(1, 2, airline_key=2),
        fact(2, 1),
        fact(1, 1),
        fact(airline_key=2, **CANCELLED),
        fact(3, 1),
    ]
    assert run("route_market_concentration", facts) == [
        (2023, "P01", "P02", 2, 2, "A1", 50, approx(5000)),
        (2023, "P01", "P03", 1, 1, "A1", 100, approx(10_000)),
    ]


def test_route_network_changes(run):
    prior_facts = [
        fact(1, 2, source_year=2022),
        fact(1, 3, source_year=2022),
        fact(1, 4, source_year=2015),
    ]
    assert run(
        "route_network_changes",
        [*prior_facts, fact(1, 2), fact(1, 2), fact(3, 1), fact(1, 3, **CANCELLED)],
    ) == [
        ("A1", "P01", "P02", 1, 2, "kept"),
        ("A1", "P01", "P03", 1, 0, "closed"),
        ("A1", "P03", "P01", 0, 1, "opened"),
    ]


def test_airline_delay_vs_rivals(run):
    facts = [
        fact(arrival_delay=0),
        fact(arrival_delay=10),
        fact(airline_key=2, arrival_delay=10),
        fact(airline_key=2),
    ]
    facts += [
        fact(2, 1, arrival_delay=99),
        fact(airline_key=3, date_key=20230205, arrival_delay=99),
    ]
    assert run("airline_delay_vs_rivals", facts) == [
        ("A1", 2023, 2, 1, 5, 10),
        ("A2", 2023, 1, 0, 10, 5),
    ]


def test_cancelled_next_service(run):
    facts = [
        fact_on_day(1, **CANCELLED),
        fact_on_day(2, **CANCELLED),
        fact_on_day(9, **CANCELLED),
    ]
    facts += [
        fact_on_day(9),
        fact_on_day(9),
        fact_on_day(3, 2, 1),
        fact_on_day(3, airline_key=2),
    ]
    assert run("cancelled_next_service", facts) == [
        (1, january_date(1), None, None),
        (2, january_date(2), 4, 7),
        (3, january_date(9), None, None),
    ]


def test_aircraft_utilization(run):
    flights = [
        staged(),
        staged(departure_time="08:00:00.9", distance=7, origin_airport="COPY"),
    ]
    flights += [
        staged(departure_time="09:00:00", destination_airport=None),
        staged(day=6, distance=None),
    ]
    flights += [
        staged(day=7, cancelled=True),
        staged(day=32),
        staged(tail_number=None),
        staged(month=2, distance=None),
    ]
    assert run("aircraft_utilization", staged_flights=with_sequential_ids(flights)) == [
        ("T1", 2023, 1, 3, 2, 2, 2, 200),
        ("T1", 2023, 2, 1, 1, 1, 2, None),
    ]


def test_airport_shortest_paths(run):
    facts = [fact(1, 2), fact(1, 2, distance=40), fact(2, 3), fact(1, 3, distance=500)]
    facts += [fact(3, 1, distance=0), fact(3, 2, **CANCELLED), fact(3, 3)]
    assert run("airport_shortest_paths", facts) == [
        ("P01", "P02", 1, 40),
        ("P01", "P03", 1, 140),
        ("P02", "P03", 1, 100),
    ]


def test_earliest_reach_from_hub(run):
    facts = [
        fact_on_day(5, 1, 2, departure_time="08:00:00.999"),
        fact_on_day(6, 1, 2),
        fact_on_day(7, 1, 2),
    ]
    facts += [
        fact_on_day(5, 2, 3, departure_time="11:00:00.000"),
        fact_on_day(5, 2, 4, departure_time="10:59:59.999"),
        fact_on_day(9, 2, 1),
    ]
    assert run("earliest_reach_from_hub", facts) == [
        (2023, "P02", "P01", january_date(5), "08:00:00"),
        (2023, "P03", "P01", january_date(5), "11:00:00"),
    ]
