"""Test airport deduplication, distance repair and unknown code matching against hand-computed results."""

from __future__ import annotations

import math

import pytest

from skymart.plans.reports.standard import route_total_distance
from skymart.plans.staging.code_matching import match_unknown_airports
from skymart.plans.warehouse.repairs import (
    merge_duplicate_airports,
    repair_fact_distances,
)
from skymart.schemas import DIM_AIRPORT, FACT_FLIGHT, FEED_FLIGHTS
from skymart.sources.catalog import scan_table
from skymart.sources.store import Transaction
from tests.support import (
    fact,
    keyed,
    with_sequential_ids,
    collect_sorted_rows,
    write_star_schema,
    stored,
    write_tables,
)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def collect_unchanged_columns(facts_df, *changed_columns: str) -> list[tuple]:
    return collect_sorted_rows(
        facts_df,
        *(column for column in FACT_FLIGHT.columns if column not in changed_columns),
    )


@pytest.fixture
def twice_stored(tmp_path) -> str:
    """Write a warehouse where airports 1-3 are duplicates, 4 differs in state, and 5-6 match but have a null city."""
    airport_attrs = (
        [("Field", "Town", "North")] * 3
        + [("Field", "Town", "North ")]
        + [("Strip", None, "South")] * 2
    )
    airport_rows = [
        dict(zip(DIM_AIRPORT.columns, (key, f"P{key}", *attrs)))
        for key, attrs in enumerate(airport_attrs, 1)
    ]
    return write_star_schema(
        tmp_path,
        [fact(1, 4), fact(2, 3), fact(6, 3), fact(5, 99), fact(99, 2)],
        dim_airport=airport_rows,
    )


def test_merge_rekeys_facts_to_lowest_duplicate_airport_key(
    spark, twice_stored, target
):
    assert collect_sorted_rows(
        merge_duplicate_airports(spark, twice_stored, target)
    ) == [
        (1, 1, 4, "P1", "P4", False),
        (2, 1, 1, "P1", "P1", True),
        (3, 6, 1, "P6", "P1", True),
        (4, 5, 99, "P5", None, False),
        (5, 99, 1, None, "P1", True),
    ]
    assert collect_sorted_rows(stored(spark, target, "dim_airport"), "airport_key") == [
        (1,),
        (4,),
        (5,),
        (6,),
    ]
    before_df, after_df = (
        scan_table(spark, tables_dir, FACT_FLIGHT)
        for tables_dir in (twice_stored, target)
    )
    airport_keys = "origin_airport_key", "dest_airport_key"
    assert collect_unchanged_columns(
        after_df, *airport_keys
    ) == collect_unchanged_columns(before_df, *airport_keys)
    assert stored(spark, target, "fact_flight").columns == FACT_FLIGHT.columns
    assert collect_sorted_rows(
        route_total_distance(spark, target)
    ) == collect_sorted_rows(route_total_distance(spark, twice_stored))

    assert merge_duplicate_airports(spark, target, target).where("rekeyed").isEmpty()
    assert collect_sorted_rows(
        scan_table(spark, target, FACT_FLIGHT)
    ) == collect_sorted_rows(after_df)
    assert collect_sorted_rows(stored(spark, target, "airport_merges")) == [
        (2, "P2", 1, "P1"),
        (3, "P3", 1, "P1"),
    ]


def test_merge_failure_after_rekeying_facts_leaves_tables_unchanged(
    spark, twice_stored, target, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("lost for the test")

    monkeypatch.setattr(Transaction, "replace", raise_os_error)
    with pytest.raises(OSError):
        merge_duplicate_airports(spark, twice_stored, target)
    for table in FACT_FLIGHT, DIM_AIRPORT:
        assert collect_sorted_rows(
            scan_table(spark, target, table)
        ) == collect_sorted_rows(scan_table(spark, twice_stored, table))


def test_distance_repair_uses_lower_median_of_both_route_directions(
    spark, tmp_path, target
):
    frequent_route_facts = [fact(1, 2, distance=miles) for miles in (89, 90, 100, None)]
    frequent_route_facts += [
        fact(2, 1, distance=miles) for miles in (110, 111, 2**31 - 1, 0)
    ]
    rare_route_facts = [fact(1, 3, distance=miles) for miles in (10, 900, -1)]
    self_loop_facts = [fact(4, 4, distance=miles) for miles in (5, 5, 5, 80, None)]
    source = write_star_schema(
        tmp_path, frequent_route_facts + rare_route_facts + self_loop_facts
    )
    repaired = [
        (1, "implausible", 89),
        (4, "missing", None),
        (6, "implausible", 111),
        (7, "implausible", 2**31 - 1),
    ]
    repaired = [
        (*violation, 100, True) for violation in (*repaired, (8, "nonpositive", 0))
    ]
    unrepaired = [
        (11, "nonpositive", -1, -1, False),
        (16, "missing", None, None, False),
    ]
    assert (
        collect_sorted_rows(repair_fact_distances(spark, source, target))
        == repaired + unrepaired
    )

    before_df, after_df = (
        scan_table(spark, tables_dir, FACT_FLIGHT) for tables_dir in (source, target)
    )
    distances = [
        miles for _, miles in collect_sorted_rows(after_df, "flight_id", "distance")
    ]
    assert distances == [
        100,
        90,
        100,
        100,
        110,
        100,
        100,
        100,
        10,
        900,
        -1,
        5,
        5,
        5,
        80,
        None,
    ]
    assert collect_unchanged_columns(after_df, "distance") == collect_unchanged_columns(
        before_df, "distance"
    )

    assert (
        collect_sorted_rows(repair_fact_distances(spark, target, target)) == unrepaired
    )
    assert collect_sorted_rows(
        scan_table(spark, target, FACT_FLIGHT)
    ) == collect_sorted_rows(after_df)
    assert (
        collect_sorted_rows(stored(spark, target, "distance_faults"))
        == repaired + unrepaired
    )


def test_unknown_airport_codes_are_matched_by_airline_and_distance(
    spark, tmp_path, target
):
    legs = [
        ("AA", "100", "HUB", "BAY"),
        ("BB", "200", "HUB", "NA"),
        ("AA", "100", "ZED", None),
        ("AA", "100.9", "10001", "10002"),
        ("BB", "+200", "10001", ""),
        ("CC", "7", "hub", "hub"),
        *(
            (airline, miles, "10003", "HUB")
            for airline, miles in (("NULL", "100"), ("AA", "0.9"), ("AA", " 100"))
        ),
    ]
    columns = "airline", "distance", "origin_airport", "destination_airport"
    feed_rows = [{"source_year": 2015, **dict(zip(columns, leg))} for leg in legs]
    feed_rows.append({**feed_rows[1], "source_year": 2022})
    known_airports = [
        {"source_year": 2015, "iata_code": code}
        for code in ("HUB", "HUB", "BAY", "ZED")
    ]
    source = write_tables(
        tmp_path,
        feed_flights=with_sequential_ids(feed_rows, "row_id"),
        feed_airports=known_airports,
    )

    matches = keyed(match_unknown_airports(spark, source, target), 2)
    assert {key: match[:2] for key, match in matches.items()} == {
        (2015, "10001"): (2, "HUB"),
        (2015, "10002"): (1, "BAY"),
        (2015, "hub"): (2, None),
        (2022, "HUB"): (1, None),
    }
    assert all(
        math.isclose(similarity, bool(code)) for _, code, similarity in matches.values()
    )

    annotated_df = stored(spark, target, "matched_feed_flights")
    assert collect_sorted_rows(
        annotated_df, *FEED_FLIGHTS.columns
    ) == collect_sorted_rows(scan_table(spark, source, FEED_FLIGHTS))
    suggested_matches = collect_sorted_rows(
        annotated_df.where("origin_match is not null"),
        "row_id",
        "origin_match",
        "destination_match",
    )
    assert suggested_matches == [(4, "HUB", "BAY"), (5, "HUB", None)]
