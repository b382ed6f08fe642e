"""Staging loader tests using CSV files on disk. File names and malformed values are synthetic."""

from __future__ import annotations

import codecs
import csv
import gzip
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest

from skymart.operators.checks import MissingColumnsError
from skymart.plans.staging import loader
from skymart.plans.staging.loader import Delivery, FlightCounts, stage_feeds
from skymart.plans.staging.lookups import stage_lookup_feeds
from skymart.plans.staging.raw_files import parse_flight_csv
from skymart.plans.staging.screening import feed_row_window, flight_type_rejects
from skymart.plans.steps.storage import some_staged_flights, united_years
from skymart.plans.warehouse.deliveries import Reconciliation, load_deliveries
from skymart.schemas import (
    FACT_FLIGHT,
    FLIGHT,
    REJECTED_FLIGHTS,
    STAGED_AIRLINES,
    STAGED_AIRPORTS,
    STAGED_FLIGHTS,
)
from skymart.session import SPARK_EXCEPTIONS
from skymart.sources.csv import MalformedCsv, scan_csv, scan_lines, with_file_positions
from skymart.sources.scratch import materialize
from skymart.sources.store import Store
from skymart.sources.tables import DataFrameSource
from tests.support import (
    executed_plans,
    with_sequential_ids,
    collect_sorted_rows,
    run_sql,
    staged,
    stored,
    write_tables,
)

AIRLINES = [{"iata_code": "AA", "airline": "Ace Air"}]
AIRPORTS = [
    {"iata_code": code, "airport": f'Port "{code}", East', "state": "NA"}
    for code in ("P01", "P02")
]


def write_csv(path: Path, columns: list[str], records: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        rows = ([record.get(column) for column in columns] for record in records)
        csv.writer(file).writerows([[column.upper() for column in columns], *rows])
    return str(path)


def write_delivery(
    directory: Path,
    flights,
    airlines=AIRLINES,
    airports=AIRPORTS,
    year=2023,
    columns=FLIGHT.columns,
):
    return Delivery(
        year,
        write_csv(directory / "airlines.csv", ["iata_code", "airline"], airlines),
        write_csv(
            directory / "airports.csv",
            ["state", "city", "latitude", "airport", "iata_code"],
            airports,
        ),
        write_csv(directory / "flights.csv", columns, flights),
    )


def test_every_row_is_staged_or_quarantined_with_its_reason(spark, tmp_path):
    flights = [
        staged(arrival_delay="-12.9", cancelled="1.0"),
        staged(airline="aa", destination_airport="NA"),
        staged(distance="abc", tail_number="T" * 21),
        staged(arrival_delay="NA", departure_time="24:00:00"),
    ]
    delivery = write_delivery(
        tmp_path, flights, columns=["remarks.extra", *reversed(FLIGHT.columns)]
    )
    result = stage_feeds(spark, delivery, str(tmp_path / "staging"))

    assert result.counts == FlightCounts(
        4, rows_staged=2, rows_rejected=2, invalid_times=1, time_samples=["24:00:00"]
    )
    assert collect_sorted_rows(
        result.flights, "flight_id", "arrival_delay", "cancelled", "departure_time"
    ) == [
        (1, -12, True, "08:00:00"),
        (2, None, None, None),
    ]
    staging = Store(spark, tmp_path / "staging")
    assert collect_sorted_rows(
        staging.scan(REJECTED_FLIGHTS), "row_id", "outcome", "reason", "distance"
    ) == [
        (1, "unknown_code", "airline,destination_airport", "100"),
        (2, "bad_value", "tail_number,distance", "abc"),
    ]
    assert collect_sorted_rows(staging.scan(STAGED_AIRPORTS))[0] == (
        2023,
        "P01",
        'Port "P01", East',
        None,
        None,
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_ignores_bom_and_unnamed_or_duplicate_extra_columns(spark, tmp_path, multiline):
    delivery = write_delivery(
        tmp_path,
        [staged(cancellation_reason="fog")],
        columns=["", "note", "note", *FLIGHT.columns],
    )
    airlines_path = Path(delivery.airlines)
    airlines_path.write_bytes(codecs.BOM_UTF8 + airlines_path.read_bytes())
    result = stage_feeds(spark, replace(delivery, multiline=multiline), None)
    assert collect_sorted_rows(result.flights, "year", "cancellation_reason") == [
        (2023, "fog")
    ]


def test_reports_all_missing_columns_before_writing(spark, tmp_path):
    delivery = write_delivery(tmp_path, [staged()], columns=FLIGHT.columns[2:])
    write_csv(Path(delivery.airlines), ["iata_code"], AIRLINES)
    with pytest.raises(MissingColumnsError) as exc_info:
        stage_feeds(spark, delivery, str(tmp_path / "staging"))
    assert exc_info.value.missing == {
        "feed_airlines": ["airline"],
        "feed_flights": ["year", "month"],
    }
    assert not (tmp_path / "staging").exists()


def test_row_positions_include_rejected_rows(spark, tmp_path):
    flights = [
        staged(distance=position, airline="ZZ" if position == 1 else "AA")
        for position in range(20)
    ]
    delivery = replace(
        write_delivery(tmp_path, flights), row_limit=15, excluded_rows=range(5, 8)
    )
    result = stage_feeds(spark, delivery, None)
    expected_positions = [0, 2, 3, 4, *range(8, 15)]
    assert collect_sorted_rows(result.flights, "flight_id", "distance") == list(
        enumerate(expected_positions, 1)
    )
    assert result.counts == FlightCounts(
        rows_read=20, rows_staged=11, rows_rejected=1, rows_left_out=8
    )


def test_invalid_airport_feed_stages_only_airlines(spark, tmp_path):
    staging = Store(spark, tmp_path / "staging")
    result = stage_feeds(
        spark,
        write_delivery(tmp_path, [staged()], airports=AIRPORTS + AIRPORTS[:1]),
        staging,
    )
    assert (result.status, [load.status for load in result.lookups]) == (
        "refused",
        ["loaded", "failed"],
    )
    assert [
        staging.scan(table).count()
        for table in (STAGED_AIRLINES, STAGED_AIRPORTS, STAGED_FLIGHTS)
    ] == [1, 0, 0]


def test_restaging_a_year_requires_replace_and_a_valid_delivery(spark, tmp_path):
    target = str(tmp_path / "staging")
    first = write_delivery(tmp_path / "first", [staged(distance=1)])
    second = write_delivery(
        tmp_path / "second", [staged(distance=2, cancellation_reason="two\nlines")]
    )
    invalid = write_delivery(
        tmp_path / "faulty", [staged(distance=3)], airports=AIRPORTS * 2
    )

    def stage_and_collect(delivery: Delivery, **options):
        result = stage_feeds(
            spark, replace(delivery, multiline=True), target, **options
        )
        return result.status, collect_sorted_rows(
            result.flights, "flight_id", "distance", "cancellation_reason"
        )

    assert stage_and_collect(first) == ("staged", [(1, 1, None)])
    assert stage_and_collect(second) == ("refused", [(1, 1, None)])
    assert stage_and_collect(invalid, replace=True) == ("refused", [(1, 1, None)])
    assert stage_and_collect(second, replace=True) == ("staged", [(1, 2, "two\nlines")])


def test_lookup_feeds_cannot_be_staged_twice(spark, tmp_path):
    source = write_tables(
        tmp_path, feed_airlines=[{"source_year": 2023, **AIRLINES[0]}]
    )
    stage_lookup_feeds(spark, source, str(tmp_path / "staging"))
    rerun_df = stage_lookup_feeds(spark, source, str(tmp_path / "staging"))
    assert collect_sorted_rows(rerun_df, "feed", "status", "rows_stored") == [
        ("airlines", "failed", 1),
        ("airports", "skipped", 0),
    ]


def test_load_deliveries_reconciles_row_counts(spark, tmp_path):
    valid = write_delivery(
        tmp_path / "2022",
        [staged(), staged(), staged(day=None), staged(airline="ZZ")],
        year=2022,
    )
    invalid = write_delivery(tmp_path / "2023", [staged()], airlines=AIRLINES * 2)
    warehouse = Store(spark, tmp_path / "warehouse")
    assert load_deliveries(
        spark, [replace(valid, excluded_rows=range(1)), invalid], None, warehouse
    ) == [
        Reconciliation(
            2022,
            "loaded",
            4,
            rows_left_out=1,
            rows_rejected=1,
            facts_skipped=1,
            facts_inserted=1,
        ),
        Reconciliation(2023, "refused"),
    ]
    assert warehouse.scan(FACT_FLIGHT).count() == 1


def test_preserves_file_order_across_splits_and_compressed_files(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["n"], [{"n": n} for n in range(100)])
    write_csv(tmp_path / "b.csv", ["n"], [{"n": n} for n in range(100, 5000)])
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"N\n5000\n5001\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    df = scan_csv(session, str(tmp_path))
    assert df.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(
        with_file_positions(materialize(df), "at"), "at", "N"
    ) == [(n, str(n)) for n in range(5002)]


def test_scan_csv_raises_on_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["x", "y"], [{"x": 1, "y": 2}])
    write_csv(tmp_path / "b.csv", ["y", "x"], [{"x": 1, "y": 2}])
    with pytest.raises(SPARK_EXCEPTIONS):
        scan_csv(spark, str(tmp_path)).collect()


def test_line_parser_handles_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "in" / "a.csv", FLIGHT.columns, [staged(distance=1)])
    write_csv(tmp_path / "in" / "b.csv", FLIGHT.columns[::-1], [staged(distance=2)])
    write_csv(tmp_path / "in" / "c.csv", FLIGHT.columns[1:], [staged(distance=3)])
    with (tmp_path / "in" / "a.csv").open("a") as file:
        file.write('20"23\n' + "," * 13 + "\n")
    target = tmp_path / "out"
    parsed_df = parse_flight_csv(
        spark,
        DataFrameSource(flight_csv_lines=scan_lines(spark, str(tmp_path / "in"))),
        str(target),
    )
    assert collect_sorted_rows(parsed_df, "line_no", "distance") == [(1, "1"), (1, "2")]
    assert collect_sorted_rows(
        stored(spark, target, "refused_files"), "missing_columns"
    ) == [("YEAR",)]
    malformed_df = stored(spark, target, "malformed_lines")
    assert collect_sorted_rows(malformed_df, "line_no", "fault") == [
        (2, "bad_quoting"),
        (3, "too_many_cells"),
    ]


def feed(directory: Path, rows: list[dict]) -> str:
    return write_tables(
        directory,
        feed_flights=with_sequential_ids(
            [{"source_year": 2023, **row} for row in rows], "row_id", 100
        ),
    )


def test_row_window_preserves_positions_and_values(spark, tmp_path):
    source = feed(tmp_path, [{"day": str(position)} for position in range(10)])
    feed_row_window(
        spark, source, str(tmp_path / "out"), row_limit=6, excluded_rows=range(1, 4)
    )
    selected_df = stored(spark, tmp_path / "out", "feed_flights")
    assert collect_sorted_rows(selected_df, "row_id", "row_position", "day") == [
        (100, 0, "0"),
        (104, 4, "4"),
        (105, 5, "5"),
    ]


def test_rows_failing_type_validation_keep_raw_values(spark, tmp_path):
    source = feed(
        tmp_path, [{"day": "5.0", "month": "NA"}, {"day": "fifth", "month": "NA"}]
    )
    flight_type_rejects(spark, source, str(tmp_path / "out"))
    assert collect_sorted_rows(
        stored(spark, tmp_path / "out", "typed_flights"), "day", "month"
    ) == [(5, None)]
    assert collect_sorted_rows(
        stored(spark, tmp_path / "out", "misfit_flights"), "day", "month"
    ) == [("fifth", "NA")]


def test_preview_returns_requested_number_of_source_rows(spark, awkward_tables):
    preview_rows = set(
        collect_sorted_rows(some_staged_flights(spark, awkward_tables, limit=7))
    )
    assert len(preview_rows) == 7 and preview_rows <= set(
        collect_sorted_rows(run_sql(awkward_tables, "from staged_flights"))
    )


def corrupt_flight_lines(
    delivery: Delivery, replacements: dict[int, tuple[str, str]]
) -> Delivery:
    """Corrupt the flights CSV by replacing text in the given zero-based data rows."""
    lines = Path(delivery.flights).read_text().splitlines()
    for row_index, (old, new) in replacements.items():
        lines[row_index + 1] = lines[row_index + 1].replace(old, new)
    Path(delivery.flights).write_text("\n".join(lines))
    return delivery


@pytest.fixture
def splitting(spark):
    """Return a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


@pytest.mark.parametrize("multiline", [False, True])
def test_line_with_extra_field_is_quarantined(spark, tmp_path, multiline):
    delivery = corrupt_flight_lines(
        write_delivery(tmp_path, [staged(distance=1204), staged()]),
        {0: ("1204", "1,204")},
    )
    result = stage_feeds(
        spark, replace(delivery, multiline=multiline), str(tmp_path / "staging")
    )
    assert result.counts == FlightCounts(rows_read=2, rows_staged=1, rows_rejected=1)
    assert collect_sorted_rows(
        stored(spark, tmp_path / "staging", "rejected_flights"),
        "row_id",
        "outcome",
        "reason",
        "line",
    ) == [
        (
            0,
            "malformed_line",
            "too_many_cells",
            "2023,1,5,AA,T1,P01,P02,1,204,,,08:00:00,,",
        )
    ]


@pytest.mark.parametrize(
    "rows, complaint", [([10], "not closed"), ([10, 700], "stray quote")]
)
def test_stray_quotes_reject_affected_rows_or_raise_in_multiline_mode(
    splitting, tmp_path, rows, complaint
):
    delivery = corrupt_flight_lines(
        write_delivery(tmp_path, [staged()] * 1000), dict.fromkeys(rows, ("T1", '"T1'))
    )
    assert stage_feeds(splitting, delivery, None).counts == FlightCounts(
        1000, 1000 - len(rows), len(rows)
    )
    with pytest.raises(MalformedCsv, match=f"Line 12 .*{complaint}"):
        stage_feeds(
            splitting, replace(delivery, multiline=True), str(tmp_path / "staging")
        )
    assert not (tmp_path / "staging").exists()


def test_preserves_quoted_newlines_across_splits(splitting, tmp_path):
    reasons = ['a "b"\n\nc,', None, "d\r\ne\rf", "\n"] * 150
    delivery = replace(
        write_delivery(
            tmp_path, [staged(cancellation_reason=reason) for reason in reasons]
        ),
        multiline=True,
    )
    flights_df = stage_feeds(splitting, delivery, None).flights
    assert collect_sorted_rows(flights_df, "flight_id", "cancellation_reason") == list(
        enumerate(reasons, 1)
    )


def test_duplicate_header_name_resolves_to_first_occurrence(spark, tmp_path):
    delivery = write_delivery(
        tmp_path,
        [{**staged(), "AIRLINE": "Ace Air"}],
        columns=[*FLIGHT.columns, "AIRLINE"],
    )
    assert collect_sorted_rows(
        stage_feeds(spark, delivery, None).flights, "airline"
    ) == [("AA",)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_assigns_ids_in_parallel_and_shuffles_flights_only_without_broadcast(
    splitting, tmp_path, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(loader, "MAX_BROADCAST_CODES", 0)
        splitting.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    flights = [
        staged(distance=n, airline="AA" if n % 7 else "ZZ", departure_time=n // 2)
        for n in range(1000)
    ]
    with executed_plans() as nodes:
        result = stage_feeds(splitting, write_delivery(tmp_path, flights), None)
    assert collect_sorted_rows(result.flights, "flight_id", "distance") == list(
        enumerate((n for n in range(1000) if n % 7), 1)
    )
    assert (result.counts.invalid_times, result.counts.time_samples) == (
        857,
        list("0123456789"),
    )
    shuffles = [node for node in nodes if ") Exchange\n" in node]
    assert any("tail_number" in shuffle for shuffle in shuffles) != broadcast
    if broadcast:
        assert len(result.flights.inputFiles()) > 5


def test_time_samples_require_no_extra_flight_scan(spark, tmp_path):
    delivery = write_delivery(
        tmp_path, [staged(), staged(departure_time="930"), staged(airline="ZZ")]
    )
    with executed_plans() as nodes:
        assert stage_feeds(spark, delivery, None).counts.time_samples == ["930"]
    assert (
        len([node for node in nodes if ") Scan parquet" in node and "read_at:" in node])
        == 3
    )


@pytest.mark.parametrize(
    "options, samples",
    [
        ({}, [None, "NA", *map(str, range(99, 91, -1))]),
        ({"row_limit": 302}, [None, "NA", "99", "98"]),
        ({"excluded_rows": range(2, 315)}, [None, *map(str, range(84, 75, -1))]),
        ({"row_limit": 1}, []),
    ],
)
def test_time_samples_come_from_staged_rows_in_file_order(
    splitting, tmp_path, options, samples
):
    times = [None, "NA", None, *["08:00:00", "NA"] * 148, *range(99, 0, -1), None, 99]
    flights = [
        staged(airline=None, departure_time="late"),
        *(staged(departure_time=time) for time in times),
    ]
    assert (
        stage_feeds(
            splitting, replace(write_delivery(tmp_path, flights), **options), None
        ).counts.time_samples
        == samples
    )


@pytest.mark.parametrize("rejected, sound", [(0, 0), (400, 0), (400, 2)])
def test_splits_without_valid_flights_leave_no_id_gaps(
    splitting, tmp_path, rejected, sound
):
    flights = [staged(origin_airport=None, departure_time=None)] * rejected + [
        staged()
    ] * sound
    result = stage_feeds(splitting, write_delivery(tmp_path, flights), None)
    assert result.counts == FlightCounts(rejected + sound, sound, rejected)
    assert collect_sorted_rows(result.flights, "flight_id") == [
        (i + 1,) for i in range(sound)
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_header_and_quoted_newline_detection_share_one_scan(
    splitting, tmp_path, multiline
):
    path = write_csv(
        tmp_path / "a.csv",
        ["n", "name"],
        [{"n": n, "name": 'a "b"'} for n in range(1000)],
    )
    with executed_plans() as nodes:
        assert scan_csv(splitting, path, multiline).columns == [
            "N",
            "NAME",
            "broken",
            "read_at",
        ]
    assert len([node for node in nodes if ") Scan text" in node]) == 1
    assert (
        any(") Filter" in node and "octet_length" in node for node in nodes)
        == multiline
    )


@pytest.mark.parametrize(
    "files, rows",
    [
        ([""], []),
        (["x,y\n"], []),
        (["\n \nx,y\n1,\n1,\n"], [("1", None)] * 2),
        (["\n" * 4999, "x,y\n1,2\n"], [("1", "2")]),
        (
            ["x,y\n" + "1,2\n" * 3000 + '3,"a\nb"\n'],
            [("1", "2")] * 3000 + [("3", "a\nb")],
        ),
    ],
    ids=[
        "empty",
        "header only",
        "blank lines first",
        "blank file first",
        "break in the last split",
    ],
)
def test_multiline_scan_preserves_rows_regardless_of_header_and_newline_position(
    splitting, tmp_path, files, rows
):
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(text)
    assert (
        collect_sorted_rows(
            scan_csv(splitting, str(tmp_path), multiline=True).drop("broken", "read_at")
        )
        == rows
    )


def test_lookups_for_new_year_need_at_most_two_shuffles_and_no_staging_scan(
    splitting, tmp_path
):
    target = str(tmp_path / "staging")
    stage_feeds(
        splitting, write_delivery(tmp_path / "2022", [staged()], year=2022), target
    )
    with executed_plans() as nodes:
        assert (
            stage_feeds(
                splitting, write_delivery(tmp_path / "2023", [staged()]), target
            ).counts.rows_staged
            == 1
        )
    assert not [
        node for node in nodes if ") Scan parquet" in node and "iata_code" in node
    ]
    assert (
        len(
            [node for node in nodes if ") Exchange\n" in node and "source_year" in node]
        )
        <= 2
    )


def test_null_duplicate_and_existing_codes_are_counted_per_feed(spark, tmp_path):
    existing_dir = write_tables(
        tmp_path / "held", staged_airports=[{"source_year": 2023, "iata_code": "AA"}]
    )
    staging = Store(spark, tmp_path / "staging")
    with staging.change() as txn:
        txn.link(STAGED_AIRPORTS, f"{existing_dir}/staged_airports.parquet")
    airports = [{"iata_code": code} for code in ("AA", None, "NA", "P01", "P01", "P02")]
    result = stage_feeds(
        spark, write_delivery(tmp_path, [staged()], airports=airports), staging
    )
    assert [(load.rows_read, load.bad_rows) for load in result.lookups] == [
        (1, 0),
        (6, 5),
    ]


def test_flights_are_written_with_literal_source_year_to_avoid_sort(spark, tmp_path):
    staging = Store(spark, tmp_path / "staging")
    delivery = write_delivery(
        tmp_path,
        [staged(year=1999), staged(year=None), staged(airline=None)],
        year=2022,
    )
    with executed_plans() as nodes:
        stage_feeds(spark, delivery, staging)
    writer_inputs = [
        node
        for prev_node, node in pairwise(nodes)
        if ") CollectMetrics" in prev_node and "tail_number" in node
    ]
    assert len([node for node in writer_inputs if "2022 AS source_year" in node]) == 2
    assert collect_sorted_rows(staging.scan(STAGED_FLIGHTS), "source_year", "year") == [
        (2022, None),
        (2022, 1999),
    ]
    assert collect_sorted_rows(
        staging.scan(REJECTED_FLIGHTS), "source_year", "row_id"
    ) == [(2022, 2)]


def test_union_includes_all_staged_years(spark, tmp_path):
    source = write_tables(
        tmp_path,
        staged_flights=with_sequential_ids(
            staged(source_year=year) for year in (2021, 2023, 2024)
        ),
    )
    assert collect_sorted_rows(united_years(spark, source), "source_year") == [
        (2021,),
        (2023,),
        (2024,),
    ]
