from __future__ import annotations

import json

import pytest

from skymart import cli
from skymart.sources.jdbc import default_database
from tests.support import (
    fact,
    with_sequential_ids,
    collect_sorted_rows,
    write_star_schema,
    staged,
    stored,
    write_table,
)
from tests.test_staging import write_delivery


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> tuple[int, str]:
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def stage_command(feeds, target) -> list:
    path_args = [
        "--airlines",
        feeds.airlines,
        "--airports",
        feeds.airports,
        "--flights",
        feeds.flights,
    ]
    return ["stage", "--year", feeds.source_year, *path_args, "--target", target]


def test_csv_to_report_end_to_end(run, tmp_path):
    staging_dir = tmp_path / "staging"
    warehouse_dir = tmp_path / "warehouse"
    report_dir = tmp_path / "report"
    feeds = write_delivery(
        tmp_path, [staged(arrival_delay=delay) for delay in (-3, 500, 500, -4)]
    )
    exit_code, output = run(*stage_command(feeds, staging_dir), "--exclude", 1, 2)
    assert exit_code == 0 and "rows_staged 2" in output
    assert (
        run(
            "load", "--source", staging_dir, "--target", warehouse_dir, "--years", 2023
        )[0]
        == 0
    )

    json_args = ["--output", report_dir, "--format", "json"]
    run(
        "query",
        "route_avg_delay",
        "--source",
        warehouse_dir,
        "--set",
        "more_than=1",
        *json_args,
    )
    (part_file,) = report_dir.glob("part-*")
    assert json.loads(part_file.read_text())["avg_arrival_delay"] == -3
    assert (
        "|200"
        in run(
            "sql", "select sum(distance) from fact_flight", "--source", warehouse_dir
        )[1]
    )


def test_stage_fails_on_missing_columns(run, tmp_path):
    exit_code, output = run(
        *stage_command(
            write_delivery(tmp_path, [], columns=["year"]), tmp_path / "staging"
        )
    )
    assert exit_code == 1 and "lacks month, day" in output


def test_publishes_reports_and_facts(spark, run, tmp_path):
    warehouse_dir = write_star_schema(tmp_path / "warehouse", [fact()] * 3)
    assert (
        run(
            "publish-reports",
            "--source",
            warehouse_dir,
            "--target",
            tmp_path / "reports",
        )[0]
        == 0
    )
    assert collect_sorted_rows(
        stored(spark, tmp_path / "reports", "route_total_distance")
    ) == [("Port 1", "Port 2", 300)]
    database = default_database(spark)
    assert (
        "3|"
        in run("publish-facts", "--source", warehouse_dir, "--jdbc-url", database.url)[
            1
        ]
    )
    assert collect_sorted_rows(database.read(spark, "dim_airport"), "iata_code") == [
        ("P01",),
        ("P02",),
    ]


def test_load_fails_on_unreachable_database(spark, run, tmp_path):
    unreachable_url = default_database(spark).url.replace(";create=true", "_{year}")
    exit_code, output = run(
        "load", "--jdbc-url", unreachable_url, "--target", tmp_path, "--years", 2015
    )
    assert exit_code == 1 and "failed" in output


def test_csv_output_escapes_quotes_by_doubling(run, empty_tables, tmp_path):
    run(
        "sql",
        """select ' a "b"' as name""",
        "--source",
        empty_tables,
        "--output",
        tmp_path / "out",
        "--format",
        "csv",
    )
    assert [part_file.read_text() for part_file in tmp_path.glob("out/part-*")] == [
        'name\n" a ""b"""\n'
    ]


def test_follow_streams_and_deduplicates_inbox_records(spark, run, tmp_path):
    write_table(
        tmp_path / "inbox" / "1.parquet",
        cli.STREAM_JOBS["drop_resent"](None).source,
        with_sequential_ids([staged()] * 2),
    )
    assert (
        run(
            "follow",
            "drop_resent",
            "--inbox",
            tmp_path / "inbox",
            "--target",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert collect_sorted_rows(
        stored(spark, tmp_path / "out", "staged_flights"), "tail_number"
    ) == [("T1",)]


def test_list_shows_every_query_with_description(run):
    lines = run("list")[1].splitlines()
    assert (
        "route_avg_delay: Average arrival delay of each busy route, worst first."
        in lines
    )
    assert all(line.endswith(".") for line in lines)


def test_streaming_fact_load_reads_dimensions_from_source(spark, run, tmp_path):
    source_dir = write_star_schema(tmp_path / "source", [fact()])
    inbox_dir = tmp_path / "inbox"
    write_table(
        inbox_dir / "1.parquet",
        cli.STREAM_JOBS["fact_load"](None).source,
        with_sequential_ids([staged(airline="A1")] * 5),
    )
    assert (
        run(
            "follow",
            "fact_load",
            "--inbox",
            inbox_dir,
            "--source",
            source_dir,
            "--target",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert [
        stored(spark, tmp_path / "out", name).count()
        for name in ("fact_flight", "skipped_flights")
    ] == [5, 0]


def test_staging_reports_invalid_times_and_publishes_only_once(spark, run, tmp_path):
    feeds = write_delivery(tmp_path, [staged(departure_time="930")])
    assert (
        "invalid_times 1, time_samples ['930']"
        in run(*stage_command(feeds, tmp_path / "staging"))[1]
    )
    publish_args = (
        "publish-staging",
        "--source",
        tmp_path / "staging",
        "--jdbc-url",
        default_database(spark).url,
    )
    exit_code, output = run(*publish_args)
    assert exit_code == 0
    for name, row_count in ("airline", 1), ("airport", 2), ("flight", 1):
        assert f"2023 {name}: published, {row_count} of {row_count} rows" in output
    exit_code, output = run(*publish_args)
    assert exit_code == 1 and "2023 flight: refused, 1 of 1 rows" in output
