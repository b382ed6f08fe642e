"""Tests for staging folders of flight CSV files. The malformed lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from skymart import cli
from skymart.plans.staging import file_loader
from skymart.plans.staging.file_loader import stage_csv_folder
from skymart.plans.warehouse.etl import run_etl
from skymart.schemas import FLIGHT, STAGED_FLIGHTS
from skymart.sources.store import Store
from tests.support import collect_sorted_rows, staged, stored, write_tables

HEADER = ",".join(FLIGHT.columns).upper()
LONG_CODE = "X" * 11


def line(columns=FLIGHT.columns, **overrides) -> str:
    return ",".join(str(staged(**overrides).get(column, "")) for column in columns)


def write_input_files(folder: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder)


@pytest.fixture
def lookups(tmp_path) -> str:
    def build_lookup_rows(*codes: str) -> list[dict]:
        return [
            {"source_year": year, "iata_code": code}
            for year in (2022, 2023)
            for code in codes
        ]

    airlines = build_lookup_rows("AA", "NA", LONG_CODE)
    airports = build_lookup_rows("P01", "P02")
    return write_tables(
        tmp_path / "lookups", staged_airlines=airlines, staged_airports=airports
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "staging")


def test_every_line_is_staged_or_rejected_with_its_first_error(
    spark, tmp_path, lookups, target
):
    cases = [
        (line(distance="12.9", cancellation_reason='"a, ""b"""'), "staged", None),
        (line(departure_time="24:00:00"), "staged", "24:00:00"),
        (line(departure_time="NA", airline=LONG_CODE), "staged", None),
        (line(distance="1,204", airline="ZZ"), "malformed", None),
        (line(tail_number='T"1'), "malformed", None),
        (line(airline="NA", distance="far"), "unknown_code", None),
        (line(cancelled="Y", departure_time="930"), "bad_value", None),
        (HEADER, "unknown_code", None),
    ]
    reversed_columns = FLIGHT.columns[::-1]
    files = {
        "2023/a b+c.csv": [HEADER, *(text for text, *_ in cases), ""],
        "2023/b.csv": [
            ",".join(reversed_columns).upper(),
            *(line(reversed_columns, departure_time=n % 12) for n in range(14)),
        ],
        "2022/short.csv": [HEADER.removeprefix("YEAR,"), '"'],
        "spare/c.csv": [HEADER, line()],
    }
    assert collect_sorted_rows(
        stage_csv_folder(
            spark, write_input_files(tmp_path / "files", files), lookups, target
        )
    ) == [
        ("2022/short.csv", 1, "refused_file", None),
        *(
            ("2023/a b+c.csv", line_no, *outcome)
            for line_no, (_, *outcome) in enumerate(cases, 1)
        ),
        *(("2023/b.csv", n + 1, "staged", str(n % 12)) for n in range(14)),
        ("spare/c.csv", 1, "unknown_code", None),
    ]

    flights_df = stored(spark, target, "staged_flights")
    assert collect_sorted_rows(
        flights_df, "flight_id", "distance", "departure_time", "cancellation_reason"
    )[:2] == [
        (1, 12, "08:00:00", 'a, "b"'),
        (2, 100, None, None),
    ]
    assert flights_df.select("flight_id").distinct().count() == 17
    rejected_lines = collect_sorted_rows(
        stored(spark, target, "rejected_lines"),
        "file_name",
        "line_no",
        "line",
        "reason",
    )
    assert all(
        files[name][line_no] == text for name, line_no, text, _ in rejected_lines
    )
    assert [row[-1] for row in rejected_lines[:5]] == [
        "YEAR",
        "too_many_cells",
        "bad_quoting",
        "airline",
        "cancelled",
    ]
    rejected_files_df = stored(spark, target, "delivered_files").where("not accepted")
    assert collect_sorted_rows(rejected_files_df, "file_name", "missing_columns") == [
        ("2022/short.csv", "YEAR")
    ]
    assert collect_sorted_rows(stored(spark, target, "nulled_times")) == [
        (2023, 15, ["24:00:00", *"012345678"])
    ]
    assert (
        run_etl(spark, target, str(tmp_path / "warehouse"), [2023])[0].facts_inserted
        == 17
    )


def test_restaging_requires_replace_and_overwrites_only_input_years(
    spark, tmp_path, lookups, target, capsys
):
    lines = [HEADER, line(), line(day="x")]
    folder = write_input_files(
        tmp_path / "files", {f"{name}/a.csv": lines for name in (2022, 2023, "spare")}
    )
    first_run, second_run = (
        collect_sorted_rows(stage_csv_folder(spark, folder, lookups, target, replace))
        for replace in (False, True)
    )
    assert first_run == second_run and len(first_run) == 6
    command = [
        "stage-files",
        "--folder",
        f"{folder}/2023",
        "--lookups",
        target,
        "--target",
        target,
    ]
    assert (
        cli.main(command) == 1 and "2023 are staged already" in capsys.readouterr().err
    )
    assert cli.main([*command, "--replace"]) == 0
    assert "bad_value: 1 lines\nstaged: 1 lines" in capsys.readouterr().out
    assert collect_sorted_rows(
        stored(spark, target, "staged_flights"), "source_year"
    ) == [(2022,), (2023,)]
    assert stored(spark, target, "rejected_lines").count() == 4


def test_nothing_is_published_when_line_count_reconciliation_fails(
    spark, tmp_path, lookups, target, monkeypatch
):
    original_bind_lines = file_loader.bind_lines
    monkeypatch.setattr(
        file_loader,
        "bind_lines",
        lambda *tables: original_bind_lines(*tables).where("line_no > 1"),
    )
    with pytest.raises(RuntimeError, match="2 lines read, 1 staged, 0 rejected"):
        stage_csv_folder(
            spark,
            write_input_files(
                tmp_path / "files", {"2023/a.csv": [HEADER, line(), line()]}
            ),
            lookups,
            target,
        )
    assert not Store(spark, target).has(STAGED_FLIGHTS)
