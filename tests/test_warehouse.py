from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from skymart.plans.steps.staged import projected_facts
from skymart.plans.warehouse.audits import (
    reconcile_staging_with_warehouse,
    repeated_fact_batches,
)
from skymart.plans.warehouse.dimensions import (
    airport_history,
    load_dim_airport,
    upsert_dim_airport,
)
from skymart.plans.warehouse.etl import LoadFailedError, run_etl
from skymart.plans.warehouse.layout import flag_out_of_order, layout_fact_table
from skymart.plans.warehouse.loads import (
    guarded_warehouse_load,
    load_warehouse,
    rebuild_warehouse,
    resume_warehouse_load,
)
from skymart.plans.warehouse.summary import refresh_monthly_summary
from skymart.schemas import (
    FACT_FOREIGN_KEYS,
    STAGED_AIRLINES,
    STAGED_AIRPORTS,
    STAGED_FLIGHTS,
    STAGING_TABLES,
)
from skymart.sources.catalog import open_tables
from skymart.sources.tables import DataFrameSource
from tests.support import (
    fail_first_task_attempt,
    executed_plans,
    with_sequential_ids,
    collect_sorted_rows,
    staged,
    stored,
    write_table,
    write_tables,
)


@pytest.fixture
def staging(tmp_path) -> str:
    """Stage 2022 with three AA ("Old") flights and one early-arriving BB flight; 2023 renames AA and adds BB."""
    airlines = [(2022, "AA", "Old"), (2023, "AA", "New"), (2023, "BB", "Bee")]
    flights = [staged(source_year=2022, distance=miles) for miles in (1, 2, 3)]
    return write_tables(
        tmp_path / "staging",
        staged_airlines=[
            dict(zip(("source_year", "iata_code", "airline"), row)) for row in airlines
        ],
        staged_airports=[
            {"source_year": 2022, "iata_code": code} for code in ("P01", "P02")
        ],
        staged_flights=with_sequential_ids(
            [*flights, staged(source_year=2022, airline="BB"), staged(airline="BB")]
        ),
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def read_stored_facts(spark, target) -> list[tuple]:
    return collect_sorted_rows(
        stored(spark, target, "fact_flight"), "flight_id", "source_year"
    )


def read_staging_tables(spark, staging_dir: str) -> dict:
    return {
        table.name: open_tables(spark, staging_dir).scan(table)
        for table in STAGING_TABLES
    }


def test_loads_years_in_order_and_skips_missing_year(spark, staging, target):
    loads = run_etl(spark, staging, target, [2022, 2019, 2023])
    assert [
        (load.status, load.facts_inserted, load.facts_skipped, load.total_facts)
        for load in loads
    ] == [
        ("loaded", 3, 1, 3),
        ("missing", 0, 0, 3),
        ("loaded", 1, 0, 4),
    ]
    assert read_stored_facts(spark, target) == [
        (1, 2022),
        (2, 2022),
        (3, 2022),
        (4, 2023),
    ]
    assert collect_sorted_rows(stored(spark, target, "dim_airline")) == [
        (1, "AA", "Old", 2022),
        (2, "BB", "Bee", 2023),
    ]


def test_rerun_duplicates_facts_unless_replace_or_drop_target_is_set(
    spark, staging, target
):
    first_load, second_load = run_etl(spark, staging, target, [2022, 2022])
    assert (first_load.total_facts, second_load.total_facts) == (3, 6)
    assert (
        second_load.new_dates,
        second_load.new_airlines,
        second_load.new_airports,
    ) == (0, 0, 0)
    assert collect_sorted_rows(repeated_fact_batches(spark, target)) == [(4, 6, 3, 1)]
    assert collect_sorted_rows(
        reconcile_staging_with_warehouse(spark, staging, target)
    ) == [(2022, 20230105, 3, 6, 0, 3)]

    run_etl(spark, staging, target, [2022], replace=True)
    assert read_stored_facts(spark, target) == [(7, 2022), (8, 2022), (9, 2022)]
    assert collect_sorted_rows(
        reconcile_staging_with_warehouse(spark, staging, target)
    ) == [(2022, 20230105, 3, 3, 0, 0)]

    run_etl(spark, staging, target, [2023, 2022], drop_target=True)
    assert read_stored_facts(spark, target) == [
        (1, 2022),
        (2, 2022),
        (3, 2022),
        (4, 2022),
    ]
    assert collect_sorted_rows(
        stored(spark, target, "dim_airline"), "airline_key", "airline"
    ) == [(1, "New"), (2, "Bee")]


def test_failed_write_commits_no_facts_and_year_is_retried(spark, staging, target):
    staging_dfs = read_staging_tables(spark, staging)
    failing_distance = expr("if(distance = 3, raise_error('unreadable'), distance)")
    staging_dfs[STAGED_FLIGHTS.name] = staging_dfs[STAGED_FLIGHTS.name].withColumn(
        "distance", failing_distance
    )
    failed_load, next_load = run_etl(
        spark, DataFrameSource(**staging_dfs), target, [2022, 2023], run_id="night"
    )
    assert (failed_load.status, next_load.status) == ("failed", "loaded")
    assert "unreadable" in failed_load.error
    assert read_stored_facts(spark, target) == [(1, 2023)]

    run_etl(spark, staging, target, [2022, 2023], run_id="night")
    assert read_stored_facts(spark, target) == [
        (1, 2023),
        *((flight_id, 2022) for flight_id in (2, 3, 4, 5)),
    ]


def test_task_retries_do_not_change_ids_or_counts(spark, staging, target):
    staging_dfs = read_staging_tables(spark, staging)
    staging_dfs[STAGED_FLIGHTS.name] = fail_first_task_attempt(
        staging_dfs[STAGED_FLIGHTS.name]
    )
    (load,) = run_etl(spark, DataFrameSource(**staging_dfs), target, [2022])
    assert (load.status, load.flights_read, load.facts_inserted, load.total_facts) == (
        "loaded",
        4,
        3,
        3,
    )
    assert collect_sorted_rows(
        stored(spark, target, "fact_flight"), "flight_id", "distance"
    ) == [(1, 1), (2, 2), (3, 3)]


def test_restarted_rebuild_preserves_committed_years(spark, staging, target):
    def interrupt_2023_load(load):
        if load.source_year == 2023:
            raise KeyboardInterrupt

    options = {"years": [2022, 2023], "drop_target": True, "run_id": "rebuild"}
    with pytest.raises(KeyboardInterrupt):
        run_etl(spark, staging, target, **options, before_commit=interrupt_2023_load)
    committed_files = set(stored(spark, target, "fact_flight").inputFiles())
    assert len(read_stored_facts(spark, target)) == 3

    assert [
        load.facts_inserted for load in run_etl(spark, staging, target, **options)
    ] == [3, 1]
    assert committed_files < set(stored(spark, target, "fact_flight").inputFiles())
    paths_before_rerun = set(Path(target).rglob("*"))
    run_etl(spark, staging, target, **options)
    assert set(Path(target).rglob("*")) == paths_before_rerun


def test_keep_fraction_preserves_full_time_precision(spark, tmp_path):
    source = write_tables(
        tmp_path,
        staged_flights=with_sequential_ids(
            [staged(departure_time="08:15:30.1239999", destination_airport="P01")]
        ),
        dim_airline=[{"airline_key": 1, "iata_code": "AA"}],
        dim_airport=[{"airport_key": 1, "iata_code": "P01"}],
    )
    assert projected_facts(spark, source).first().departure_time == "08:15:30.123"
    assert (
        projected_facts(spark, source, keep_fraction=True).first().departure_time
        == "08:15:30.1239999"
    )


def test_airport_load_and_upsert_are_idempotent(spark, awkward_tables, tmp_path):
    load_target = str(tmp_path / "loaded")
    upsert_target = str(tmp_path / "merged")
    first_result = collect_sorted_rows(
        load_dim_airport(spark, awkward_tables, load_target)
    )
    assert (
        collect_sorted_rows(load_dim_airport(spark, awkward_tables, load_target))
        == first_result
    )

    dim_columns = ("iata_code", "airport_key", "airport", "city", "state")
    first_result, second_result = (
        upsert_dim_airport(spark, awkward_tables, upsert_target) for _ in range(2)
    )
    assert {"inserted", "updated"} <= {
        outcome for (outcome,) in collect_sorted_rows(first_result, "outcome")
    }
    assert set(collect_sorted_rows(second_result, "outcome")) == {("unchanged",)}
    assert collect_sorted_rows(first_result, *dim_columns) == collect_sorted_rows(
        stored(spark, upsert_target, "dim_airport"), *dim_columns
    )


def test_reverting_airport_name_creates_new_version(spark, tmp_path):
    names_by_year = {2015: "Old", 2016: "Old", 2020: None, 2023: "Old"}
    airports = [
        {"source_year": year, "iata_code": "P01", "airport": name}
        for year, name in names_by_year.items()
    ]
    history_df = airport_history(
        spark, write_tables(tmp_path, staged_airports=airports)
    )
    assert collect_sorted_rows(
        history_df, "version_no", "airport", "from_year", "until_year"
    ) == [
        (1, "Old", 2015, 2020),
        (2, None, 2020, 2023),
        (3, "Old", 2023, None),
    ]


def test_summary_refresh_is_idempotent_and_reruns_without_fact_table(
    spark, staging, target
):
    initial_rows = collect_sorted_rows(refresh_monthly_summary(spark, staging, target))
    assert initial_rows == [("AA", 2023, 1, 3, 3, 0, None)]
    assert (
        collect_sorted_rows(
            refresh_monthly_summary(
                spark, DataFrameSource(**read_staging_tables(spark, staging)), target
            )
        )
        == initial_rows
    )


def test_layout_files_are_sorted_and_overlap_only_on_boundary_dates(
    spark, awkward_tables, tmp_path
):
    layout_fact_table(spark, awkward_tables, str(tmp_path), rows_per_file=100)
    partition_dirs = list(tmp_path.glob("fact_flight/*/source_year=*"))
    assert len(partition_dirs) == 4
    for partition_dir in partition_dirs:
        keys_per_file = [
            list(
                zip(*pq.ParquetFile(file).read(FACT_FOREIGN_KEYS).to_pydict().values())
            )
            for file in partition_dir.glob("part-*")
        ]
        assert all(keys == sorted(keys) and len(keys) <= 100 for keys in keys_per_file)
        date_ranges = sorted((keys[0][0], keys[-1][0]) for keys in keys_per_file)
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(date_ranges))


def test_year_with_missing_columns_fails(spark, tmp_path, target):
    incomplete_table = STAGED_FLIGHTS.only(
        *set(STAGED_FLIGHTS.columns) - {"arrival_delay", "cancelled"}
    )
    write_table(
        tmp_path / "staged_flights.parquet" / "a.parquet",
        STAGED_FLIGHTS,
        with_sequential_ids([staged()]),
    )
    write_table(
        tmp_path / "staged_flights.parquet" / "b.parquet",
        incomplete_table,
        with_sequential_ids([staged(source_year=2022)]),
    )
    for table in (STAGED_AIRLINES, STAGED_AIRPORTS):
        write_table(tmp_path / f"{table.name}.parquet", table, [])
    assert [
        (load.status, load.error)
        for load in run_etl(spark, str(tmp_path), target, [2022, 2023])
    ] == [
        ("failed", "staged_flights lacks arrival_delay, cancelled"),
        ("loaded", None),
    ]


@pytest.mark.parametrize(
    "job", [load_warehouse, rebuild_warehouse, resume_warehouse_load]
)
def test_job_without_status_column_raises_when_year_fails(spark, staging, job):
    # The corrupt file content is synthetic test data.
    Path(staging, "staged_flights.parquet").write_text("not a Parquet file")
    with pytest.raises(LoadFailedError, match="2022"):
        job(spark, staging)


def test_conflicting_airline_names_fail_year_but_exact_duplicates_load(
    spark, tmp_path, target
):
    airlines = [
        (2022, "AA", "One"),
        (2022, "AA", "Two"),
        (2023, "AA", None),
        (2023, "AA", None),
    ]
    source = write_tables(
        tmp_path,
        staged_airlines=[dict(zip(STAGED_AIRLINES.columns, row)) for row in airlines],
    )
    conflict_load, duplicate_load = run_etl(spark, source, target, [2022, 2023])
    assert (conflict_load.status, duplicate_load.status) == (
        "failed",
        "loaded",
    ) and "code AA" in conflict_load.error
    assert collect_sorted_rows(stored(spark, target, "dim_airline")) == [
        (1, "AA", None, 2023)
    ]


def test_guarded_load_rejects_only_years_with_conflicting_new_codes(
    spark, tmp_path, target
):
    airlines = [
        (2024, "AA", "One"),
        (2024, "AA", "NA"),
        (2024, "BB", "Bee"),
        (2023, "AA", ""),
        (2023, "AA", None),
    ]
    airlines += [
        (2023, "N/A", "One"),
        (2023, None, "Two"),
        (2022, "AA", "One"),
        (2022, "AA", "Two"),
    ]
    flights = [
        staged(source_year=2024, day=1),
        staged(source_year=2024, day=1, departure_time="930"),
    ]
    flights += [
        staged(departure_time=None),
        staged(airline="BB"),
        staged(source_year=2022),
    ]
    source = write_tables(
        tmp_path,
        feed_airlines=[dict(zip(STAGED_AIRLINES.columns, row)) for row in airlines],
        feed_airports=[
            {"source_year": year, "iata_code": code}
            for year in (2024, 2023)
            for code in ("P01", "P02")
        ],
        staged_flights=with_sequential_ids(flights, start=7),
    )
    assert collect_sorted_rows(
        guarded_warehouse_load(spark, source, target, [2024, 2023, 2022, 2021])
    ) == [
        (2021, "loaded", 0, 0, 0, 0, 0, 0, ""),
        (2022, "loaded", 0, 0, 0, 1, 1, 0, ""),
        (2023, "loaded", 0, 1, 2, 2, 1, 1, "9"),
        (2024, "failed", 1, 0, 0, 2, 0, 1, "8"),
    ]
    conflicts = collect_sorted_rows(
        stored(spark, target, "conflicting_codes"),
        "source_year",
        "iata_code",
        "description",
    )
    assert conflicts == [(2024, "AA", '{"airline":"One"}'), (2024, "AA", "{}")]
    assert collect_sorted_rows(stored(spark, target, "dim_date"), "date_key") == [
        (20230105,)
    ]
    times = collect_sorted_rows(
        stored(spark, target, "fact_flight"), "source_year", "departure_time"
    )
    assert times == [(2022, "08:00:00.000"), (2023, None)]
    assert collect_sorted_rows(stored(spark, target, "invalid_time_samples")) == [
        (2023, 9, None, 0),
        (2024, 8, "930", 1),
    ]
    with pytest.raises(ValueError, match="holds a warehouse"):
        guarded_warehouse_load(spark, source, target)


def test_replace_preserves_year_missing_from_staging_unless_clear_missing_is_set(
    spark, staging, empty_tables, target
):
    run_etl(spark, staging, target, [2022])
    (skipped_load,) = run_etl(spark, empty_tables, target, [2022], replace=True)
    assert (
        skipped_load.status,
        skipped_load.total_facts,
        len(read_stored_facts(spark, target)),
    ) == ("missing", 3, 3)
    (cleared_load,) = run_etl(
        spark, empty_tables, target, [2022], replace=True, clear_missing=True
    )
    assert (
        cleared_load.status,
        cleared_load.total_facts,
        read_stored_facts(spark, target),
    ) == ("loaded", 0, [])


def test_load_samples_first_ten_invalid_times(spark, tmp_path, target):
    times = ["08:00:00.5", None, "24:00:00", *map(str, range(20))]
    source = write_tables(
        tmp_path,
        staged_flights=with_sequential_ids(
            staged(departure_time=time) for time in times
        ),
    )
    (load,) = run_etl(spark, source, target, [2023], run_id="night")
    assert load.invalid_times == 22
    assert [tuple(sample.values()) for sample in load.time_samples] == [
        (i + 1, times[i], i) for i in range(1, 11)
    ]
    assert run_etl(spark, source, target, [2023], run_id="night") == [load]


def test_year_load_uses_two_full_scans_and_writes_in_key_order(
    spark, sample_tables, target
):
    with executed_plans() as nodes:
        run_etl(spark, sample_tables, target, [2023])
    scans = [node for node in nodes if "staged_flights.parquet" in node]
    assert len([scan for scan in scans if "LessThanOrEqual(flight_id" not in scan]) == 2
    metadata_exprs = "_metadata.file_path as file", "_metadata.row_index as row_index"
    written_df = stored(spark, target, "fact_flight").selectExpr("*", *metadata_exprs)
    assert (
        written_df.count() > 0
        and flag_out_of_order(written_df).where("out_of_order").isEmpty()
    )
