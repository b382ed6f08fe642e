"""Streaming job tests that add one input file at a time and restart the query for each."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest

from skymart.plans.warehouse.dimensions import load_dimensions
from skymart.plans.warehouse.etl import create_warehouse, reset_warehouse
from skymart.plans.warehouse.facts import replay_quarantine
from skymart.schemas import FACT_FLIGHT, STAGED_FLIGHTS
from skymart.sources.catalog import open_tables
from skymart.sources.store import Store
from skymart.streaming import aircraft, loads, reports
from tests.support import (
    fact,
    collect_sorted_rows,
    write_star_schema,
    staged,
    write_table,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one input file, runs the job from its persisted state, and returns its store."""
    id_counter = count(1)

    def run_job(job, *records: dict) -> Store:
        rows = [{**record, "flight_id": next(id_counter)} for record in records]
        write_table(
            tmp_path / "inbox" / f"{next(id_counter)}.parquet", job.source, rows
        )
        store = Store(spark, tmp_path / "store")
        job.start(store, str(tmp_path / "inbox"), state_partitions=2).awaitTermination()
        return store

    return run_job


def delete_last_checkpoint_commit(tmp_path) -> None:
    """Simulate a crash after a micro-batch is written to the sink but before Spark commits it to the checkpoint."""
    (commits_dir,) = tmp_path.glob("store/_checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for file in (last_commit, *commits_dir.glob(f".{last_commit.name}.crc")):
        file.unlink()


def add_lookups(spark, staging_dir, warehouse: Store, airline_code: str) -> None:
    airports = [{"source_year": 2023, "iata_code": code} for code in ("P01", "P02")]
    airlines = [{"source_year": 2023, "iata_code": airline_code}]
    staging = write_tables(
        staging_dir, staged_airlines=airlines, staged_airports=airports
    )
    load_dimensions(open_tables(spark, staging), warehouse)


def test_facts_load_exactly_once_after_crash_and_quarantine_can_be_replayed(
    spark, deliver, tmp_path
):
    add_lookups(
        spark,
        tmp_path / "early",
        create_warehouse(spark, str(tmp_path / "store")),
        "AA",
    )
    job = loads.fact_load_job()
    deliver(job, staged(), staged(), staged(airline="BB"))
    delete_last_checkpoint_commit(tmp_path)
    warehouse = deliver(job, staged(), staged(day=6))

    fact_table = warehouse.tables["fact_flight"]
    date_dim = warehouse.tables["dim_date"]
    assert collect_sorted_rows(warehouse.scan(fact_table), "flight_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(warehouse.scan(date_dim), "date_key") == [
        (20230105,),
        (20230106,),
    ]
    assert warehouse.marks[loads.FLIGHTS_SKIPPED_KEY] == 1

    add_lookups(spark, tmp_path / "late", warehouse, "BB")
    assert [replay_quarantine(warehouse), replay_quarantine(warehouse)] == [1, 0]
    assert collect_sorted_rows(warehouse.scan(fact_table), "flight_id", "airline_key")[
        -1
    ] == (5, 2)


def test_late_row_updates_hourly_aggregate_exactly_once_after_crash(deliver, tmp_path):
    job = reports.hourly_departures_job()
    store = deliver(job, staged(departure_delay=3), staged(month=2))
    february_files = [
        file
        for file in store.scan(reports.HOURLY_DEPARTURES).inputFiles()
        if "month_key=202302" in file
    ]
    deliver(job, staged(departure_delay=20))
    delete_last_checkpoint_commit(tmp_path)
    hourly_df = deliver(job, staged()).scan(reports.HOURLY_DEPARTURES)
    assert collect_sorted_rows(
        hourly_df, "flight_date", "departures", "late_departures", "max_delay"
    ) == [
        (date(2023, 1, 5), 3, 1, 20),
        (date(2023, 2, 5), 1, 0, None),
    ]
    assert february_files and set(february_files) < set(hourly_df.inputFiles())


def test_deduplication_state_is_recovered_after_crash(deliver, tmp_path):
    job = loads.deduplicate_flights_job()
    deliver(job, staged(), staged(), staged(tail_number=None))
    delete_last_checkpoint_commit(tmp_path)
    store = deliver(job, staged(), staged(tail_number=None), staged(distance=None))
    deduped_df = store.scan(job.outputs[0])
    assert collect_sorted_rows(deduped_df, "tail_number", "distance") == [
        (None, 100),
        (None, 100),
        ("T1", None),
        ("T1", 100),
    ]


def test_alert_is_retracted_when_cancellation_rate_drops_below_threshold(
    spark, deliver, tmp_path
):
    null_state_airports = [{"airport_key": 2, "iata_code": "P02"}]
    dimensions = open_tables(
        spark,
        write_star_schema(tmp_path / "star", [fact()], dim_airport=null_state_airports),
    )
    job = reports.cancellation_alerts_job(dimensions)
    alerts_df = deliver(job, *[fact(cancelled_flag=True)] * 2, *[fact()] * 38).scan(
        reports.CANCELLATION_ALERTS
    )
    assert collect_sorted_rows(alerts_df) == [
        (None, date(2023, 1, day), 40, 2, 5.0) for day in (3, 4, 5)
    ]
    assert deliver(job, fact()).scan(reports.CANCELLATION_ALERTS).isEmpty()


def test_out_of_order_flight_does_not_overwrite_latest_aircraft_status(deliver):
    job = aircraft.aircraft_status_job()
    deliver(job, staged(day=6, destination_airport="NEW"))
    status_df = deliver(job, staged(destination_airport="OLD", arrival_delay=5)).scan(
        aircraft.AIRCRAFT_STATUS
    )
    assert collect_sorted_rows(status_df.drop("bucket")) == [
        ("T1", date(2023, 1, 6), "08:00:00", "AA", "NEW", None, 2)
    ]


def test_late_row_merges_duty_periods_across_month_boundary(deliver):
    job = aircraft.duty_periods_job()
    evening = staged(day=31, departure_time="18:00:00")
    morning = staged(month=2, day=1, departure_time="06:00:00")
    assert (
        deliver(job, staged(year=2022), evening, morning)
        .scan(aircraft.DUTY_PERIODS)
        .count()
        == 3
    )
    periods_df = deliver(job, staged(month=2, day=1, departure_time="00:00:00")).scan(
        aircraft.DUTY_PERIODS
    )
    assert collect_sorted_rows(
        periods_df, "end_month", "flights", "total_distance"
    ) == [(202201, 1, 100), (202302, 3, 300)]


def test_restart_raises_when_checkpoint_is_missing(spark, tmp_path):
    job = loads.deduplicate_flights_job()
    store = Store(spark, tmp_path)
    with store.change() as txn:
        txn.mark(job.progress_mark, 4)
    with pytest.raises(RuntimeError, match="is gone"):
        job.start(store, str(tmp_path))


def test_replay_runs_multiple_batches_restores_session_conf_and_rejects_rerun(
    spark, awkward_tables, tmp_path
):
    original_conf = spark.conf.getAll
    reports.stream_airline_monthly_report(spark, awkward_tables, str(tmp_path))
    assert Store(spark, tmp_path).marks == {"stream/airline_monthly": 2}
    assert spark.conf.getAll == original_conf
    with pytest.raises(ValueError, match="already run"):
        reports.stream_airline_monthly_report(spark, awkward_tables, str(tmp_path))


def test_reset_clears_quarantine_and_warehouse_stream_progress(
    spark, deliver, tmp_path
):
    add_lookups(
        spark,
        tmp_path / "early",
        create_warehouse(spark, str(tmp_path / "store")),
        "AA",
    )
    deliver(
        loads.fact_load_job(),
        staged(),
        staged(airline="BB"),
        staged(airline="BB", day=6),
    )
    deliver(reports.hourly_departures_job())
    warehouse = deliver(loads.deduplicate_flights_job())

    reset_warehouse(warehouse)
    assert {
        name
        for name, table in warehouse.tables.items()
        if warehouse.scan(table).count()
    } == {"staged_flights"}
    assert warehouse.marks == {"last_flight_id": 0, "stream/drop_resent": 0}
    add_lookups(spark, tmp_path / "late", warehouse, "BB")
    assert replay_quarantine(warehouse) == 0

    assert collect_sorted_rows(
        deliver(loads.fact_load_job()).scan(FACT_FLIGHT), "flight_id"
    ) == [(1,), (2,)]
    assert (
        deliver(loads.fact_load_job(), staged(airline="BB")).scan(FACT_FLIGHT).count()
        == 3
    )
    assert deliver(loads.deduplicate_flights_job()).scan(STAGED_FLIGHTS).count() == 3


def test_single_flight_rewrites_only_one_aircraft_status_bucket(deliver):
    job = aircraft.aircraft_status_job()
    table = aircraft.AIRCRAFT_STATUS
    files_before = set(
        deliver(job, *(staged(tail_number=f"T{n}") for n in range(100)))
        .scan(table)
        .inputFiles()
    )
    updated_df = deliver(aircraft.aircraft_status_job(buckets=5), staged(day=6)).scan(
        table
    )
    assert (
        len(files_before) > 20
        and len(files_before - set(updated_df.inputFiles())) == 1
        and updated_df.count() == 100
    )


def test_late_row_rewrites_only_affected_duty_period_partition(deliver):
    job = aircraft.duty_periods_job()
    table = aircraft.DUTY_PERIODS
    flights = [
        staged(month=month, tail_number=tail)
        for month in range(1, 7)
        for tail in ("T1", "T2")
    ]
    files_before = set(deliver(job, *flights).scan(table).inputFiles())
    assert files_before < set(
        deliver(job, staged(tail_number="NEW")).scan(table).inputFiles()
    )
    updated_df = deliver(
        job, staged(month=2, departure_time="09:00:00"), staged(month=5, day=20)
    ).scan(table)
    assert [
        "end_month=202302" in file
        for file in files_before - set(updated_df.inputFiles())
    ] == [True]
    assert sorted(collect_sorted_rows(updated_df, "flights")) == [(1,)] * 13 + [(2,)]
