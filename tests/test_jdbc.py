"""JDBC tests against embedded Derby, which runs inside the test JVM and opens no port."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from skymart.plans.warehouse.etl import run_etl
from skymart.schemas import FACT_FLIGHT, FLIGHT
from skymart.sources.catalog import scan_table
from skymart.sources.jdbc import (
    Database,
    YearlyDatabases,
    default_database,
    scan_jdbc,
    write_jdbc,
)
from skymart.sources.scratch import SCRATCH_DIR_CONF_KEY
from tests.support import (
    executed_plans,
    fact,
    with_sequential_ids,
    collect_sorted_rows,
    staged,
    stored,
    write_tables,
)


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return replace(default_database(spark), connections=3)


@pytest.fixture(scope="module")
def yearly(spark) -> YearlyDatabases:
    """Return per-year databases with upper-case identifiers and a native TIME column. Only 2022 exists."""
    url_template = default_database(spark).url.replace(";create=true", "_{year}")
    column_types = {**FLIGHT.types, "departure_time": "time"}
    columns_ddl = ", ".join(
        f'"{name.upper()}" {data_type.replace("string", "varchar(50)")}'
        for name, data_type in column_types.items()
    )
    for statement in (
        "create table airline (iata_code varchar(10), airline varchar(100))",
        "create table airport (iata_code varchar(10), airport varchar(100), city varchar(50), state varchar(50))",
        f"create table flight (flight_id int, {columns_ddl})",
        "insert into airline values ('AA', 'Aéro ')",
        "insert into airport values ('P01', 'Port', null, null)",
        "insert into flight values (7, 2022, 1, 5, 'AA', null, 'P01', 'P01', 9, -3, null, '08:15:30', true, 'fog')",
    ):
        Database(url_template.format(year=2022) + ";create=true").execute(
            spark, statement
        )
    return YearlyDatabases(spark, Database(url_template))


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_embedded_database_accepts_plain_paths_and_file_uris(
    spark, tmp_path, monkeypatch, prefix
):
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "get", {SCRATCH_DIR_CONF_KEY: f"{prefix}{tmp_path}"}.get
        )
        database = default_database(spark)
    write_jdbc(spark.range(3), database, "numbers", "id")
    assert collect_sorted_rows(scan_jdbc(spark, database, "numbers", "id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(list(tmp_path.glob("skymart/derby-*"))) == 1


def test_values_round_trip_over_parallel_connections(spark, database, awkward_tables):
    facts_df = scan_table(spark, awkward_tables, FACT_FLIGHT)
    write_jdbc(facts_df, database, "round_trip", "flight_id", batch_size=100)
    round_trip_df = scan_jdbc(spark, database, "round_trip", "flight_id")
    assert round_trip_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(facts_df)


def test_repeated_write_inserts_only_missing_rows(spark, database):
    write_jdbc(spark.range(0, 50, 2), database, "growing", "id")
    write_jdbc(spark.range(50), database, "growing", "id")
    assert collect_sorted_rows(scan_jdbc(spark, database, "growing")) == [
        (number,) for number in range(50)
    ]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    write_jdbc(spark.range(0), database, "retried", "id")
    original_jdbc = DataFrameWriter.jdbc

    def simulate_retry_after_commit(writer, *args):
        monkeypatch.undo()
        original_jdbc(spark.range(10).write, *args)
        original_jdbc(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", simulate_retry_after_commit)
    write_jdbc(spark.range(50), database, "retried", "id")
    assert collect_sorted_rows(scan_jdbc(spark, database, "retried", "id")) == [
        (number,) for number in range(50)
    ]


def test_etl_loads_warehouse_directly_from_yearly_databases(spark, yearly, tmp_path):
    assert [
        load.status for load in run_etl(spark, yearly, str(tmp_path), [2015, 2022])
    ] == ["failed", "loaded"]
    assert collect_sorted_rows(stored(spark, tmp_path, "fact_flight")) == [
        (1, 20220105, 1, 1, 1, 9, -3, None, True, "08:15:30.000", "fog", 2022)
    ]


def test_etl_scans_each_jdbc_table_once(spark, yearly, tmp_path):
    with executed_plans() as nodes:
        run_etl(spark, yearly, str(tmp_path), [2022])
    for table_name in yearly.table_names.values():
        assert sum(f") Scan JDBCRelation({table_name})" in node for node in nodes) == 1


def test_write_supports_string_keys(spark, database):
    for row_count in (2, 3):
        write_jdbc(
            spark.range(row_count).selectExpr("concat('P', id) as code"),
            database,
            "coded",
            "code",
        )
    assert collect_sorted_rows(scan_jdbc(spark, database, "coded")) == [
        ("P0",),
        ("P1",),
        ("P2",),
    ]


@pytest.fixture
def staging(tmp_path) -> str:
    """Stage two airport codes differing by a trailing space, an airline-only year, and two unmatched codes."""
    flight = staged(destination_airport="P01 ", cancellation_reason="𝔸 ")
    return write_tables(
        tmp_path / "staging",
        staged_airlines=[
            {"source_year": 2023, "iata_code": "AA"},
            {"source_year": 2022, "iata_code": "BB"},
        ],
        staged_airports=[
            {"source_year": 2023, "iata_code": code, "city": "Town"}
            for code in ("P01", "P01 ")
        ],
        staged_flights=with_sequential_ids(
            [
                flight,
                flight,
                {**flight, "airline": "BB"},
                {**flight, "origin_airport": None},
            ]
        ),
    )


def yearly_table_names(prefix: str) -> dict[str, str]:
    return {
        entity: f"{prefix}_{entity}_{{year}}"
        for entity in ("airline", "airport", "flight")
    }
