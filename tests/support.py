"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from skymart import schemas
from skymart.schemas import Table
from skymart.sources.store import Store

INPUT_TABLES = (
    schemas.FLIGHT_CSV_LINES,
    schemas.FEED_FLIGHTS,
    schemas.FEED_AIRLINES,
    schemas.FEED_AIRPORTS,
    *schemas.STAGING_TABLES,
    *schemas.WAREHOUSE,
)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


def write_table(path: Path, table: Table, records: Iterable[Mapping]) -> None:
    columns = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in table.types.items()
        if name != "added_by_year"
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), pa.schema(columns)), path)


def write_tables(folder: Path, **records: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are empty; omitted columns are null."""
    for table in INPUT_TABLES:
        write_table(
            folder / f"{table.name}.parquet", table, records.pop(table.name, [])
        )
    assert not records, f"unknown tables: {list(records)}"
    return str(folder)


def with_sequential_ids(
    records: Iterable[Mapping], key: str = "flight_id", start: int = 1
) -> list[dict]:
    return [
        {key: record_id, **record} for record_id, record in enumerate(records, start)
    ]


def fact(origin: int = 1, dest: int = 2, **overrides) -> dict:
    """Build a default non-cancelled fact row without an ID. Its keys match the ``write_star_schema`` dimensions."""
    keys = {
        "date_key": 20230105,
        "airline_key": 1,
        "origin_airport_key": origin,
        "dest_airport_key": dest,
    }
    defaults = {
        "distance": 100,
        "cancelled_flag": False,
        "departure_time": "08:00:00.000",
        "source_year": 2023,
    }
    return {**keys, **defaults, **overrides}


def staged(**overrides) -> dict:
    """Build a staged flight row without an ID, defaulting to airline AA from P01 to P02."""
    codes = {
        "airline": "AA",
        "tail_number": "T1",
        "origin_airport": "P01",
        "destination_airport": "P02",
    }
    defaults = {
        "source_year": 2023,
        "year": 2023,
        "month": 1,
        "day": 5,
        "distance": 100,
        "departure_time": "08:00:00",
    }
    return {**codes, **defaults, **overrides}


def write_star_schema(
    folder: Path, facts: Iterable[Mapping], **tables: Iterable[Mapping]
) -> str:
    """Write a star schema with a dimension row for every key in ``facts``: airport 1 is P01 and airline 1 is A1."""
    facts = with_sequential_ids(facts)
    dates = {row["date_key"] for row in facts}
    airlines = {row["airline_key"] for row in facts}
    airports = {
        row[column]
        for row in facts
        for column in ("origin_airport_key", "dest_airport_key")
    }
    dimensions = {
        "dim_date": [
            {"date_key": k, "year": k // 10000, "month": k // 100 % 100, "day": k % 100}
            for k in dates
        ],
        "dim_airline": [
            {"airline_key": k, "iata_code": f"A{k}", "airline": f"Airline {k}"}
            for k in airlines
        ],
        "dim_airport": [
            {
                "airport_key": k,
                "iata_code": f"P{k:02}",
                "airport": f"Port {k}",
                "state": f"State {k}",
            }
            for k in airports
        ],
    }
    return write_tables(folder, fact_flight=facts, **{**dimensions, **tables})


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but force a retry by failing each task's first attempt after it yields all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's reference SQL from its sibling ``sql`` module, or None if there is none."""
    package = query.__module__.rpartition(".")[0]
    if not package or not find_spec(f"{package}.sql"):
        return None
    return getattr(import_module(f"{package}.sql"), query.__name__.upper(), None)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Floating-point columns come last in the sort key."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def keyed(result: DataFrame | pa.Table, n_key_columns: int) -> dict[tuple, tuple]:
    """Collect rows into a dict keyed by the first ``n_key_columns`` columns, which must form a unique key."""
    rows = collect_sorted_rows(result)
    by_key = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def stored(spark: SparkSession, root: Path | str, table_name: str) -> DataFrame:
    """Read a table from the store at ``root`` using a fresh ``Store`` instance."""
    store = Store(spark, str(root))
    return store.scan(store.tables[table_name])


def _same(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_same, actual_row, expected_row)
        ), (actual_row, expected_row)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """Yield a list that captures the formatted ``explain`` plan nodes of every write or collect in the block."""
    nodes = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            explain = df.sparkSession._jvm.PythonSQLUtils.explainString
            nodes.extend(explain(df._jdf.queryExecution(), "formatted").split("\n\n"))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame, "write", property(with_plan_capture(DataFrameWriter))
        )
        patch.setattr(
            ClassicDataFrame, "collect", with_plan_capture(ClassicDataFrame.collect)
        )
        yield nodes
