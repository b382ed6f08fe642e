"""Warehouse ETL: load staged data into the star schema one source year at a time."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field, fields
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.checks import MissingColumnsError
from skymart.plans.warehouse.dimensions import load_dimensions
from skymart.plans.warehouse.facts import LAST_FLIGHT_ID, append_facts
from skymart.plans.warehouse.intake import YearBatch
from skymart.schemas import (
    CONFLICTING_CODES,
    DEFAULT_YEARS,
    DIM_AIRLINE,
    DIM_AIRPORT,
    FACT_FLIGHT,
    UPSTREAM_TABLES,
    WAREHOUSE,
)
from skymart.session import SPARK_EXCEPTIONS, describe_failure, run_concurrently
from skymart.sources.catalog import Source, Target, open_tables, open_target
from skymart.sources.store import Store
from skymart.sources.tables import Tables, create_report_df

log = logging.getLogger(__name__)

_RUN_MARKER_PREFIX = "run/"
_YEAR_LOAD_ERRORS = (*SPARK_EXCEPTIONS, MissingColumnsError)

# Markers of the streams that write to staging, which may share a store with the warehouse.
_UPSTREAM_MARKERS = ("stream/stage_flights", "stream/drop_resent")


@dataclass(frozen=True)
class YearLoad:
    """The result of loading one source year. ``status`` is ``loaded``, ``missing`` or ``failed``.

    ``total_facts`` and the maximum keys reflect the tables after the year's load. ``invalid_times`` counts the flights
    read with a null or invalid departure time, and ``time_samples`` holds the staged id, time and zero-based position
    of the first ten. ``conflicting_codes`` counts the new codes that have conflicting attributes within the year.
    """

    source_year: int
    status: str
    flights_read: int = 0
    new_dates: int = 0
    new_airlines: int = 0
    new_airports: int = 0
    facts_inserted: int = 0
    facts_skipped: int = 0
    total_facts: int = 0
    max_airline_key: int = 0
    max_airport_key: int = 0
    invalid_times: int = 0
    time_samples: list[dict] = field(default_factory=list)
    conflicting_codes: int = 0
    error: str | None = None


# Diagnostic fields of ``YearLoad``, intended for inspection rather than aggregation.
REMARKS = ("invalid_times", "time_samples", "conflicting_codes", "error")


class LoadFailedError(RuntimeError):
    """Raised when a year fails to load in a job whose output cannot report the failure."""


def raise_on_failure(loads: list[YearLoad]) -> list[YearLoad]:
    if failures := [
        f"{load.source_year}: {load.error}" for load in loads if load.status == "failed"
    ]:
        raise LoadFailedError(f"Not every year was loaded. {'; '.join(failures)}")
    return loads


def create_warehouse(spark: SparkSession, target: Target) -> Store:
    """Open the warehouse, creating any of its four tables that do not exist."""
    warehouse = open_target(spark, target)
    warehouse.create(*WAREHOUSE)
    return warehouse


def reset_warehouse(warehouse: Store) -> None:
    """Truncate the star schema, its quarantine and all derived tables, and clear the run and stream markers.

    Keys and ids restart at 1, and streams restart from their first file. Feeds and staging in the same store are kept.
    """
    upstream_names = {table.name for table in UPSTREAM_TABLES}
    with warehouse.change() as txn:
        for table in (*warehouse.tables.values(), *WAREHOUSE):
            if table.name not in upstream_names:
                txn.clear(table)
        for marker in warehouse.marks:
            if not marker.startswith(_UPSTREAM_MARKERS):
                txn.unmark(marker)
        txn.mark(LAST_FLIGHT_ID, 0)


def run_etl(
    spark: SparkSession,
    source: Source,
    target: Target,
    years: Iterable[int] = DEFAULT_YEARS,
    drop_target: bool = False,
    replace: bool = False,
    run_id: str | None = None,
    before_commit: Callable[[YearLoad], None] | None = None,
    clear_missing: bool = False,
) -> list[YearLoad]:
    """Load staged years in the given order, inserting each year's new dimension members and then its facts.

    Each year's facts are committed atomically, and a missing or failed year does not stop the others. A year fails
    if it cannot be read, lacks a column, or has conflicting attributes for a new code. The conflicting rows are kept
    in the ``conflicting_codes`` table until the year loads successfully.

    - ``drop_target`` truncates the warehouse first.
    - ``replace`` overwrites each year's fact partition. Otherwise facts are appended, and since they have no
      natural key, loading a year twice duplicates its rows.
    - ``clear_missing`` lets ``replace`` clear a year that is missing from staging. By default its facts are kept.
    - ``run_id`` makes the load resumable: years already completed under this id are skipped.
    - ``before_commit`` is called with each year's counts after its facts are written but before they are committed.
      If it raises, the facts are not committed and the run stops.
    """
    staging = open_tables(spark, source)
    warehouse = create_warehouse(spark, target)
    run_marker = f"{_RUN_MARKER_PREFIX}{run_id}" if run_id else None
    if drop_target and run_marker not in warehouse.marks:
        reset_warehouse(warehouse)

    run = _EtlRun(
        staging,
        warehouse,
        replace,
        replace and clear_missing,
        run_marker,
        before_commit,
    )
    loads = []
    for year, next_year in pairwise([*years, None]):
        loads.append(run.load(year, next_year))
        log.log(
            logging.INFO if loads[-1].status == "loaded" else logging.WARNING,
            "%s",
            loads[-1],
        )
    return loads


@dataclass
class _EtlRun:
    """The state of one ``run_etl`` call. Stored facts are counted once, then the counts are updated incrementally.

    A year's batch depends only on the dimensions, so it is prefetched while the previous year's facts are written.
    """

    staging: Tables
    warehouse: Store
    replace: bool
    clear_missing: bool
    mark: str | None
    before_commit: Callable[[YearLoad], None] | None
    facts_by_year: dict[int, int] | None = None
    prepared: dict[int, YearBatch] = field(default_factory=dict)

    def load(self, year: int, next_year: int | None) -> YearLoad:
        if saved_result := self._finished(year):
            return YearLoad(**saved_result)
        try:
            batch, _ = run_concurrently(
                self.warehouse.spark, lambda: self._intake(year), self._counts
            )
            if batch.conflicting_codes:
                load = self._refuse(batch, year)
            elif self.clear_missing or not batch.is_empty:
                return self._write(batch, year, next_year)
            else:
                load = YearLoad(year, "missing")
        except _YEAR_LOAD_ERRORS as exc:
            load = YearLoad(year, "failed", error=describe_failure(exc))
        return dataclasses.replace(
            load, total_facts=sum(self._counts().values()), **self._highest_keys()
        )

    def _finished(self, year: int) -> dict | None:
        return self.warehouse.marks.get(self.mark, {}).get(str(year))

    def _intake(self, year: int) -> YearBatch:
        return self.prepared.pop(year, None) or YearBatch(
            self.staging, self.warehouse, year
        )

    def _prepare(self, year: int | None) -> None:
        if year is not None and not self._finished(year):
            # Ignore prefetch errors: they recur when the year itself is loaded and are reported then.
            with suppress(*_YEAR_LOAD_ERRORS):
                self.prepared[year] = self._intake(year)

    def _refuse(self, batch: YearBatch, year: int) -> YearLoad:
        with self.warehouse.change() as txn:
            txn.clear_partitions(CONFLICTING_CODES, [year])
            txn.append(CONFLICTING_CODES, batch.conflicts())
        return YearLoad(
            year,
            "failed",
            batch.flights_read,
            invalid_times=batch.invalid_times,
            time_samples=batch.time_samples(),
            conflicting_codes=batch.conflicting_codes,
            error=f"{batch.first_conflict} has several descriptions",
        )

    def _write(self, batch: YearBatch, year: int, next_year: int | None) -> YearLoad:
        counts = dict(self._counts())
        dim_inserts = load_dimensions(batch.members, self.warehouse)
        with self.warehouse.change() as txn:
            if self.warehouse.has(CONFLICTING_CODES):
                txn.clear_partitions(CONFLICTING_CODES, [year])
            if self.replace:
                txn.clear_partitions(FACT_FLIGHT, [year])
                counts[year] = 0
            inserted, samples, max_keys, _ = run_concurrently(
                self.warehouse.spark,
                lambda: append_facts(
                    txn, batch.flights, batch.block_sizes, batch.dense_ids
                ),
                batch.time_samples,
                self._highest_keys,
                lambda: self._prepare(next_year),
            )
            counts[year] = counts.get(year, 0) + inserted
            metrics = (
                batch.flights_read,
                *dim_inserts,
                inserted,
                batch.flights_read - inserted,
                sum(counts.values()),
            )
            load = YearLoad(
                year,
                "loaded",
                *metrics,
                **max_keys,
                invalid_times=batch.invalid_times,
                time_samples=samples,
            )
            if self.before_commit:
                self.before_commit(load)
            if self.mark:
                txn.mark(
                    self.mark,
                    {
                        **self.warehouse.marks.get(self.mark, {}),
                        str(year): asdict(load),
                    },
                )
        self.facts_by_year = counts
        return load

    def _counts(self) -> dict[int, int]:
        if self.facts_by_year is None:
            self.facts_by_year = dict(
                self.warehouse.scan(FACT_FLIGHT)
                .groupBy("source_year")
                .count()
                .collect()
            )
        return self.facts_by_year

    def _highest_keys(self) -> dict[str, int]:
        airlines = self.warehouse.scan(DIM_AIRLINE).selectExpr(
            "airline_key", "0L as airport_key"
        )
        keys = airlines.union(
            self.warehouse.scan(DIM_AIRPORT).selectExpr("0L", "airport_key")
        )
        return (
            keys.agg(*(F.max(key).alias(f"max_{key}") for key in keys.columns))
            .fillna(0)
            .first()
            .asDict()
        )


def build_load_report(spark: SparkSession, loads: Iterable[YearLoad]) -> DataFrame:
    """Convert the results of ``run_etl`` to a DataFrame, with each year's position in the run as ``step``."""
    samples_type = (
        "array<struct<flight_id bigint, departure_time string, row_position bigint>>"
    )
    column_types = {
        "source_year": "int",
        "status": "string",
        "time_samples": samples_type,
        "error": "string",
    }
    schema = ", ".join(
        f"{column.name} {column_types.get(column.name, 'bigint')}"
        for column in fields(YearLoad)
    )
    records = ({"step": step, **asdict(load)} for step, load in enumerate(loads, 1))
    return create_report_df(spark, records, f"step int, {schema}")
