"""Profile and validate a staged year before it is loaded, in a single pass over its flights."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from skymart.functions.times import TIME_SAMPLES, is_valid_time
from skymart.operators.dimensions import union_lookups, flag_conflicts
from skymart.operators.facts import KEYS_RESOLVED_PREDICATE, resolve_dim_keys
from skymart.operators.numbering import id_blocks
from skymart.plans.warehouse.dimensions import LOOKUP_BY_DIMENSION
from skymart.schemas import STAGED_FLIGHTS
from skymart.session import run_concurrently
from skymart.sources.scratch import materialize_with
from skymart.sources.store import Store
from skymart.sources.tables import DataFrameSource, Tables

_MAX_BLOCKS_PER_WINDOW = 1 << 24


class YearBatch:
    """One year's staged ``flights``, with counts aggregated by date and id block. Raises if the year cannot be read.

    The aggregate replaces the flights wherever only dates or counts are needed: in ``members``, the source for the
    dimension load, and in ``block_sizes``, which is used to assign fact ids. A year with ``conflicting_codes`` must
    not be loaded.
    """

    def __init__(self, staging: Tables, warehouse: Store, year: int):
        self.flights = staging.extract(STAGED_FLIGHTS, year)
        lookups = {
            table.name: staging.extract(table, year)
            for table in LOOKUP_BY_DIMENSION.values()
        }
        existing_dims = {
            lookup.name: warehouse.scan(dimension)
            for dimension, lookup in LOOKUP_BY_DIMENSION.items()
        }
        self._described = union_lookups(lookups)
        self._codes = flag_conflicts(self._described, existing_dims)
        code_aggs = (
            "count(*)",
            "count_if(conflict)",
            "min(if(conflict, lookup || ' code ' || iata_code, null))",
        )
        (block_stats, metrics), (
            code_count,
            self.conflicting_codes,
            self.first_conflict,
        ) = run_concurrently(
            warehouse.spark,
            lambda: self._count(warehouse, lookups),
            self._codes.selectExpr(*code_aggs).first,
        )
        self.flights_read = metrics["flights"] or 0
        self.invalid_times = metrics["invalid_times"] or 0
        self.is_empty = not (self.flights_read or code_count)
        self._enough_samples_by = metrics["enough_samples_by"]
        self.members = DataFrameSource(**lookups, **{STAGED_FLIGHTS.name: block_stats})
        self.block_sizes = block_stats.selectExpr(
            "source_year", "last_id as staged_id", "resolved as size"
        )
        self.dense_ids = metrics["groups"] <= _MAX_BLOCKS_PER_WINDOW

    def _count(
        self, warehouse: Store, lookups: dict[str, DataFrame]
    ) -> tuple[DataFrame, dict[str, Any]]:
        # Use placeholder keys: whether a flight resolves depends only on which codes will be in the dimensions.
        codes = {
            dimension.name: warehouse.scan(dimension)
            .select("iata_code")
            .union(lookups[lookup.name].select("iata_code"))
            .withColumn(dimension.columns[0], lit(0))
            for dimension, lookup in LOOKUP_BY_DIMENSION.items()
        }
        block = id_blocks("flight_id")[-1].alias("block")
        grouped = resolve_dim_keys(self.flights, DataFrameSource(**codes)).groupBy(
            "source_year", "year", "month", "day", block
        )
        block_stats = grouped.agg(
            expr("count(*) as flights"),
            expr(f"count_if({KEYS_RESOLVED_PREDICATE}) as resolved"),
            expr("max(flight_id) as last_id"),
            count_if(~is_valid_time(col("departure_time"))).alias("invalid_times"),
        )
        sample_cutoff_id = expr(
            f"min(if(invalid_times >= {TIME_SAMPLES}, last_id, null))"
        )
        totals = {name: F.sum(name) for name in ("flights", "invalid_times")}
        return materialize_with(
            block_stats, **totals, groups=count("*"), enough_samples_by=sample_cutoff_id
        )

    def conflicts(self) -> DataFrame:
        """Return the distinct lookup rows for the conflicting codes."""
        return self._described.join(
            self._codes.where("conflict"), ["lookup", "iata_code"], "left_semi"
        ).distinct()

    def time_samples(self) -> list[dict]:
        """Return the first flights without a valid departure time. A precomputed cutoff id, if any, limits the scan."""
        if not self.invalid_times:
            return []
        flight_id = col("flight_id")
        invalid = self.flights.select("flight_id", "departure_time").where(
            ~is_valid_time(col("departure_time"))
        )
        if self._enough_samples_by is not None:
            invalid = invalid.where(flight_id <= self._enough_samples_by)
        samples = invalid.orderBy("flight_id").take(TIME_SAMPLES)
        preceding = self.flights.where(flight_id <= samples[-1].flight_id)
        positions = preceding.select(
            *(count_if(flight_id < sample.flight_id) for sample in samples)
        ).first()
        return [
            {**sample.asDict(), "row_position": position}
            for sample, position in zip(samples, positions)
        ]
