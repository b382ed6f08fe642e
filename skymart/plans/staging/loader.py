"""Load one year's three CSV feeds into typed staging tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from skymart.functions.times import TIME_SAMPLES, nullify_invalid_time
from skymart.operators.checks import project_columns, require_columns
from skymart.operators.feeds import (
    AIRLINE_CELL_TYPES,
    AIRPORT_CELL_TYPES,
    FLIGHT_CELL_TYPES,
    get_valid_flights,
    validate_flights,
    exclude_row_range,
    head_rows,
    rejected_flights,
)
from skymart.plans.staging.lookups import (
    LOOKUPS,
    LookupLoad,
    validate_lookups,
    write_lookups,
)
from skymart.schemas import (
    FEED_FLIGHTS,
    REJECTED_FLIGHTS,
    STAGED_FLIGHTS,
    STAGING_TABLES,
)
from skymart.session import map_concurrently, run_concurrently
from skymart.sources.catalog import Target, open_target
from skymart.sources.csv import (
    SPLIT_COLUMNS,
    scan_csv,
    split_index_offset,
    with_split_columns,
)
from skymart.sources.scratch import materialize, materialize_with
from skymart.sources.store import Transaction, Store
from skymart.sources.tables import DataFrameSource, Tables

log = logging.getLogger(__name__)

MAX_BROADCAST_CODES = 1_000_000


@dataclass(frozen=True)
class Delivery:
    """One year's CSV feeds. Each path is a file, a folder or a glob.

    ``row_limit`` and ``excluded_rows`` filter flight rows by their zero-based position in the files, before any
    validation. ``multiline`` allows line breaks inside quoted cells.
    """

    source_year: int
    airlines: str
    airports: str
    flights: str
    row_limit: int | None = None
    excluded_rows: range | None = None
    multiline: bool = False


@dataclass(frozen=True)
class FlightCounts:
    """Row counts for a flight load. Every row read is staged, rejected or excluded by position.

    ``invalid_times`` counts rows staged with a null time, and ``time_samples`` holds their first ten distinct raw
    values.
    """

    rows_read: int = 0
    rows_staged: int = 0
    rows_rejected: int = 0
    rows_left_out: int = 0
    invalid_times: int = 0
    time_samples: list[str | None] = field(default_factory=list)


@dataclass(frozen=True)
class StagingResult:
    """The result of staging a delivery.

    ``status`` is ``staged``, or ``refused`` if a lookup feed failed. ``flights`` holds the year's rows, read back
    from staging.
    """

    source_year: int
    status: str
    lookups: list[LookupLoad]
    counts: FlightCounts
    flights: DataFrame = field(repr=False)


def create_staging(spark: SparkSession, target: Target) -> Store:
    """Open the staging store, creating any missing staging or quarantine tables."""
    staging = open_target(spark, target)
    staging.create(*STAGING_TABLES, REJECTED_FLIGHTS)
    return staging


def read_delivery(spark: SparkSession, delivery: Delivery) -> Tables:
    """Read the three feeds as strings.

    Raises ``MissingColumnsError``, listing every missing column, or ``MalformedCsv``.
    """
    feed_specs = {
        "feed_airlines": (delivery.airlines, [*AIRLINE_CELL_TYPES]),
        "feed_airports": (delivery.airports, [*AIRPORT_CELL_TYPES]),
        "feed_flights": (delivery.flights, [*FLIGHT_CELL_TYPES, "broken", "read_at"]),
    }
    scans = map_concurrently(
        spark,
        lambda spec: (scan_csv(spark, spec[0], delivery.multiline), spec[1]),
        feed_specs.values(),
    )
    feeds = dict(zip(feed_specs, scans))
    require_columns(feeds)
    year = lit(delivery.source_year)
    return DataFrameSource(
        **{
            name: project_columns(*feed).withColumn("source_year", year)
            for name, feed in feeds.items()
        }
    )


def stage_feeds(
    spark: SparkSession, delivery: Delivery, target: Target, replace: bool = False
) -> StagingResult:
    """Validate a delivery and write its airlines, airports and flights to staging.

    Flights with a malformed line, an unknown code or an invalid value go to ``rejected_flights`` with the reason.
    All tables are committed together, so a failed run is safe to retry. A year that is already staged is refused
    because its codes already exist, unless ``replace`` is set. A refused replacement leaves the existing data
    unchanged.
    """
    feeds = read_delivery(spark, delivery)
    staging = create_staging(spark, target)
    years = [delivery.source_year]
    retained_years = (
        years
        if not replace
        and any(
            staging.may_hold(table, delivery.source_year) for table in STAGING_TABLES
        )
        else []
    )
    existing = DataFrameSource(
        **{
            table.name: staging.scan_years(table, retained_years)
            for table in STAGING_TABLES
        }
    )

    lookup_loads, (existing_code_count, max_id) = run_concurrently(
        spark,
        lambda: validate_lookups(feeds, existing),
        lambda: _get_staged_stats(existing),
    )
    lookups_valid = all(load.status == "loaded" for load in lookup_loads)
    can_broadcast = (
        existing_code_count + sum(load.rows_read for load in lookup_loads)
        <= MAX_BROADCAST_CODES
    )

    counts = FlightCounts()
    with staging.change() as txn:
        if lookups_valid:
            for table in (*STAGING_TABLES, REJECTED_FLIGHTS) if replace else ():
                txn.clear_partitions(table, years)
            _, counts = run_concurrently(
                spark,
                lambda: write_lookups(txn, feeds, lookup_loads),
                lambda: _stage_flights(
                    txn,
                    delivery,
                    _write_landing_data(feeds, existing, can_broadcast),
                    max_id + 1,
                ),
            )
        elif not replace:
            write_lookups(txn, feeds, lookup_loads)
    status = "staged" if lookups_valid else "refused"
    result = StagingResult(
        delivery.source_year,
        status,
        lookup_loads,
        counts,
        staging.scan_years(STAGED_FLIGHTS, years),
    )
    log.log(logging.INFO if lookups_valid else logging.WARNING, "%s", result)
    return result


def _get_staged_stats(existing: Tables) -> tuple[int, int]:
    """Return the number of lookup codes and the maximum flight id already staged for the year."""
    airlines, airports = (
        existing.scan(lookup.staged).selectExpr("1 as code", "0L as id")
        for lookup in LOOKUPS
    )
    combined = airlines.union(airports).union(
        existing.scan(STAGED_FLIGHTS).selectExpr("0", "flight_id")
    )
    return combined.selectExpr("coalesce(sum(code), 0)", "coalesce(max(id), 0)").first()


def _write_landing_data(
    feeds: Tables, existing: Tables, can_broadcast: bool
) -> DataFrame:
    """Parse and validate the CSV once and write it to Parquet. ``accepted`` numbers the valid rows per file split."""
    lookups = [
        lookup.rows(feeds).unionByName(existing.scan(lookup.staged))
        for lookup in LOOKUPS
    ]
    if can_broadcast:
        # Lookups small enough to broadcast can be deduplicated in one partition, avoiding a shuffle.
        validated = validate_flights(
            feeds.scan(FEED_FLIGHTS),
            *(broadcast(codes.coalesce(1)) for codes in lookups),
        )
    else:
        shuffled = validate_flights(feeds.scan(FEED_FLIGHTS), *lookups)
        validated = shuffled.repartition(
            "read_at.file", "read_at.split"
        ).sortWithinPartitions("read_at")
    # monotonically_increasing_id() advances only when evaluated, so rejected rows leave no gaps.
    sequence_id = expr("if(outcome = 'staged', monotonically_increasing_id(), null)")
    return with_split_columns(
        materialize(validated.withColumn("accepted", sequence_id))
    )


def _stage_flights(
    txn: Transaction, delivery: Delivery, landing_df: DataFrame, first_id: int
) -> FlightCounts:
    """Write staged and rejected flights, deriving row positions and ids from per-split offsets to avoid a shuffle."""
    splits, metrics = materialize_with(
        _summarize_splits(landing_df),
        rows=coalesce(F.sum("size"), lit(0)),
        gaps=F.sum("gaps"),
    )
    if metrics["gaps"]:
        raise RuntimeError(
            "The accepted flights of a file split were not numbered consecutively"
        )
    numbering_exprs = (
        "read_at.serial + position_shift as row_position",
        f"accepted + id_shift + {first_id} as flight_id",
    )
    flights = head_rows(
        landing_df.join(splits, SPLIT_COLUMNS).selectExpr("*", *numbering_exprs),
        delivery.row_limit,
    )
    if excluded := delivery.excluded_rows:
        unused_ids = flights.where(
            f"accepted is not null and row_position between {excluded[0]} and {excluded[-1]}"
        )
        gapless_id_expr = (
            f"flight_id - if(row_position > {excluded[-1]}, {unused_ids.count()}, 0)"
        )
        flights = exclude_row_range(flights, excluded).withColumn(
            "flight_id", expr(gapless_id_expr)
        )
        # Rescan the rows, since the per-split samples may all fall within the excluded range.
        invalid_times = flights.where(_has_invalid_time())
    else:
        split_samples = splits.coalesce(1).selectExpr(
            "position_shift", "inline(first_nulled)"
        )
        invalid_times = head_rows(
            split_samples.withColumn(
                "row_position", expr("first_row + position_shift")
            ),
            delivery.row_limit,
        )

    time_metrics = Observation()
    accepted = get_valid_flights(flights).observe(
        time_metrics, expr("count(departure_time) as valid")
    )
    quarantined = rejected_flights(flights).withColumnRenamed("row_position", "row_id")
    staged_count, rejected_count, samples = run_concurrently(
        txn.store.spark,
        lambda: txn.append(STAGED_FLIGHTS, accepted, partition=delivery.source_year),
        lambda: txn.append(
            REJECTED_FLIGHTS, quarantined, partition=delivery.source_year
        ),
        lambda: _sample_invalid_times(invalid_times),
    )
    excluded_count = _count_excluded_rows(delivery, metrics["rows"])
    return FlightCounts(
        metrics["rows"],
        staged_count,
        rejected_count,
        excluded_count,
        staged_count - time_metrics.get["valid"],
        samples,
    )


def _has_invalid_time() -> Column:
    """Return a predicate for landing rows that will be staged with a null departure time."""
    return isnotnull("accepted") & isnull(nullify_invalid_time(col("departure_time")))


def _summarize_splits(landing_df: DataFrame) -> DataFrame:
    """Compute each file split's offsets and first ten distinct invalid times in a single pass."""
    flagged = landing_df.withColumn("nulled", _has_invalid_time())
    partial_aggs = flagged.groupBy(
        *SPLIT_COLUMNS,
        "nulled",
        expr("if(nulled, departure_time, null) as departure_time"),
    ).agg(
        expr("count(*) as rows"),
        expr("min(read_at.serial) as first_row"),
        expr("count(accepted) as ids"),
        expr("min(accepted) as first_id"),
        expr("max(accepted) as last_id"),
    )
    rank = row_number().over(
        Window.partitionBy(*SPLIT_COLUMNS).orderBy(desc("nulled"), "first_row")
    )
    sample = when(
        col("nulled") & (rank <= TIME_SAMPLES), struct("first_row", "departure_time")
    )
    splits = partial_aggs.withColumn("sample", sample).groupBy(*SPLIT_COLUMNS)
    return splits.agg(
        split_index_offset("first_row", size="rows").alias("position_shift"),
        split_index_offset("first_id", size="ids").alias("id_shift"),
        expr("sum(rows) as size"),
        expr("max(last_id) - min(first_id) + 1 - sum(ids) as gaps"),
        expr("collect_list(sample) as first_nulled"),
    )


def _sample_invalid_times(invalid_times: DataFrame) -> list[str | None]:
    """Return the first distinct raw departure times among rows staged with a null time."""
    distinct_times = invalid_times.groupBy("departure_time").agg(
        F.min("row_position").alias("first")
    )
    return [
        row.departure_time for row in distinct_times.orderBy("first").take(TIME_SAMPLES)
    ]


def _count_excluded_rows(delivery: Delivery, rows_read: int) -> int:
    """Count excluded rows from the delivery options rather than as a remainder, so the counts can be reconciled."""
    within_limit = (
        rows_read if delivery.row_limit is None else min(rows_read, delivery.row_limit)
    )
    excluded = delivery.excluded_rows or range(0)
    return (
        rows_read
        - within_limit
        + len(range(max(excluded.start, 0), min(excluded.stop, within_limit)))
    )
