"""Streaming versions of the staging and warehouse loads, using the same rules as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, when

from skymart.functions.measures import group_count, group_sum, has_multiple_values
from skymart.operators.checks import union_with_label
from skymart.operators.feeds import (
    get_valid_flights,
    validate_flights,
    clean_lookup_feeds,
    rejected_flights,
)
from skymart.operators.grouping import summarize
from skymart.operators.star import StarSchema
from skymart.plans.warehouse.dimensions import LOOKUP_BY_DIMENSION, load_dimensions
from skymart.plans.warehouse.facts import append_or_quarantine
from skymart.schemas import (
    DIM_DATE,
    DIMENSIONS,
    FEED_FLIGHTS,
    REJECTED_FLIGHTS,
    SKIPPED_FLIGHTS,
    STAGED_FLIGHTS,
    WAREHOUSE,
)
from skymart.session import run_concurrently
from skymart.sources.catalog import (
    Source,
    Target,
    open_tables,
    open_target,
    open_working_copy,
)
from skymart.sources.store import Transaction, Store
from skymart.sources.tables import DataFrameSource, Tables
from skymart.streaming.jobs import StreamJob
from skymart.streaming.replay import replay

FLIGHTS_SKIPPED_KEY = "stream/flights_skipped"


def stage_flights_job(lookups: Tables) -> StreamJob:
    """Cast and stage valid feed rows with ``row_id`` as ``flight_id``; write raw rejects to ``rejected_flights``."""

    def write(txn: Transaction, feed_df: DataFrame) -> None:
        validated_df = validate_flights(feed_df, *clean_lookup_feeds(lookups))
        accepted_df = get_valid_flights(validated_df).withColumnRenamed(
            "row_id", "flight_id"
        )
        run_concurrently(
            txn.store.spark,
            lambda: txn.append(STAGED_FLIGHTS, accepted_df),
            lambda: txn.append(REJECTED_FLIGHTS, rejected_flights(validated_df)),
        )

    return StreamJob(
        "stage_flights", FEED_FLIGHTS, [STAGED_FLIGHTS, REJECTED_FLIGHTS], write
    )


def stream_stage_flights(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate the feed as a stream and return each row's outcome and staged departure time from both output tables."""
    feeds = open_tables(spark, source)
    store, _ = replay(stage_flights_job(feeds), feeds, open_target(spark, target))
    staged_df = store.scan(STAGED_FLIGHTS)
    staged_df = staged_df.selectExpr(
        "source_year", "flight_id as row_id", "'staged' as outcome", "departure_time"
    )
    rejected_df = store.scan(REJECTED_FLIGHTS).select(
        "source_year", "row_id", "outcome"
    )
    return staged_df.unionByName(rejected_df, allowMissingColumns=True)


def fact_load_job() -> StreamJob:
    """Load staged flights into the fact table. Rows that fail dimension lookup are counted and quarantined for replay."""

    def write(txn: Transaction, flights_df: DataFrame) -> None:
        warehouse = txn.store
        load_dimensions(
            DataFrameSource(staged_flights=flights_df), warehouse, [DIM_DATE]
        )
        _, skipped_count = append_or_quarantine(txn, flights_df)
        txn.mark(
            FLIGHTS_SKIPPED_KEY,
            warehouse.marks.get(FLIGHTS_SKIPPED_KEY, 0) + skipped_count,
        )

    return StreamJob("fact_load", STAGED_FLIGHTS, [*WAREHOUSE, SKIPPED_FLIGHTS], write)


def seed_dimensions(spark: SparkSession, source: Tables, target: Target) -> Store:
    """Return a warehouse for ``fact_load_job``, seeded from the dimensions and staged lookup tables in ``source``."""
    warehouse = open_working_copy(spark, source, DIMENSIONS, target)
    for dimension in DIMENSIONS:
        if source.has(dimension) and warehouse.scan(dimension).isEmpty():
            warehouse.append(dimension, source.scan(dimension))
    load_dimensions(
        source,
        warehouse,
        [
            dimension
            for dimension, lookup in LOOKUP_BY_DIMENSION.items()
            if source.has(lookup)
        ],
    )
    return warehouse


def stream_fact_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stream staged flights into an empty fact table and return totals by date and origin.

    ``date_members`` counts the date dimension rows for each date. It is 1 unless the date is duplicated or missing.
    """
    tables = open_tables(spark, source)
    warehouse, _ = replay(
        fact_load_job(), tables, seed_dimensions(spark, tables, target)
    )

    totals_df = StarSchema.open(spark, warehouse).summarize(
        ["date_key", "origin_code"],
        flights=group_count(),
        cancelled=group_count("cancelled_flag"),
        total_departure_delay=group_sum("departure_delay"),
    )
    date_counts_df = summarize(
        warehouse.scan(DIM_DATE), ["date_key"], date_members=group_count()
    )
    return totals_df.join(date_counts_df, "date_key", "left").fillna(
        {"date_members": 0}
    )


def deduplicate_flights_job() -> StreamJob:
    """Deduplicate flights that a source resends under a new ID, no matter how late the duplicate arrives.

    Rows missing a tail number or departure time may be distinct flights even when identical, so they pass through
    without being tracked in state.

    ``dropDuplicates`` would shuffle every duplicate of a flight to one task, whereas an aggregation combines them
    map-side. A flight is new if and only if its first and last occurrences are in the same batch.
    """

    def transform(flights_df: DataFrame) -> DataFrame:
        is_identifiable = expr("tail_number is not null and departure_time is not null")
        dedup_keys = [column for column in flights_df.columns if column != "flight_id"]
        grouped = (
            flights_df.where(is_identifiable)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*dedup_keys)
        )
        new_df = grouped.agg(
            F.min("flight_id").alias("flight_id"),
            has_multiple_values("batch_time").alias("seen"),
        ).where("not seen")
        return new_df.drop("seen").unionByName(flights_df.where(~is_identifiable))

    def write(txn: Transaction, deduplicated_df: DataFrame) -> None:
        txn.append(STAGED_FLIGHTS, deduplicated_df)

    return StreamJob(
        "drop_resent", STAGED_FLIGHTS, [STAGED_FLIGHTS], write, transform, "update"
    )


def stream_drop_resent_flights(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Deduplicate staged flights as a stream and return input and output row counts by year, airline and origin."""
    store, received_df = replay(
        deduplicate_flights_job(),
        open_tables(spark, source),
        open_target(spark, target),
    )
    combined_df = union_with_label(
        "side", {"received": received_df, "passed": store.scan(STAGED_FLIGHTS)}
    )
    is_output = col("side") == "passed"
    return summarize(
        combined_df,
        ["source_year", "airline", "origin_airport"],
        received=group_count(~is_output),
        passed=group_count(is_output),
        passed_distance=group_sum(when(is_output, col("distance"))),
    )
