"""Apply the loader's rules individually to feeds that are already in a table.

Use these to diagnose rows dropped from a delivery: which rule dropped them, and which rows remain after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trim

from skymart.functions.cells import null_if_missing
from skymart.functions.text import ascii_upper
from skymart.operators.checks import union_with_label
from skymart.operators.conform import conform_types, list_invalid_cells
from skymart.operators.feeds import (
    FLIGHT_CELL_TYPES,
    exclude_row_range,
    clean_lookup_feeds,
    head_rows,
)
from skymart.operators.numbering import assign_row_ids
from skymart.schemas import FEED_FLIGHTS, FLIGHT
from skymart.session import run_concurrently
from skymart.sources.catalog import Source, Target, open_tables, open_target, scan_table

ROW_KEY = ["source_year", "row_id"]

# The default row limit per year, and the eleven row positions excluded by default.
ROW_LIMIT = 1_450_000
EXCLUDED_ROWS = range(218_995, 219_006)


def with_row_positions(feed: DataFrame) -> DataFrame:
    """Add ``row_position``, each row's zero-based index within its year. Unlike ``row_id``, it has no gaps."""
    return assign_row_ids(feed, "row_position", ["row_id"], ["source_year"], start=0)


def feed_row_window(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    row_limit: int | None = ROW_LIMIT,
    excluded_rows: range | None = EXCLUDED_ROWS,
) -> DataFrame:
    """Write each year's first ``row_limit`` feed rows, except ``excluded_rows``, and return their positions."""
    indexed = with_row_positions(scan_table(spark, source, FEED_FLIGHTS))
    filtered = exclude_row_range(head_rows(indexed, row_limit), excluded_rows)
    return (
        open_target(spark, target)
        .save(FEED_FLIGHTS.name, filtered, "source_year")
        .select(*ROW_KEY, "row_position")
    )


def flight_type_rejects(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """List every feed value that is invalid for its staging column, with the reason.

    Writes valid rows to ``typed_flights`` and invalid rows, unchanged, to ``misfit_flights``, both in
    ``target``.
    """
    typed, rejected = conform_types(
        scan_table(spark, source, FEED_FLIGHTS), FLIGHT_CELL_TYPES
    )
    store = open_target(spark, target)
    _, quarantined = run_concurrently(
        spark,
        lambda: store.save("typed_flights", typed, "source_year"),
        lambda: store.save("misfit_flights", rejected, "source_year"),
    )
    return list_invalid_cells(quarantined, FLIGHT_CELL_TYPES, ROW_KEY)


def feed_unknown_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List the unknown codes the loader would reject, with any known code they match when trimmed and upper-cased."""
    feeds = open_tables(spark, source)
    roles = "'airline', airline, 'origin', origin_airport, 'destination', destination_airport"
    unpivoted = feeds.scan(FEED_FLIGHTS).selectExpr(
        *ROW_KEY, f"stack(3, {roles}) as (role, cell)"
    )
    code_counts = unpivoted.groupBy(
        "source_year", "role", null_if_missing(col("cell")).alias("code")
    ).agg(count("*").alias("flights"), F.min("row_id").alias("first_row_id"))

    airlines, airports = (
        lookup.selectExpr("source_year", "iata_code as code")
        for lookup in clean_lookup_feeds(feeds)
    )
    known_codes = union_with_label(
        "role", {"airline": airlines, "origin": airports, "destination": airports}
    ).distinct()
    unknown_codes = code_counts.join(
        known_codes, ["source_year", "role", "code"], "left_anti"
    )
    candidates = known_codes.selectExpr(
        "source_year", "role", "code as tidied", "code as likely_code"
    )
    normalized = unknown_codes.withColumn("tidied", ascii_upper(trim("code")))
    return normalized.join(candidates, ["source_year", "role", "tidied"], "left").drop(
        "tidied"
    )


def feed_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each feed column by year: missing and distinct counts, value lengths and the most frequent value.

    A sharp change in one of these between deliveries usually means the supplier changed a format.
    """
    unpivoted = scan_table(spark, source, FEED_FLIGHTS).unpivot(
        "source_year", FLIGHT.columns, "column_name", "cell"
    )
    value_counts = unpivoted.groupBy("source_year", "column_name", "cell").agg(
        count("*").alias("uses")
    )
    value_counts = value_counts.withColumn("value", null_if_missing(col("cell")))
    return value_counts.groupBy("source_year", "column_name").agg(
        expr("sum(uses) as row_count"),
        expr("sum(if(value is null, uses, 0)) as missing_cells"),
        expr("count(value) as distinct_values"),
        expr("min(length(value)) as min_length"),
        expr("max(length(value)) as max_length"),
        expr(
            "min_by(value, struct(-uses, value)) filter (where value is not null) as top_value"
        ),
        expr("max(uses) filter (where value is not null) as top_count"),
    )
