"""Stage raw flight files that may span several years, have different headers and contain malformed lines."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract,
    row_number,
    when,
)

from skymart.functions.cells import null_if_missing
from skymart.functions.times import NO_FRACTION, TIME_SAMPLES, is_valid_time
from skymart.operators.conform import CellType, convert_cells, invalid_column_names
from skymart.operators.feeds import CODE, FLIGHT_CELL_TYPES, validate_flights
from skymart.plans.staging.raw_files import bind_lines, parse_file_headers
from skymart.schemas import (
    DELIVERED_FILES,
    FILE_REPORT_TABLES,
    FLIGHT,
    FLIGHT_CSV_LINES,
    NULLED_TIMES,
    REJECTED_LINES,
    STAGED_AIRLINES,
    STAGED_AIRPORTS,
    STAGED_FLIGHTS,
)
from skymart.session import run_concurrently
from skymart.sources.catalog import Source, Target, open_tables, open_working_copy
from skymart.sources.csv import scan_lines
from skymart.sources.scratch import materialize
from skymart.sources.tables import Tables

log = logging.getLogger(__name__)

# Staged flights with lineage columns (source file and line) and the raw departure time if it was invalid.
TRACED_FLIGHTS = dataclasses.replace(
    STAGED_FLIGHTS,
    schema=f"{STAGED_FLIGHTS.schema}, file_name string, line_no bigint, nulled_time string",
)

# The lookups are already staged, so codes found in them need no further type validation.
_CELLS = {
    name: CellType(null_if_missing) if cell_type is CODE else cell_type
    for name, cell_type in FLIGHT_CELL_TYPES.items()
}


class AlreadyStagedError(ValueError):
    """Raised when the target already has flights for an incoming year and ``replace`` is not set."""


def _with_year_and_ids(layouts: DataFrame) -> DataFrame:
    """Add each file's source year and id offset, reserving one id per line number so numbering needs no shuffle."""
    with_year = layouts.withColumn(
        "source_year", regexp_extract("file_name", r"\A([0-9]+)/", 1).try_cast("int")
    )
    id_count = col("last_no") - col("header_no")
    return with_year.withColumn(
        "ids_used",
        F.sum(id_count).over(Window.partitionBy("source_year").orderBy("file_name"))
        - id_count,
    )


def _classify_lines(lines: DataFrame, layouts: DataFrame, lookups: Tables) -> DataFrame:
    """Parse each data line and assign its ``outcome``. Raw text is retained only for rejected lines."""
    airlines = lookups.scan(STAGED_AIRLINES)
    airports = lookups.scan(STAGED_AIRPORTS)
    validated = validate_flights(bind_lines(lines, layouts), airlines, airports, _CELLS)
    outcome = "case when not accepted then 'refused_file' when fault is not null then 'malformed' else outcome end"
    return validated.withColumn("outcome", expr(outcome)).selectExpr(
        *("source_year", "file_name", "line_no", "outcome", *FLIGHT.columns),
        "ids_used + (line_no - header_no) as flight_id",
        "if(outcome = 'staged', null, line) as line",
        "coalesce(nullif(missing_columns, ''), fault, nullif(unknown_codes, '')) as reason",
    )


def _summarize_invalid_times(staged: DataFrame) -> DataFrame:
    """Count the invalid times set to null in each year, and sample the first distinct values."""
    value_counts = staged.where("nulled_time is not null").groupBy(
        "source_year", "nulled_time"
    )
    value_counts = materialize(
        value_counts.agg(F.min("flight_id").alias("first"), count("*").alias("lines"))
    )
    rank = row_number().over(Window.partitionBy("source_year").orderBy("first"))
    earliest = (
        value_counts.withColumn("place", rank)
        .where(col("place") <= TIME_SAMPLES)
        .groupBy("source_year")
    )
    samples = earliest.agg(
        expr(
            "sort_array(collect_list(struct(first, nulled_time))).nulled_time as samples"
        )
    )
    return (
        value_counts.groupBy("source_year")
        .agg(F.sum("lines").alias("invalid_times"))
        .join(samples, "source_year")
    )


def stage_lines(
    lines: DataFrame, lookups: Tables, target: Target, replace: bool = False
) -> DataFrame:
    """Stage lines from files named ``<source year>/<name>`` and return their outcomes, read back from the target.

    Each non-empty data line gets the first ``outcome`` that applies: ``refused_file`` if the header is missing a
    column, ``malformed`` for bad quoting or extra cells, ``unknown_code``, ``bad_value``, otherwise ``staged``.
    A file without a year matches no lookups, so its codes are unknown. Invalid times are set to null, with the raw
    value retained in ``nulled_time``.

    Writes ``staged_flights``, ``rejected_lines``, ``delivered_files`` and ``nulled_times`` to ``target``, plus the
    lookups if it has none. Nothing is committed unless the staged and rejected counts reconcile with the lines read.
    Raises ``AlreadyStagedError`` if a year already has staged flights, unless ``replace`` is set.
    """
    spark = lines.sparkSession
    layouts = materialize(_with_year_and_ids(parse_file_headers(lines)))
    lines_per_year = dict(layouts.groupBy("source_year").sum("data_lines").collect())
    year = col("source_year")
    year_filter = year.isin([*lines_per_year]) | (
        year.isNull() & lit(None in lines_per_year)
    )

    staging = open_working_copy(
        spark, lookups, [STAGED_AIRLINES, STAGED_AIRPORTS], target
    )
    if (
        not replace
        and staging.has(STAGED_FLIGHTS)
        and (existing_row := staging.scan(STAGED_FLIGHTS).where(year_filter).first())
    ):
        raise AlreadyStagedError(
            f"Flights of {existing_row.source_year} are staged already"
        )

    classified = materialize(_classify_lines(lines, layouts, lookups))
    time = col("departure_time")
    staged = classified.where("outcome = 'staged'").withColumn(
        "nulled_time", when(~is_valid_time(time, NO_FRACTION), time)
    )
    rejected = classified.where("outcome != 'staged'").withColumn(
        "reason", coalesce("reason", invalid_column_names(_CELLS))
    )

    with staging.change() as txn:
        for table in (STAGED_FLIGHTS, *FILE_REPORT_TABLES):
            txn.clear_partitions(table, lines_per_year)
        staged_count, rejected_count, *_ = run_concurrently(
            spark,
            lambda: txn.append(TRACED_FLIGHTS, convert_cells(staged, _CELLS)),
            lambda: txn.append(REJECTED_LINES, rejected),
            lambda: txn.append(DELIVERED_FILES, layouts),
            lambda: txn.append(NULLED_TIMES, _summarize_invalid_times(staged)),
        )
        summary = f"{sum(lines_per_year.values())} lines read, {staged_count} staged, {rejected_count} rejected"
        if sum(lines_per_year.values()) != staged_count + rejected_count:
            raise RuntimeError(f"Lines are unaccounted for: {summary}")
    log.info(summary)

    flights, rejected_lines = (
        staging.scan(table).where(year_filter)
        for table in (TRACED_FLIGHTS, REJECTED_LINES)
    )
    flights = flights.selectExpr(
        "file_name", "line_no", "'staged' as outcome", "nulled_time"
    )
    return flights.unionByName(
        rejected_lines.select("file_name", "line_no", "outcome"),
        allowMissingColumns=True,
    )


def stage_csv_folder(
    spark: SparkSession,
    folder: str,
    lookups: Source,
    target: Target,
    replace: bool = False,
) -> DataFrame:
    """Run ``stage_lines`` on the files in ``folder``, which is named for a source year or has a subfolder per year."""
    relative_path = expr(
        "url_decode(replace(substring_index(file_name, '/', -2), '+', '%2B'))"
    )
    lines = scan_lines(spark, f"{folder.rstrip('/')}/*").withColumn(
        "file_name", relative_path
    )
    return stage_lines(lines, open_tables(spark, lookups), target, replace)


def stage_raw_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Stage ``flight_csv_lines`` using the staged lookups, and return each line's outcome and any nulled time."""
    tables = open_tables(spark, source)
    return stage_lines(tables.scan(FLIGHT_CSV_LINES), tables, target)
