"""Parse flight files that may have different headers and malformed lines.

The input is ``flight_csv_lines``, which ``skymart.sources.csv.scan_lines`` builds from the raw files. Each line is
joined to its file's layout, so a single large file is parsed with the same parallelism as any other data of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    size,
    transform,
)

from skymart.functions.cells import null_if_missing
from skymart.functions.csv_lines import count_cells, split_line
from skymart.schemas import FLIGHT, FLIGHT_CSV_LINES
from skymart.session import run_concurrently
from skymart.sources.catalog import Source, Target, open_target, scan_table
from skymart.sources.scratch import materialize

REQUIRED_HEADERS = [column.upper() for column in FLIGHT.columns]


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into one layout row. ``places`` holds each required column's index, or -1 if missing."""
    files = lines.groupBy("file_name").agg(
        expr("min(struct(line_no, line)) as header"),
        expr("count_if(line != '') as filled_lines"),
        expr("max(line_no) as last_no"),
    )
    header = nullif(col("header.line"), lit(""))
    files = files.withColumn("names", coalesce(split_line(header), array()))
    required = lit(REQUIRED_HEADERS)
    missing = array_except(required, "names")
    return files.select(
        "file_name",
        (size(missing) == 0).alias("accepted"),
        array_join(missing, ",").alias("missing_columns"),
        (size("names") - size(array_intersect(required, "names"))).alias(
            "extra_columns"
        ),
        expr("filled_lines - if(header.line = '', 0, 1) as data_lines"),
        col("header.line_no").alias("header_no"),
        "last_no",
        size("names").alias("width"),
        transform(
            required, lambda name: (array_position("names", name) - 1).cast("int")
        ).alias("places"),
    )


def bind_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join non-empty data lines to their file layouts and parse the 13 columns. ``fault`` holds any parse error."""
    data_lines = lines.join(layouts, "file_name").where(
        "line_no > header_no and line != ''"
    )
    data_lines = data_lines.withColumns(
        {"cell_count": count_cells(col("line")), "cells": split_line(col("line"))}
    )
    parse_error = expr(
        "case when cell_count is null then 'bad_quoting' when cell_count > width then 'too_many_cells' end"
    )
    columns = {
        name: null_if_missing(expr(f"get(cells, places[{index}])"))
        for index, name in enumerate(FLIGHT.columns)
    }
    return data_lines.withColumns({**columns, "fault": parse_error}).drop(
        "cell_count", "cells"
    )


def check_csv_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each flight file has the 13 required columns, without loading it."""
    layouts = parse_file_headers(scan_table(spark, source, FLIGHT_CSV_LINES))
    return layouts.select(
        "file_name", "accepted", "missing_columns", "extra_columns", "data_lines"
    )


def parse_flight_csv(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse each line into the 13 flight columns using its file's header. Short lines are padded with nulls.

    Writes ``refused_files`` (with each file's missing columns) and ``malformed_lines`` (bad quoting or more cells
    than the header) to ``target``.
    """
    lines = scan_table(spark, source, FLIGHT_CSV_LINES)
    layouts = materialize(parse_file_headers(lines))
    parsed = bind_lines(lines, layouts.where("accepted"))

    rejected_files = layouts.where("not accepted").select(
        "file_name", "missing_columns", "data_lines"
    )
    malformed = parsed.where("fault is not null").select(
        "file_name", "line_no", "line", "fault"
    )
    store = open_target(spark, target)
    run_concurrently(
        spark,
        lambda: store.save("refused_files", rejected_files),
        lambda: store.save("malformed_lines", malformed),
    )
    return parsed.where("fault is null").select("file_name", "line_no", *FLIGHT.columns)
