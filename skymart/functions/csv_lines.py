"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs bad quoting. These expressions detect malformed lines so that
they can be quarantined instead of being loaded with misaligned columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# A cell is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers keep
# matching linear-time and avoid a JVM stack overflow on long lines.
_CELL_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'


def split_line(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if malformed. Most lines have no quotes and take a fast path."""
    return when(~line.contains('"'), split(line, ",")).otherwise(
        transform(_split_raw_cells(line), _unquote)
    )


def count_cells(line: Column) -> Column:
    """Count the cells ``split_line`` would return, without building the array for lines that have no quotes."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(","), lit("")))
    return when(~line.contains('"'), comma_count + 1).otherwise(
        array_size(_split_raw_cells(line))
    )


def _split_raw_cells(line: Column) -> Column:
    is_well_formed = line.rlike(rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z")
    return when(
        is_well_formed,
        regexp_extract_all(concat(lit(","), line), lit(f",({_CELL_PATTERN})"), 1),
    )


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
