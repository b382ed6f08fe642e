"""Parse CSV cell text into typed values.

Validation and conversion are separate expressions, each kept as small as possible. Spark generates one method for all
cells in a row, and the JVM does not JIT-compile methods over 8,000 bytes, which then run ten times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    expr,
    lit,
    substring_index,
    when,
)

# Tokens that represent a missing value in a feed.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")


def _build_int_range_pattern(limit: int) -> str:
    """Build a regex for 0 to ``limit``: fewer digits, the limit itself, or a lower digit after a common prefix."""
    digits = str(limit)
    lower_patterns = (
        f"{digits[:i]}[0-{int(d) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, d in enumerate(digits)
        if d != "0"
    )
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{digits}|{'|'.join(lower_patterns)})"


_FRACTION = r"(?:\.[0-9]++)?+"
NUMBER = f"[+-]?[0-9]++{_FRACTION}"
# A number whose integer part fits in 32 bits. The first alternative is a fast path for typical short values.
INT = f"(?:[+-]?+[0-9]{{1,9}}+|[+]?{_build_int_range_pattern(2**31 - 1)}|-{_build_int_range_pattern(2**31)}){_FRACTION}"
FLAG = f"{INT}|(?i:true|false)"


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value tokens with null. Matching is case-sensitive and does not trim."""
    return when(~array_contains(expr(f"array{MISSING_TOKENS}"), cell), cell)


def null_if_blank(text: Column) -> Column:
    """Replace blank text and the word ``null`` (case-insensitive) with null. Other text is not trimmed."""
    return when(~text.rlike(r"(?i)\A\s*+(?:null)?\s*+\z"), text)


def is_missing_or_matches(cell: Column, pattern: str) -> Column:
    """Check whether a non-null cell is a missing-value token or fully matches ``pattern``."""
    return cell.rlike(rf"\A(?:{pattern}|{'|'.join(MISSING_TOKENS)})\z")


def to_int(cell: Column) -> Column:
    """Cast a cell that is missing or matches ``INT`` to an integer, truncating toward zero.

    The fraction is stripped from the string, because casting via double would round 0.99999999999999999 to 1.
    """
    return substring_index(null_if_missing(cell), ".", 1).try_cast("int")


def to_flag(cell: Column) -> Column:
    """Convert a cell that is missing or matches ``FLAG`` to a boolean. A number is true unless it truncates to 0."""
    return null_if_missing(cell).rlike(r"\A(?:[+-]?0*+[1-9]|[Tt])")


def cancelled_flag(cancelled: Column) -> Column:
    """Cast the cancellation flag to a boolean, treating null as not cancelled."""
    return coalesce(cancelled.cast("boolean"), lit(False))


def flag_to_int(flag: Column) -> Column:
    """Cast a flag to 1 or 0 so that it can be summed."""
    return flag.cast("int")
