"""Measures that support partial aggregation.

Each measure is a set of sums and counts plus a formula over them. These are additive, so facts can be
pre-aggregated on their integer keys and then re-aggregated exactly by name, into subtotals or with later batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    try_divide,
)

from skymart.functions.cells import flag_to_int

# Minimum delay at which a flight counts as late.
LATE_THRESHOLD_MINUTES = 15


def is_late(delay_col: str) -> Column:
    """Check whether the delay meets the late threshold. A null delay is not late."""
    return coalesce(col(delay_col) >= LATE_THRESHOLD_MINUTES, lit(False))


def truncated_mean(total: Column, count: Column) -> Column:
    """Return the mean truncated toward zero (-3.5 becomes -3), or null if the count is zero."""
    return call_function("div", total, nullif(count, lit(0))).cast("int")


def percentage(part: Column, whole: Column) -> Column:
    return try_divide(part * 100.0, whole)


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group's values differ. Variance is unreliable: merging partial aggregates adds rounding error."""
    return F.min(column) < F.max(column)


@dataclass(frozen=True)
class Measure:
    """A measure defined by additive aggregates (``parts``) and a ``formula`` applied to their totals."""

    parts: tuple[Column, ...]
    formula: Callable[..., Column] = lambda total: total

    def aggregate(self) -> Column:
        """Compute the measure in a single aggregation."""
        return self.formula(*self.parts)


def group_count(condition: Column | str | None = None) -> Measure:
    """Count all rows, or only those matching ``condition``."""
    return Measure((F.count(lit(1)) if condition is None else count_if(condition),))


def group_sum(column: Column | str) -> Measure:
    """Compute the 64-bit sum of the non-null values, or null if there are none."""
    return Measure((F.sum(column),))


def group_mean(column: Column | str) -> Measure:
    """Average the non-null values without truncation."""
    return Measure((F.sum(column), F.count(column)), try_divide)


def group_int_avg(column: Column | str, exact: bool = False) -> Measure:
    """Average the non-null integers, truncating toward zero unless ``exact`` is set."""
    return (
        group_mean(column)
        if exact
        else Measure((F.sum(column), F.count(column)), truncated_mean)
    )


def group_flag_rate(flag_col: str) -> Measure:
    """Compute the percentage (0 to 100) of rows with the flag set. A null flag counts as false."""
    return Measure(
        (F.sum(coalesce(flag_to_int(col(flag_col)), lit(0))), F.count(lit(1))),
        percentage,
    )
