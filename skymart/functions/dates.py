"""Expressions for dates stored as year, month and day integers.

Deliveries contain invalid dates such as 31 April. The warehouse keeps them, so a date key only requires
components that fit ``yyyymmdd``. Date arithmetic requires a valid calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    last_day,
    lit,
    make_date,
    month,
    when,
    year,
)


def date_key(
    year_col: str = "year", month_col: str = "month", day_col: str = "day"
) -> Column:
    """Build a ``yyyymmdd`` key with no calendar check; null unless the year is 0-9999 and month and day are 0-99."""
    y = col(year_col)
    m = col(month_col)
    d = col(day_col)
    in_range = y.between(0, 9999) & m.between(0, 99) & d.between(0, 99)
    return when(in_range, (y * 10000 + m * 100 + d).cast("bigint"))


def try_make_date(
    year_col: str = "year", month_col: str = "month", day_col: str = "day"
) -> Column:
    """Return a Gregorian date in years 1-9999, or null if invalid. Unlike ``make_date``, never raises in ANSI mode."""
    y = col(year_col)
    m = col(month_col)
    d = col(day_col)
    month_start = make_date(
        when(y.between(1, 9999), y), when(m.between(1, 12), m), lit(1)
    )
    return when(
        d.between(1, dayofmonth(last_day(month_start))), date_add(month_start, d - 1)
    )


def month_key(date: Column) -> Column:
    """Build a ``yyyymm`` key for partitioning tables by month."""
    return year(date) * 100 + month(date)
