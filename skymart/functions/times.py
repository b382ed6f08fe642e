"""Expressions for time-of-day strings and epoch seconds.

Feeds have no time zones, so timestamps are stored as seconds since 1970-01-01 00:00:00. These are unaffected
by the session time zone and by daylight saving time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    rpad,
    substring,
    unix_date,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

# Number of invalid time values that a load reports as samples.
TIME_SAMPLES = 10

# Accepted time patterns: format only (any two digits per component), range-checked, and fractional seconds.
_TIME_FORMAT_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_VALID_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
ANY_FRACTION = r"(?:\.[0-9]{1,7})?"
MILLISECONDS = r"\.[0-9]{3}"
NO_FRACTION = ""


def is_valid_time(
    text: Column, fraction_pattern: str = ANY_FRACTION, check_range: bool = True
) -> Column:
    """Check that untrimmed text is ``HH:MM:SS`` plus ``fraction_pattern``. Without the range check, 24:00:00 passes."""
    pattern = rf"\A{_VALID_TIME_PATTERN if check_range else _TIME_FORMAT_PATTERN}{fraction_pattern}\z"
    return coalesce(text.rlike(pattern), lit(False))


def nullify_invalid_time(text: Column, check_range: bool = True) -> Column:
    """Return the text if it exactly matches the staging format ``HH:MM:SS``, otherwise null."""
    return when(is_valid_time(text, NO_FRACTION, check_range), text)


def normalize_time_text(text: Column, check_range: bool = True) -> Column:
    """Return the text unchanged if it is ``HH:MM:SS`` with up to seven optional fractional digits, otherwise null."""
    return when(is_valid_time(text, ANY_FRACTION, check_range), text)


def format_time_ms(text: Column) -> Column:
    """Convert a time to the warehouse format ``HH:MM:SS.fff``, padding or truncating the fraction; null if invalid."""
    milliseconds = rpad(substring(text, 10, 3), 3, "0")
    return when(
        is_valid_time(text), concat(substring(text, 1, 8), lit("."), milliseconds)
    )


def to_epoch_seconds(date: Column, time: Column) -> Column:
    """Convert a date and a valid time to epoch seconds, ignoring fractional seconds."""
    hours, minutes, seconds = (
        substring(time, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return unix_date(date).cast("bigint") * DAY + hours * HOUR + minutes * 60 + seconds


def epoch_to_date(epoch_seconds: Column) -> Column:
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def epoch_to_time(epoch_seconds: Column) -> Column:
    """Extract the time of day from epoch seconds as ``HH:MM:SS``."""
    second_of_day = pmod(epoch_seconds, lit(DAY))
    parts = (
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / 60),
        second_of_day % 60,
    )
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))
