"""Unit tests for column expressions. The malformed input values are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit, struct, when

from skymart.functions import cells, dates, times
from skymart.functions.csv_lines import count_cells, split_line
from skymart.operators.conform import FLAG, INTEGER, bounded_text
from skymart.sources.tables import create_report_df


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_report_df(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def conform_values(spark, cell_type, values) -> list:
    """Return each value converted to the given type, or its error code if validation fails."""

    def validate_and_convert(cell):
        return struct(
            when(~cell_type.fits(cell), cell_type.fault(cell)), cell_type.convert(cell)
        )

    return [
        error_code or value
        for error_code, value in evaluate(spark, validate_and_convert, values)
    ]


@pytest.mark.parametrize(
    ("text", "staging_shape", "shape", "milliseconds"),
    [
        ("08:15:30", "08:15:30", "08:15:30", "08:15:30.000"),
        ("08:15:30.5", None, "08:15:30.5", "08:15:30.500"),
        ("08:15:30.1239999", None, "08:15:30.1239999", "08:15:30.123"),
        ("24:00:00", "24:00:00", "24:00:00", None),
        *(
            (text, None, None, None)
            for text in (
                "08:15:30.12345678",
                "8:15:30",
                " 08:15:30",
                "08:15:30\n",
                "",
                None,
            )
        ),
    ],
)
def test_time_validation_and_formatting(
    spark, text, staging_shape, shape, milliseconds
):
    def build_time_formats(time):
        validated_times = times.nullify_invalid_time(
            time, False
        ), times.normalize_time_text(time, False)
        return array(
            *validated_times,
            times.format_time_ms(time),
            times.format_time_ms(times.format_time_ms(time)),
        )

    assert evaluate(spark, build_time_formats, [text]) == [
        [staging_shape, shape, milliseconds, milliseconds]
    ]


def test_null_if_blank_and_null_if_missing_match_different_values(spark):
    values = ["", " ", " NuLl\t", "NA", "null", " x "]
    assert evaluate(spark, cells.null_if_blank, values) == [
        None,
        None,
        None,
        "NA",
        None,
        " x ",
    ]
    assert evaluate(spark, cells.null_if_missing, values) == [
        None,
        " ",
        " NuLl\t",
        None,
        None,
        " x ",
    ]


def test_numbers_truncate_toward_zero(spark):
    expected = {
        "12.0": 12,
        "-12.9": -12,
        "+7": 7,
        "-0.5": 0,
        "0." + "9" * 30: 0,
        "0" * 30 + "5": 5,
        "NA": None,
    }
    assert conform_values(spark, INTEGER, expected) == list(expected.values())
    invalid_values = ["12.", ".5", "1e3", " 1", "1\n", "1,204", "١٢", "-"]
    assert set(conform_values(spark, INTEGER, invalid_values)) == {"not_a_number"}


def test_numbers_must_fit_32_bits(spark):
    offsets = [digit * 10**power for power in range(11) for digit in range(-9, 10)]
    numbers = [sign * (2**31 + offset) for sign in (1, -1) for offset in offsets]
    expected = [
        number if -(2**31) <= number < 2**31 else "out_of_range" for number in numbers
    ]
    assert (
        conform_values(spark, INTEGER, [f"{number:+014}.99" for number in numbers])
        == expected
    )
    assert conform_values(spark, INTEGER, map(str, numbers)) == expected


def test_boolean_flag_parsing(spark):
    expected = {"0": False, "-00.9": False, "1.0": True, "-2": True, "010": True}
    expected |= {"tRuE": True, "False": False, "": None}
    assert conform_values(spark, FLAG, expected) == list(expected.values())
    assert set(
        conform_values(spark, FLAG, ["Y", "t", " true", "falſe", "4294967296"])
    ) == {"not_a_flag"}


def test_text_length_is_measured_in_code_points(spark):
    assert conform_values(spark, bounded_text(10), ["𝔸" * 10, "x" * 11, None]) == [
        "𝔸" * 10,
        "too_long",
        None,
    ]


@pytest.mark.parametrize(
    ("parts", "key", "real"),
    [
        ((2023, 1, 5), 20230105, date(2023, 1, 5)),
        ((2024, 2, 29), 20240229, date(2024, 2, 29)),
        ((1900, 2, 29), 19000229, None),
        ((2023, 4, 31), 20230431, None),
        ((0, 0, 0), 0, None),
        ((2023, None, 1), None, None),
        ((2023, 1, 100), None, None),
        ((2**31 - 1, 1, -(2**31)), None, None),
    ],
)
def test_date_key_and_calendar_date_from_parts(spark, parts, key, real):
    df = create_report_df(
        spark,
        [dict(zip(("year", "month", "day"), parts))],
        "year int, month int, day int",
    )
    assert tuple(df.select(dates.date_key(), dates.try_make_date()).first()) == (
        key,
        real,
    )


def test_epoch_seconds_round_trip_to_date_and_time(spark):
    def round_trip(day):
        epoch_seconds = times.to_epoch_seconds(day, lit("23:05:09.999"))
        return struct(
            times.epoch_to_date(epoch_seconds), times.epoch_to_time(epoch_seconds)
        )

    days = [date(1, 1, 1), date(1969, 12, 31), date(2023, 3, 26), date(9999, 12, 31)]
    assert evaluate(spark, round_trip, days, "date") == [
        (day, "23:05:09") for day in days
    ]


def test_split_line_round_trips_csv_writer_output(spark):
    rng = Random(0)
    rows = [
        ["".join(rng.choices('a," \\', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert evaluate(spark, split_line, buffer.getvalue().splitlines()) == rows
    assert set(evaluate(spark, count_cells, buffer.getvalue().splitlines())) == {3}


def test_split_line_returns_null_for_malformed_quoting(spark):
    assert (
        evaluate(spark, split_line, ['"', 'a"b', '"a"b', '"a" ,b', 'a,"b', '"a""'])
        == [None] * 6
    )
