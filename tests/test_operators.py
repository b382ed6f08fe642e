"""Test the block-wise operators against simple single-node reference implementations."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import count, count_if, expr

from skymart.operators.checks import (
    MissingColumnsError,
    check_unique_key,
    project_columns,
)
from skymart.operators.numbering import assign_row_ids, with_previous_row
from skymart.operators.timelines import merge_periods, trailing_sums
from skymart.plans.warehouse.layout import flag_out_of_order
from skymart.schemas import FACT_FOREIGN_KEYS
from skymart.sources.tables import create_report_df
from tests.support import collect_sorted_rows


def create_df(spark, schema: str, rows):
    columns = [field.split()[0] for field in schema.split(",")]
    return create_report_df(spark, [dict(zip(columns, row)) for row in rows], schema)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_ids_are_consecutive_regardless_of_input_ids_and_partitioning(
    spark, partitions
):
    rng = Random(0)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-3, 3),
        *range(65_530, 65_540),
        *(rng.getrandbits(62) for _ in range(50)),
    }
    df = create_df(
        spark, "team int, id bigint", [(team, id) for team in (1, 2) for id in ids]
    ).repartition(partitions)
    expected = [
        (team, id, row_number)
        for team in (1, 2)
        for row_number, id in enumerate(sorted(ids), 10)
    ]
    assert (
        collect_sorted_rows(assign_row_ids(df, "place", ["id"], ["team"], start=10))
        == expected
    )


def test_row_ids_for_single_large_group(spark):
    numbered_df = assign_row_ids(spark.range(0, 900_000, 3), "place", ["id"], start=0)
    assert numbered_df.agg(count("*"), count_if(expr("place * 3 = id"))).first() == (
        300_000,
        300_000,
    )


def test_with_previous_row_handles_empty_blocks_and_null_values(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 9, None),
        ("a", 95, "y"),
        ("a", 96, "z"),
        ("b", 95, "w"),
    ]
    lagged_df = with_previous_row(
        create_df(spark, "k string, t int, v string", rows),
        ["k"],
        "t",
        expr("t div 10"),
        ["v"],
    )
    assert collect_sorted_rows(
        lagged_df.selectExpr("k", "place", "previous.t", "previous.v")
    ) == [
        ("a", 1, None, None),
        ("a", 2, 1, "x"),
        ("a", 3, 9, None),
        ("a", 4, 95, "y"),
        ("b", 1, None, None),
    ]


@pytest.mark.parametrize("seconds", [1800, 200_000])
def test_trailing_sums_span_day_boundaries(spark, seconds):
    timestamps = sorted(
        {
            day * 86_400 + offset
            for day in range(-2, 4)
            for offset in (-1801, -1800, -1, 0, 1, 1799, 1800)
        }
    )
    df = create_df(
        spark, "k int, moment bigint, n bigint", [(1, ts, 1) for ts in timestamps]
    )
    expected = [
        (1, ts, sum(1 <= ts - other_ts <= seconds for other_ts in timestamps))
        for ts in timestamps
    ]
    assert collect_sorted_rows(trailing_sums(df, ["k"], ["n"], seconds)) == expected


def test_periods_merge_when_nested_or_within_max_gap(spark):
    periods = [
        (1, 0, 100, 1),
        (1, 10, 20, 1),
        (1, 105, 105, 1),
        (1, 111, 120, 1),
        (2, 50, 50, 1),
    ]
    df = create_df(spark, "k int, first_moment int, last_moment int, n int", periods)
    assert collect_sorted_rows(merge_periods(df, ["k"], ["n"], 5)) == [
        (1, 0, 105, 3),
        (1, 111, 120, 1),
        (2, 50, 50, 1),
    ]


def test_flags_out_of_order_rows_within_and_across_blocks(spark):
    key_exprs = (f"if(id in (7, 65536), 0, id) as {key}" for key in FACT_FOREIGN_KEYS)
    flagged_df = flag_out_of_order(
        spark.range(70_000).selectExpr("1 as file", "id as row_index", *key_exprs)
    )
    assert flagged_df.count() == 70_000
    assert collect_sorted_rows(flagged_df.where("out_of_order"), "row_index") == [
        (7,),
        (65_536,),
    ]


def test_check_unique_key_classifies_violations(spark):
    rows = [
        ("ok", "a"),
        ("twice", None),
        ("twice", None),
        ("split", "a"),
        ("split", None),
        (None, "a"),
    ]
    assert collect_sorted_rows(
        check_unique_key(create_df(spark, "code string, name string", rows), ["code"])
    ) == [
        (None, "missing", 1, 1),
        ("split", "conflict", 2, 2),
        ("twice", "repeat", 2, 1),
    ]


def test_project_columns_resolves_by_name_and_reports_all_missing_columns(spark):
    df = create_df(spark, "EXTRA int, B int, a int", [(0, 2, 1)])
    assert project_columns(df, ["a", "b"]).first().asDict() == {"a": 1, "b": 2}
    with pytest.raises(MissingColumnsError, match="lacks c, d"):
        project_columns(df, ["a", "c", "d"])
