"""Trailing windows and sessionization over a ``moment`` column, in seconds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, floor, lit, sequence

from skymart.functions.times import DAY


def trailing_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    values: Sequence[str] | Mapping[str, Column],
    lookback: int,
) -> DataFrame:
    """Replace each of ``values`` with its sum over the group's rows 1 to ``lookback`` seconds earlier, or 0 if none.

    ``values`` may also map new column names to sum or count expressions.

    The window is partitioned by group and day bucket, and each partition must fit in one task. Rows near the end of a
    bucket are replicated into the next to cover the lookback. Each sum is the difference of two running totals, so
    its cost does not grow with the number of rows in the frame.
    """
    aggs = (
        values
        if isinstance(values, Mapping)
        else {name: F.sum(name) for name in values}
    )
    bucket_size = max(DAY, lookback)
    event_time = col("moment")
    bucket = floor(event_time / bucket_size)
    exploded_df = df.withColumn(
        "_span", explode(sequence(bucket, floor((event_time + lookback) / bucket_size)))
    )
    window = Window.partitionBy(*group_cols, "_span").orderBy("moment")

    def running_total(agg: Column, offset: int):
        return coalesce(
            agg.over(window.rangeBetween(Window.unboundedPreceding, offset)), lit(0)
        )

    sums = {
        name: running_total(agg, -1) - running_total(agg, -lookback - 1)
        for name, agg in aggs.items()
    }
    return exploded_df.withColumns(sums).where(col("_span") == bucket).drop("_span")


def merge_periods(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge each group's intervals (``first_moment`` to ``last_moment``) that are at most ``max_gap`` seconds apart.

    Intervals may overlap or be nested. ``value_cols`` are summed, so merging is associative: the output can be
    merged incrementally with later intervals.
    """
    window = Window.partitionBy(*group_cols).orderBy("first_moment", "last_moment")
    prev_max_end = F.max("last_moment").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = coalesce(col("first_moment") - prev_max_end > max_gap, lit(True))
    numbered_df = df.withColumn("_opens", is_new_period).withColumn(
        "_period", count_if("_opens").over(window)
    )
    merged_df = numbered_df.groupBy(*group_cols, "_period").agg(
        F.min("first_moment").alias("first_moment"),
        F.max("last_moment").alias("last_moment"),
        *(F.sum(name).alias(name) for name in value_cols),
    )
    return merged_df.drop("_period")
