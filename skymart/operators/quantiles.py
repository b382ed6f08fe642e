"""Exact quantiles of integer values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_quantiles(
    histogram: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    count_column: str,
    **percentiles: int,
) -> DataFrame:
    """Return each group's total count n and, for each named percentile p, the value at rank ceil(n*p/100).

    ``histogram`` has one row per group and value, so cost depends on the number of distinct values (a few thousand
    for delay minutes) rather than the number of flights. Ranks are compared as integers, with no interpolation.
    """
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "_upto": F.sum(count_column).over(group_window.orderBy(value_column)),
            "_all": F.sum(count_column).over(group_window),
        }
    )
    quantile_aggs = (
        F.min(
            when(col("_upto") * 100 >= col("_all") * percentile, col(value_column))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum(count_column).alias(count_column), *quantile_aggs
    )
