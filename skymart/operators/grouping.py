"""Grouping and report ordering. All aggregates use map-side partial aggregation, so skewed groups add no cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, struct, xxhash64

from skymart.functions.measures import Measure, group_count

Measures = Mapping[str, Measure]


def partial_columns(measures: Measures) -> list[Column]:
    """Return the first-stage partial aggregates, which ``merged_columns`` later sums."""
    return [
        part.alias(f"{name}_part{index}")
        for name, measure in measures.items()
        for index, part in enumerate(measure.parts)
    ]


def merged_columns(measures: Measures) -> list[Column]:
    """Return the aggregates that compute the final measures from the output of ``partial_columns``."""
    return [
        measure.formula(
            *(F.sum(f"{name}_part{index}") for index in range(len(measure.parts)))
        ).alias(name)
        for name, measure in measures.items()
    ]


def summarize(
    rows: DataFrame, by: Sequence[Column | str], **measures: Measure
) -> DataFrame:
    """Compute the named measures for each group. Null keys are grouped together."""
    return rows.groupBy(*by).agg(
        *(measure.aggregate().alias(name) for name, measure in measures.items())
    )


def having_min_count(
    rows: DataFrame, by: Sequence[str], threshold: int, **measures: Measure
) -> DataFrame:
    """Apply ``summarize`` and keep the groups with strictly more than ``threshold`` rows."""
    return filter_by_group_size(
        summarize(rows, by, **measures, group_size=group_count()), threshold
    )


def filter_by_group_size(groups: DataFrame, threshold: int) -> DataFrame:
    """Keep the groups whose ``group_size`` exceeds ``threshold``, and drop that column."""
    return groups.where(col("group_size") > threshold).drop("group_size")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool = False
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by``, or the highest if ``last`` is set."""
    other_columns = [
        column
        for column in rows.columns
        if column not in keys and column not in order_by
    ]
    agg_fn = F.max if last else F.min
    return (
        rows.groupBy(*keys)
        .agg(agg_fn(struct(*order_by, *other_columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def aggregate_lookup(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a lookup table with one aggregated ``value`` per key, for joining to potentially skewed data.

    If the table is too large to broadcast, Spark applies its skew join optimization only when both sides come directly
    from a shuffle. Also grouping by the hash of the keys prevents the join from reusing this aggregation's partitioning.
    """
    return rows.groupBy(*keys, xxhash64(*keys).alias("_hash")).agg(value).drop("_hash")


def sort_by_measure(
    report: DataFrame, measure: str, within: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``within``, then ``measure`` descending with nulls last. Other columns break ties deterministically."""
    tiebreakers = [
        column
        for column in report.columns
        if column != measure and column not in within
    ]
    return report.orderBy(*within, desc_nulls_last(measure), *tiebreakers)


def sort_by_period(report: DataFrame, measure: str) -> DataFrame:
    """Sort by year and month, then by ``measure`` descending."""
    return sort_by_measure(report, measure, within=("year", "month"))
