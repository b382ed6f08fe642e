"""Row numbers, running totals and lag values for groups too large for one task.

A window function sends an entire group to one task. These operators instead split each group into ordered *blocks*.
Windows run within each block, and a much smaller second pass over one row per block supplies the offsets from the
preceding blocks. The input rows are shuffled once. Blocks depend only on the data, so task retries are deterministic.

Grouping and ordering columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    shiftright,
    struct,
    substring,
)

# Window output is already partitioned and sorted by block, so a sort-merge join adds offsets without reshuffling it.
_SORT_MERGE_HINT = "merge"


def id_blocks(column: str, dense: bool = False) -> list[Column]:
    """Return block keys for a unique 64-bit id.

    However sparse the ids, a window holds at most 2^16 rows, or 2^24 blocks at the higher levels. ``dense`` ids, such
    as row positions, fill their blocks and so need no second level.
    """
    bigint_id = col(column).cast("bigint")
    return [shiftright(bigint_id, bits) for bits in ((16,) if dense else (40, 16))]


def name_blocks(column: str) -> list[Column]:
    """Return block keys for codes and names, with one block per first character."""
    return [substring(column, 1, 1)]


def _filter_null_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop null join keys explicitly. Spark would infer this filter on only some branches and scan once for each."""
    return df.where(" and ".join(f"{key} is not null" for key in keys))


def running_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[str],
    blocks: Sequence[Column],
    group_keys: Sequence[str] = (),
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_column``, the inclusive cumulative sum of ``value`` within each group, ordered by ``order_by``.

    ``blocks`` partition the last ``order_by`` column, from coarse to fine, and must be non-decreasing in it. Passing
    ``subtotals`` avoids a second scan of ``df``. Each subtotal has the grouping and ordering columns of an input row,
    and a partial sum over that row's block in ``size``. Together the subtotals must cover every row exactly once.
    """
    *order_prefix, last_order_column = order_by
    block_columns = {f"_block{level}": block for level, block in enumerate(blocks)}

    def assign_blocks(df: DataFrame) -> DataFrame:
        return _filter_null_join_keys(
            df.withColumns(block_columns), [*group_keys, *order_prefix, *block_columns]
        )

    def add_prefix_sum(
        df: DataFrame,
        output_column: str,
        value: Column,
        levels: list[str],
        order_column: str,
        precomputed: DataFrame | None = None,
    ) -> DataFrame:
        if not levels:
            return df.withColumn(
                output_column,
                F.sum(value).over(
                    Window.partitionBy(*group_keys).orderBy(*order_prefix, order_column)
                ),
            )
        block_keys = [*group_keys, *order_prefix, *levels]
        partials, partial_value = (
            (df, value)
            if precomputed is None
            else (assign_blocks(precomputed), col("size"))
        )
        block_totals = partials.groupBy(*block_keys).agg(
            F.sum(partial_value).alias("_size")
        )
        offsets = add_prefix_sum(
            block_totals, "_end", col("_size"), levels[:-1], levels[-1]
        )
        offsets = offsets.selectExpr(*block_keys, "_end - _size as _offset").hint(
            _SORT_MERGE_HINT
        )
        local_sums = df.withColumn(
            "_inside",
            F.sum(value).over(Window.partitionBy(*block_keys).orderBy(order_column)),
        )
        return local_sums.join(offsets, block_keys).selectExpr(
            *df.columns, f"_offset + _inside as {output_column}"
        )

    return add_prefix_sum(
        assign_blocks(df),
        output_column,
        value,
        [*block_columns],
        last_order_column,
        subtotals,
    ).drop(*block_columns)


def assign_row_ids(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    group_keys: Sequence[str] = (),
    start: Column | int = 1,
    blocks: Sequence[Column] | None = None,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive ids from ``start`` within each group.

    ``order_by`` must be unique and, unless ``blocks`` is given, end with an id column.
    """
    numbered = running_total(
        df,
        output_column,
        lit(1),
        order_by,
        blocks or id_blocks(order_by[-1]),
        group_keys,
        subtotals,
    )
    return numbered.withColumn(output_column, col(output_column) + (start - 1))


def next_id(existing: DataFrame, column: str) -> Column:
    """Return the highest existing id plus one (1 if there is none) as a scalar subquery to pass as ``start``."""
    return existing.agg(coalesce(F.max(column), lit(0)) + 1).scalar()


def with_previous_row(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: str,
    block: Column,
    lag_columns: Sequence[str],
) -> DataFrame:
    """Add the 1-based row number ``place`` and ``previous``, a struct of the lagged ``order_by`` and ``lag_columns``."""
    block_keys = [*group_keys, "_block"]
    with_blocks = _filter_null_join_keys(df.withColumn("_block", block), block_keys)
    current_row = struct(order_by, *lag_columns)

    group_window = Window.partitionBy(*group_keys).orderBy("_block")
    block_summaries = with_blocks.groupBy(*block_keys).agg(
        count("*").alias("_size"), F.max(current_row).alias("_last")
    )
    block_summaries = block_summaries.select(
        *block_keys,
        (F.sum("_size").over(group_window) - col("_size")).alias("_offset"),
        lag("_last").over(group_window).alias("_before"),
    )

    block_window = Window.partitionBy(*block_keys).orderBy(order_by)
    numbered = with_blocks.withColumns(
        {
            "_place": row_number().over(block_window),
            "_previous": lag(current_row).over(block_window),
        }
    )
    return numbered.join(block_summaries.hint(_SORT_MERGE_HINT), block_keys).selectExpr(
        *df.columns,
        "_offset + _place as place",
        "coalesce(_previous, _before) as previous",
    )
