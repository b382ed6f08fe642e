"""The document table contract shared by all operators, and helpers for joining results back to input rows.

A document has an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- each input row, including duplicates, produces one output row, and empty input produces empty output;
- null text is treated as empty, and text is never truncated;
- rows with a duplicate or null ``doc_id`` are each evaluated on their own text, and null ids sort last;
- other columns pass through unchanged, except that a result column overwrites an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from skymart.llm.intermediates import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
LARGEST_ID = 2**63 - 1

# Per-row overhead in a broadcast hash table, excluding arrays and strings.
_ROW_BYTES = 128

ResultColumnsFn = Callable[[Column], dict[str, Column]]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key(id_column: str = "doc_id") -> Column:
    """Build a non-null key that sorts by id and uses a text hash to distinguish rows with duplicate or null ids."""
    row_id = col(id_column).cast("bigint")
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def screening_key() -> Column:
    """Build an integer document key for prefilters that tolerate collisions between rows with the same id."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64(sanitized_text()))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return unhex(sha2(text, 256))


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def with_derived_columns(
    rows: DataFrame, value: Column, derive_columns: ResultColumnsFn
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_col = unused_column_name(rows, "computed")
    return (
        rows.withColumn(temp_col, value)
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )


def materialize_lookup(rows: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Materialize one side of a join, adding a broadcast hint only if it fits within ``MAX_BROADCAST_BYTES``.

    ``payload_bytes`` is the size of a row's arrays and strings. Larger tables are shuffled. Because the join reads
    them directly from a scan, adaptive query execution can split a skewed key on the other side across tasks.
    """
    materialized, metrics = materialize_with_metrics(
        rows, size=F.sum(lit(_ROW_BYTES).cast("bigint") + payload_bytes)
    )
    return (
        broadcast(materialized)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else materialized
    )


def enrich_from_lookup(
    rows: DataFrame, key: Column, table: DataFrame, derive_columns: ResultColumnsFn
) -> DataFrame:
    """Left join ``rows`` on ``key`` to the unique ``key`` column of ``table`` and add derived columns.

    ``derive_columns`` receives the matching lookup row as a struct, or null if there is no match. The join key is
    computed before the join, so text that is not selected downstream is not shuffled.
    """
    left_key, right_key, match_col = (
        unused_column_name(rows, name) for name in ("own_key", "found_key", "found")
    )
    lookup = table.select(
        col("key").alias(right_key),
        struct(*table.drop("key").columns or ["key"]).alias(match_col),
    )
    joined = rows.withColumn(left_key, key).join(
        lookup, col(left_key) == col(right_key), "left"
    )
    return joined.withColumns(derive_columns(col(match_col))).drop(
        left_key, right_key, match_col
    )
