"""Data quality checks that Parquet does not enforce on write: required columns, unique keys and row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when


class MissingColumnsError(ValueError):
    """Raised when required columns are missing. ``missing`` maps each input name to all of its missing columns."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = dict(missing)
        super().__init__(
            "; ".join(
                f"{name} lacks {', '.join(columns)}"
                for name, columns in missing.items()
            )
        )


def require_columns(inputs: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Raise ``MissingColumnsError`` if any input lacks a required column (case-insensitive). No rows are read."""
    missing = {}
    for name, (df, required) in inputs.items():
        present = {column.lower() for column in df.columns}
        if missing_columns := [
            column for column in required if column.lower() not in present
        ]:
            missing[name] = missing_columns
    if missing:
        raise MissingColumnsError(missing)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` by case-insensitive name and alias them to the given names. Extra columns are dropped."""
    require_columns({"the input": (df, columns)})
    source_names = {column.lower(): column for column in df.columns}
    return df.select(
        *(df[source_names[column.lower()]].alias(column) for column in columns)
    )


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that violate a primary key constraint, with their ``row_count`` and number of ``variants``.

    ``kind`` is ``missing`` for a null key, ``conflict`` if the rows differ, and ``repeat`` for exact duplicates.
    """
    variants = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = variants.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("variants")
    )
    violation_kind = (
        when(expr(" or ".join(f"{key} is null" for key in keys)), "missing")
        .when(col("variants") > 1, "conflict")
        .when(col("row_count") > 1, "repeat")
    )
    return key_counts.select(
        *keys, violation_kind.alias("kind"), "row_count", "variants"
    ).where("kind is not null")


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``label_col`` column that holds each one's name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def count_table_rows(dfs: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Count the rows of several tables in one query, returning ``table_name``, any ``by`` columns and ``row_count``."""
    row_count = count("*").alias("row_count")
    return union_with_label(
        "table_name", {name: df.groupBy(*by).agg(row_count) for name, df in dfs.items()}
    )
