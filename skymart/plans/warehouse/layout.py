"""Sort the fact table by its four foreign keys for Parquet data skipping, in place of database indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    sequence,
    struct,
)

from skymart.schemas import FACT_FLIGHT, FACT_FOREIGN_KEYS
from skymart.sources.catalog import Source, Target, open_target, scan_table

_ORDER_CHECK_CHUNK_SIZE = 65_536


def layout_fact(facts: DataFrame) -> DataFrame:
    """Range-partition and sort facts so that each file covers one key range and lookups can skip the other files.

    Partitioning on all the keys plus the id avoids skew: even a single very large day is spread over many tasks.
    """
    sort_cols = ["source_year", *FACT_FOREIGN_KEYS]
    return facts.repartitionByRange(*sort_cols, "flight_id").sortWithinPartitions(
        *sort_cols
    )


def flag_out_of_order(facts: DataFrame) -> DataFrame:
    """Add an ``out_of_order`` flag for rows whose keys sort before those of the previous row in the same file.

    Requires ``file`` and ``row_index`` columns. Files are checked in chunks, and the last row of each chunk is
    duplicated into the next so that order is also checked across chunk boundaries.
    """
    chunk_id = expr(f"row_index div {_ORDER_CHECK_CHUNK_SIZE}")
    chunked = facts.withColumn(
        "stretch",
        explode(
            sequence(chunk_id, expr(f"(row_index + 1) div {_ORDER_CHECK_CHUNK_SIZE}"))
        ),
    )
    keys = struct(*FACT_FOREIGN_KEYS)
    previous_keys = lag(keys).over(
        Window.partitionBy("file", "stretch").orderBy("row_index")
    )
    return chunked.withColumn("out_of_order", keys < previous_keys).where(
        col("stretch") == chunk_id
    )


def layout_fact_table(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Rewrite the fact table in key order, and verify the written files by source year, date and airline.

    If ``target`` is the warehouse itself, this also compacts the small files left by incremental loads.
    """
    store = open_target(spark, target)
    with store.change() as txn:
        txn.replace(
            FACT_FLIGHT,
            layout_fact(scan_table(spark, source, FACT_FLIGHT)),
            rows_per_file,
        )

    metadata_exprs = (
        "xxhash64(_metadata.file_path) as file",
        "_metadata.row_index as row_index",
    )
    written = flag_out_of_order(
        store.scan(FACT_FLIGHT).selectExpr("*", *metadata_exprs)
    )
    return written.groupBy("source_year", "date_key", "airline_key").agg(
        count("*").alias("flights"),
        F.min("flight_id").alias("first_flight_id"),
        F.max("flight_id").alias("last_flight_id"),
        F.sum("distance").alias("total_distance"),
        count_if("out_of_order").alias("out_of_order"),
    )
