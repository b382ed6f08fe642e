"""Helpers that resolve a job's ``source`` and ``target`` arguments to tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skymart.schemas import Table
from skymart.sources.files import Folder
from skymart.sources.scratch import scratch_path
from skymart.sources.store import LEDGER_DIR, Store
from skymart.sources.tables import ParquetFolder, Tables

Source = str | Tables
Target = str | Store | None


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a store root or a directory of ``<table>.parquet``. An existing ``Tables`` is returned unchanged."""
    if isinstance(source, Tables):
        return source
    return (
        Store(spark, source)
        if Folder(spark, source).exists(LEDGER_DIR)
        else ParquetFolder(spark, source)
    )


def scan_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a single table from ``source``."""
    return open_tables(spark, source).scan(table)


def open_target(spark: SparkSession, target: Target) -> Store:
    """Open the store at ``target``, or a new one in the shared scratch directory if no target is given."""
    return (
        target
        if isinstance(target, Store)
        else Store(spark, target or scratch_path(spark, "trial"))
    )


def open_working_copy(
    spark: SparkSession, source: Tables, tables: Iterable[Table], target: Target = None
) -> Store:
    """Open a writable store with ``tables`` initialized from ``source``.

    Tables already in the target are left unchanged, and those missing from both are created empty. Parquet
    directories are linked rather than copied, so the cost of a dry run scales with the new data, not the existing data.
    """
    store = open_target(spark, target)
    with store.change() as txn:
        for table in tables:
            if store.has(table) or not source.has(table):
                txn.create(table)
            elif isinstance(source, ParquetFolder):
                txn.link(table, source.path_of(table))
            else:
                txn.append(table, source.scan(table))
    return store
