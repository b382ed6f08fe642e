"""Parquet tables with atomic commits.

Plain Parquet directories cannot roll back a partial append, and an overwrite deletes the old rows before writing
the new ones. Each load therefore gets its own directory, and a transaction log (the ledger) lists those committed::

    <root>/fact_flight/load=<id>/source_year=2022/part-*.parquet
    <root>/_ledger/0000000007.json

Writing the next ledger file commits a transaction atomically; a job that fails before then has no visible effect.
Data files are never moved or deleted, so readers keep a consistent snapshot. Only one writer is supported at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from skymart.operators.checks import MissingColumnsError
from skymart.schemas import Table
from skymart.sources.files import Folder
from skymart.sources.tables import Tables, require_stored_columns

LEDGER_DIR = "_ledger"

# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_or_create_entry(state: dict, table: Table) -> dict:
    """Return the table's ledger entry, creating an empty one if needed."""
    empty_entry = {
        "schema": table.schema,
        "partition_by": table.partition_by,
        "folders": [],
        "link": None,
    }
    return state["tables"].setdefault(table.name, empty_entry)


class Store(Tables):
    """A snapshot of the tables under a root directory, taken on open and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self._lock = Lock()
        ledger_files = self.folder.names(LEDGER_DIR)
        self._version = (
            int(ledger_files[-1].removesuffix(".json")) if ledger_files else 0
        )
        self._state = {"tables": {}, "marks": {}}
        if ledger_files:
            self._state = json.loads(
                self.folder.read_text(f"{LEDGER_DIR}/{ledger_files[-1]}")
            )

    @property
    def tables(self) -> dict[str, Table]:
        entries = self._state["tables"]
        return {
            name: Table(name, entry["schema"], entry["partition_by"])
            for name, entry in entries.items()
        }

    @property
    def marks(self) -> dict[str, Any]:
        """Metadata that jobs have committed with their data, such as the years a run has completed."""
        return dict(self._state["marks"])

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def scan(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise LookupError(f"{self.root} has no table {table.name}")
        entry = self._state["tables"][table.name]
        external_df = self._scan_link(table, entry["link"]) if entry["link"] else None
        if external_df is not None and not entry["folders"]:
            return external_df
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(f"{table.schema}, load string")
        if entry["folders"]:
            reader = reader.option("basePath", base_path)
        managed_df = reader.parquet(
            *(f"{base_path}/{folder}" for folder in entry["folders"])
        ).selectExpr(*table.columns)
        return (
            managed_df if external_df is None else managed_df.unionByName(external_df)
        )

    def require_columns(self, table: Table, year: int) -> None:
        stored_columns = self.tables.get(table.name, table).columns
        if missing := [
            column for column in table.columns if column not in stored_columns
        ]:
            raise MissingColumnsError({table.name: missing})
        if link := self._state["tables"][table.name]["link"]:
            require_stored_columns(self.spark, link["path"], table, year)

    def partitions(self, table: Table) -> list[int]:
        """Return the sorted integer partition values that have been written to the table."""
        folders = self._state["tables"][table.name]["folders"]
        return sorted({int(folder.rpartition("=")[2]) for folder in folders})

    def may_hold(self, table: Table, value: int) -> bool:
        """Return whether a partition may contain rows, based only on the ledger."""
        entry = self._state["tables"][table.name]
        if entry["link"] or entry["partition_by"] != table.partition_by:
            return True
        return any(
            folder.endswith(f"/{table.partition_by}={value}")
            for folder in entry["folders"]
        )

    def _scan_link(self, table: Table, link: dict) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(link["path"])
        return (
            df.where(~col(table.partition_by).isin(link["without"]))
            if link["without"]
            else df
        )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction. Writes and metadata commit atomically on exit, or not at all if the block raises."""
        txn = Transaction(self)
        yield txn
        with self._lock:
            state = deepcopy(self._state)
            for edit in txn.edits:
                edit(state)
            if state != self._state:
                self.folder.make(LEDGER_DIR)
                self.folder.create_text(
                    f"{LEDGER_DIR}/{self._version + 1:010}.json",
                    json.dumps(state, indent=1),
                )
                self._version, self._state = self._version + 1, state

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not exist. Existing tables are unchanged."""
        with self.change() as txn:
            txn.create(*tables)

    def append(
        self, table: Table, rows: DataFrame, rows_per_file: int | None = None
    ) -> int:
        """Append rows to a table in a new transaction and return the row count."""
        with self.change() as txn:
            return txn.append(table, rows, rows_per_file)

    def save(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite the table ``name`` with ``rows``, and return a scan of the saved table."""
        table = Table.like(name, rows, partition_by)
        with self.change() as txn:
            txn.replace(table, rows)
        return self.scan(table)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted load directories. They are safe to delete while no job is running."""
        entries = self._state["tables"]
        referenced = {
            f"{name}/{folder.split('/')[0]}"
            for name, entry in entries.items()
            for folder in entry["folders"]
        }
        candidates = (
            f"{name}/{load_dir}"
            for name in self.folder.names()
            for load_dir in self.folder.names(name)
        )
        return [
            f"{self.root}/{path}"
            for path in candidates
            if "/load=" in path and path not in referenced
        ]


class Transaction:
    """Writes staged on disk but not yet committed to the ledger. Created by ``Store.change``."""

    def __init__(self, store: Store):
        self.store = store
        self.edits: list[Callable[[dict], Any]] = []

    def create(self, *tables: Table) -> None:
        self.edits.append(
            lambda state: [_get_or_create_entry(state, table) for table in tables]
        )

    def link(self, table: Table, path: str) -> None:
        """Initialize a table with a read-only reference to external Parquet data."""
        self.edits.append(
            lambda state: _get_or_create_entry(state, table).update(
                link={"path": path, "without": []}
            )
        )

    def clear(self, table: Table) -> None:
        """Drop a table and recreate it empty."""
        self.edits.append(lambda state: state["tables"].pop(table.name, None))
        self.create(table)

    def mark(self, name: str, value: Any) -> None:
        """Set a small JSON-serializable metadata value to commit with the data."""
        self.edits.append(lambda state: state["marks"].update({name: value}))

    def unmark(self, name: str) -> None:
        self.edits.append(lambda state: state["marks"].pop(name, None))

    def abandon(self) -> None:
        """Roll back all pending changes."""
        self.edits.clear()

    def append(
        self,
        table: Table,
        rows: DataFrame,
        rows_per_file: int | None = None,
        partition: int | None = None,
    ) -> int:
        """Write rows to a new load directory of the table and return the row count.

        If all rows belong to one partition, pass ``partition`` to avoid a per-task sort on the partition column.
        """
        load_dir = f"load={uuid4().hex}"
        observation = Observation()
        observed_df = table.shape(rows).observe(observation, expr("count(1) as rows"))
        if partition is not None:
            observed_df = observed_df.withColumn(table.partition_by, lit(partition))
        writer = observed_df.write
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(
            f"{self.store.root}/{table.name}/{load_dir}", partitionBy=table.partition_by
        )
        row_count = observation.get["rows"]
        folders = [load_dir] if row_count else []
        if table.partition_by:
            folders = [
                f"{load_dir}/{partition}"
                for partition in self.store.folder.names(f"{table.name}/{load_dir}")
            ]
        self.edits.append(
            lambda state: _get_or_create_entry(state, table)["folders"].extend(folders)
        )
        return row_count

    def replace(
        self, table: Table, rows: DataFrame, rows_per_file: int | None = None
    ) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.clear(table)
        return self.append(table, rows, rows_per_file)

    def clear_partitions(self, table: Table, values: Iterable[int | None]) -> None:
        """Drop the given partitions, leaving the others unchanged."""
        values = list(values)
        suffixes = tuple(
            f"/{table.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        )

        def drop_partitions(state: dict) -> None:
            entry = _get_or_create_entry(state, table)
            entry["folders"] = [
                folder for folder in entry["folders"] if not folder.endswith(suffixes)
            ]
            if entry["link"]:
                entry["link"]["without"] = sorted(
                    {*entry["link"]["without"], *values} - {None}
                )

        self.edits.append(drop_partitions)
