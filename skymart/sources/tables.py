"""Read-only table sources."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skymart.operators.checks import MissingColumnsError, require_columns
from skymart.schemas import Table
from skymart.sources.files import Folder, HadoopFolder

# Matches a Spark part file name and captures the UUID shared by all files from the same write.
_PART_FILE_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})[^/]*$")


class Tables(ABC):
    """Base class for sources of a job's input tables."""

    @abstractmethod
    def scan(self, table: Table) -> DataFrame:
        """Return the full table. Subsequent filters and projections are pushed down to storage."""

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists in this source."""

    def scan_years(self, table: Table, years: Iterable[int]) -> DataFrame:
        """Return rows for the given source years, with partition pruning if the table is partitioned by year."""
        return self.scan(table).where(col("source_year").isin(list(years)))

    def extract(self, table: Table, year: int) -> DataFrame:
        """Extract one source year for loading, with all required columns and repeatable reads."""
        self.require_columns(table, year)
        return self.scan_years(table, [year])

    def require_columns(self, table: Table, year: int) -> None:
        """Raise ``MissingColumnsError`` if the data stored for ``year`` lacks any of the table's columns."""
        require_columns({table.name: (self.scan_years(table, [year]), table.columns)})

    def source_years(self, table: Table) -> list[int]:
        """Return the table's distinct source years in ascending order."""
        return sorted(
            row.source_year
            for row in self.scan(table).select("source_year").distinct().collect()
        )

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for table in tables:
            self.scan(table).createOrReplaceTempView(table.name)


def require_stored_columns(
    spark: SparkSession, path: str, table: Table, year: int
) -> None:
    """Raise ``MissingColumnsError`` if Parquet files with rows for ``year`` lack columns, which would read as null.

    Only one footer is checked per Spark write in each directory.
    """
    reader = spark.read.schema(table.schema)
    files_by_write = defaultdict(list)
    for file in reader.parquet(path).inputFiles():
        files_by_write[_PART_FILE_PATTERN.sub(r"\1", file)].append(file)
    for files in files_by_write.values():
        partition_values = dict(re.findall(r"/(\w+)=([^/]*)", files[0]))
        if partition_values.get("source_year", str(year)) != str(year):
            continue
        stored_columns = {
            column.lower()
            for column in (*partition_values, *HadoopFolder(spark, files[0]))
        }
        missing = [column for column in table.columns if column not in stored_columns]
        if (
            missing
            and not reader.parquet(*files)
            .where(f"coalesce(source_year = {year}, true)")
            .isEmpty()
        ):
            raise MissingColumnsError({table.name: missing})


class ParquetFolder(Tables):
    """A folder containing one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def path_of(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def scan(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path_of(table))

    def require_columns(self, table: Table, year: int) -> None:
        require_stored_columns(self.spark, self.path_of(table), table, year)

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.path_of(table)).exists()


class DataFrameSource(Tables):
    """Existing DataFrames keyed by table name, e.g. ``DataFrameSource(fact_flight=spark.table("dw.facts"))``."""

    def __init__(self, **frames: DataFrame):
        self._frames = frames

    def scan(self, table: Table) -> DataFrame:
        return self._frames[table.name]

    def has(self, table: Table) -> bool:
        return table.name in self._frames


def union_years(dfs_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Add ``source_year`` to each DataFrame and union them by column name, keeping duplicates."""
    labelled_dfs = (
        df.withColumn("source_year", lit(year)) for year, df in dfs_by_year.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from job status records, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
