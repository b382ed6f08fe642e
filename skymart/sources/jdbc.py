"""Parallel reads from and writes to relational databases through Spark's JDBC data source."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from skymart.operators.checks import project_columns
from skymart.schemas import DEFAULT_YEARS, Table
from skymart.session import SPARK_EXCEPTIONS
from skymart.sources.scratch import materialize, scratch_path
from skymart.sources.tables import Tables, create_report_df, union_years

log = logging.getLogger(__name__)

URL_CONF_KEY = "spark.skymart.jdbc.url"
DEFAULT_BATCH_SIZE = 50_000
MAX_KEY_LENGTH = 255


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection properties such as ``user``, and the maximum concurrent connections per job."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def of_year(self, year: int) -> Database:
        """Return a copy with the URL's ``{year}`` placeholder replaced by the source year."""
        return replace(self, url=self.url.replace("{year}", str(year)))

    def quote(self, spark: SparkSession, column: str) -> str:
        return (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )

    def read(self, spark: SparkSession, table: str, **options) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**self.properties, **options, url=self.url, dbtable=table)
            .load()
        )

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a SQL statement directly, for operations that Spark's JDBC writer does not support."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()


def default_database(spark: SparkSession) -> Database:
    """Return the database set in ``spark.skymart.jdbc.url``, or a new embedded Derby database for trial runs.

    An embedded database is only visible to the process that opened it, so the fallback requires local mode.
    """
    if url := spark.conf.get(URL_CONF_KEY, None):
        return Database(url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_CONF_KEY} to a database that every executor can reach"
        )
    # Derby interprets a name starting with two slashes as a server address.
    db_path = re.sub("^file:(//(?=/))?", "", scratch_path(spark, "derby"))
    # Prevent Derby from writing its log to the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:{db_path};create=true")


def scan_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str | None = None,
) -> DataFrame:
    """Read a table, optionally range-partitioned on the integer column ``partition_column``.

    The bounds are computed in the database and only control partitioning: out-of-range and null values are still read.
    """
    unpartitioned_df = database.read(spark, table, fetchsize=10_000)
    if partition_column is None:
        return unpartitioned_df
    columns_by_lowercase = {
        column.lower(): column for column in unpartitioned_df.columns
    }
    column = database.quote(
        spark, columns_by_lowercase.get(partition_column.lower(), partition_column)
    )
    bounds_query = (
        f"(select min({column}) as low, max({column}) as high from {table}) bounds"
    )
    low, high = database.read(spark, bounds_query).first()
    if low is None:
        return unpartitioned_df
    options = {
        "partitionColumn": partition_column,
        "lowerBound": low,
        "upperBound": high,
        "numPartitions": database.connections,
    }
    return database.read(spark, table, fetchsize=10_000, **options)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint in which ``columns`` reference the ``key`` columns of ``table``."""

    columns: Sequence[str]
    table: str
    key: Sequence[str]


def create_table(
    df: DataFrame,
    database: Database,
    table: str,
    primary_key: Sequence[str],
    foreign_keys: Sequence[ForeignKey] = (),
    max_key_length: int = MAX_KEY_LENGTH,
) -> None:
    """Create an empty table with the schema of ``df``, a primary key and any foreign keys, if it does not exist."""
    spark = df.sparkSession
    with suppress(*SPARK_EXCEPTIONS):
        database.read(spark, table)
        return

    def quote_columns(columns: Sequence[str]) -> str:
        return ", ".join(database.quote(spark, column) for column in columns)

    key_columns = {
        *primary_key,
        *(column for fk in foreign_keys for column in fk.columns),
    }
    schema = ", ".join(
        f"`{name}` {dtype}{' not null' if name in key_columns else ''}"
        for name, dtype in df.dtypes
    )
    # Use varchar for string keys because databases cannot index Spark's default unbounded text type.
    varchars = [
        f"{name} varchar({max_key_length})"
        for name, dtype in df.dtypes
        if name in key_columns and dtype == "string"
    ]
    options = {"createTableColumnTypes": ", ".join(varchars)} if varchars else {}
    create_report_df(spark, [], schema).write.jdbc(
        database.url, table, "errorifexists", {**database.properties, **options}
    )
    database.execute(
        spark, f"alter table {table} add primary key ({quote_columns(primary_key)})"
    )
    for fk in foreign_keys:
        reference = f"({quote_columns(fk.columns)}) references {fk.table} ({quote_columns(fk.key)})"
        database.execute(spark, f"alter table {table} add foreign key {reference}")


def write_jdbc(
    df: DataFrame,
    database: Database,
    table: str,
    primary_key: str | Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_attempts: int = 3,
) -> None:
    """Insert rows whose ``primary_key`` is not already in the table, creating the table if needed.

    The key consists of one or more integer or string columns. Each task commits independently, so retrying a task
    that failed just after committing would insert duplicates. The primary key constraint rejects them, and the next
    attempt inserts only the missing rows. An existing table must already have this constraint.
    """
    spark = df.sparkSession
    keys = [primary_key] if isinstance(primary_key, str) else list(primary_key)
    string_keys = [name for name, dtype in df.select(*keys).dtypes if dtype == "string"]
    properties = {**database.properties, "batchsize": str(batch_size)}
    create_table(df, database, table, keys)

    for attempt in range(1, max_attempts + 1):
        existing_keys_df = scan_jdbc(
            spark, database, table, None if keys[0] in string_keys else keys[0]
        ).select(*keys)
        missing_df = (
            df
            if existing_keys_df.isEmpty()
            else df.join(existing_keys_df, keys, "left_anti")
        )
        # Give each connection its own sorted key range to avoid contention on index pages.
        partitioned_df = missing_df.repartitionByRange(
            database.connections, *keys
        ).sortWithinPartitions(*keys)
        try:
            partitioned_df.write.jdbc(database.url, table, "append", properties)
            return
        except SPARK_EXCEPTIONS:
            if attempt == max_attempts:
                raise
            log.warning(
                "Insert into %s failed (attempt %d); sending the missing rows again",
                table,
                attempt,
            )


@dataclass(frozen=True)
class YearlyDatabases(Tables):
    """A JDBC source for staging data, with one database or set of tables per year.

    ``{year}`` in the URL or a table name is replaced by the source year. Column names are case-insensitive.
    """

    spark: SparkSession
    database: Database
    years: Sequence[int] = DEFAULT_YEARS
    table_names: Mapping[str, str] = field(
        default_factory=lambda: {
            "staged_flights": "flight",
            "staged_airlines": "airline",
            "staged_airports": "airport",
        }
    )

    def has(self, table: Table) -> bool:
        return table.name in self.table_names

    def scan(self, table: Table) -> DataFrame:
        return self.scan_years(table, self.years)

    def scan_years(self, table: Table, years: Iterable[int]) -> DataFrame:
        dfs_by_year = {year: self._read(table, year) for year in years}
        return (
            table.shape(union_years(dfs_by_year))
            if dfs_by_year
            else create_report_df(self.spark, [], table.schema)
        )

    def extract(self, table: Table, year: int) -> DataFrame:
        """Snapshot one source year to the scratch directory, since the live database can change between reads."""
        return materialize(self.scan_years(table, [year]))

    def _read(self, table: Table, year: int) -> DataFrame:
        database = self.database.of_year(year)
        table_name = self.table_names[table.name].replace("{year}", str(year))
        df = scan_jdbc(
            self.spark,
            database,
            table_name,
            "flight_id" if "flight_id" in table.columns else None,
        )
        df = project_columns(
            df, [column for column in table.columns if column != "source_year"]
        )
        # Spark reads a SQL TIME as a timestamp on 1 January 1970.
        time_columns = [
            column for column, dtype in df.dtypes if dtype.startswith("timestamp")
        ]
        return df.withColumns(
            {column: date_format(column, "HH:mm:ss.SSS") for column in time_columns}
        )
