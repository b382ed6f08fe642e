"""Stage flight feeds, load the warehouse and run reports. The exit status is 1 if any part of a job failed."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skymart.operators.checks import MissingColumnsError
from skymart.plans.reports.standard import publish_reports
from skymart.plans.staging.databases import (
    PUBLICATION,
    PUBLISHED,
    STAGING_BATCH_SIZE,
    database_publish_staging,
)
from skymart.plans.staging.file_loader import AlreadyStagedError, stage_csv_folder
from skymart.plans.staging.loader import Delivery, stage_feeds
from skymart.plans.warehouse.etl import build_load_report, run_etl
from skymart.plans.warehouse.publish import database_publish_facts, publish_tables
from skymart.queries import all_queries
from skymart.schemas import DEFAULT_YEARS, DIMENSIONS, NULLED_TIMES, WAREHOUSE
from skymart.session import build_session
from skymart.sources.catalog import open_tables, open_target
from skymart.sources.csv import CSV_OPTIONS, MalformedCsv
from skymart.sources.jdbc import DEFAULT_BATCH_SIZE, Database, YearlyDatabases
from skymart.sources.store import Store
from skymart.streaming import aircraft, loads, reports

# Streaming job factories by name. Each takes the tables that hold the job's lookups or dimensions.
STREAM_JOBS = {
    "stage_flights": loads.stage_flights_job,
    "fact_load": lambda tables: loads.fact_load_job(),
    "drop_resent": lambda tables: loads.deduplicate_flights_job(),
    "airline_monthly": reports.airline_monthly_job,
    "hourly_departures": lambda tables: reports.hourly_departures_job(),
    "cancellation_alerts": reports.cancellation_alerts_job,
    "aircraft_status": lambda tables: aircraft.aircraft_status_job(),
    "duty_periods": lambda tables: aircraft.duty_periods_job(),
}


def _database_from_url(url: str) -> Database:
    """Build a ``Database``, reading credentials from the environment to keep them out of the process list."""
    credentials = {
        name: os.environ.get(f"SKYMART_JDBC_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(url, {name: value for name, value in credentials.items() if value})


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result_df.write.save(
            args.output, args.format, **(CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        result_df.show(args.rows, truncate=False)
    return 0


def _stage(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate one year's three CSV feeds and write them to staging."""
    excluded = range(args.exclude[0], args.exclude[1] + 1) if args.exclude else None
    delivery = Delivery(
        args.year,
        args.airlines,
        args.airports,
        args.flights,
        args.row_limit,
        excluded,
        args.multiline,
    )
    try:
        result = stage_feeds(spark, delivery, args.target, args.replace)
    except (MissingColumnsError, MalformedCsv) as error:
        print(f"Nothing was staged: {error}", file=sys.stderr)
        return 1
    for load in result.lookups:
        print(f"{load.feed}: {load.status}, {load.rows_read} read, {load.bad_rows} bad")
    print(
        f"flights: {result.status}",
        *(f"{name} {count}" for name, count in vars(result.counts).items()),
        sep=", ",
    )
    return int(result.status != "staged")


def _stage_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stage yearly folders of flight files, whose headers may differ, against lookups that are already staged."""
    try:
        outcomes_df = stage_csv_folder(
            spark, args.folder, args.lookups, args.target, args.replace
        )
    except AlreadyStagedError as error:
        print(f"Nothing was staged: {error}", file=sys.stderr)
        return 1
    outcome_counts = dict(outcomes_df.groupBy("outcome").count().collect())
    print(
        *(
            f"{outcome}: {count} lines"
            for outcome, count in sorted(outcome_counts.items())
        ),
        sep="\n",
    )
    Store(spark, args.target).scan(NULLED_TIMES).show(truncate=False)
    return int("refused_file" in outcome_counts)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load staged years into the warehouse."""
    source = args.source or YearlyDatabases(
        spark, _database_from_url(args.jdbc_url), args.years
    )
    options = {
        name: getattr(args, name)
        for name in ("drop_target", "replace", "clear_missing", "run_id")
    }
    year_results = run_etl(spark, source, args.target, args.years, **options)
    build_load_report(spark, year_results).show(len(year_results), truncate=False)
    return int(any(result.status == "failed" for result in year_results))


def _publish_reports(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the nine standard reports."""
    publish_reports(spark, args.source, args.target).show(truncate=False)
    return 0


def _publish_facts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Insert the three dimensions and then the fact table into a relational database."""
    database = _database_from_url(args.jdbc_url)
    publish_tables(
        spark, args.source, database, DIMENSIONS, args.prefix, args.batch_size
    )
    totals_df = database_publish_facts(
        spark, args.source, database, args.prefix + args.table, args.batch_size
    )
    totals_df.selectExpr("sum(flights) as facts_in_table").show()
    return 0


def _publish_staging(spark: SparkSession, args: argparse.Namespace) -> int:
    """Insert each staged year's airlines, airports and then flights into its own tables of a relational database."""
    suffix = "" if "{year}" in args.jdbc_url + args.prefix else "_{year}"
    table_names = {feed: f"{args.prefix}{feed}{suffix}" for feed in PUBLISHED}
    store = open_target(spark, args.target)
    database_publish_staging(
        spark,
        args.source,
        _database_from_url(args.jdbc_url),
        table_names,
        args.batch_size,
        store,
        args.resume,
    )
    audit_rows = store.scan(PUBLICATION).orderBy("source_year", "table_name").collect()
    for row in audit_rows:
        print(
            "{source_year} {table_name}: {status}, {rows_stored} of {rows_offered} rows".format(
                **row.asDict()
            )
        )
    return int(any(row.status == "refused" for row in audit_rows))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    tables = open_tables(spark, args.source or args.target)
    store = Store(spark, args.target)
    if args.job == "fact_load" and args.source:
        loads.seed_dimensions(spark, tables, store)
    STREAM_JOBS[args.job](tables).start(
        store, args.inbox, args.files_per_batch, args.every
    ).awaitTermination()
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one query by name."""
    return _output_result(
        all_queries()[args.name](spark, args.source, **dict(args.set)), args
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run Spark SQL on a store's tables, or on the warehouse tables of a Parquet folder."""
    tables = open_tables(spark, args.source)
    tables.register_views(
        tables.tables.values() if isinstance(tables, Store) else WAREHOUSE
    )
    return _output_result(spark.sql(args.statement), args)


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skymart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, handler, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    stage = add_command("stage", _stage, "airlines", "airports", "flights", "target")
    stage.add_argument("--year", type=int, required=True)
    stage.add_argument("--row-limit", type=int, help="read only so many flight rows")
    stage.add_argument(
        "--exclude",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="leave out these positions",
    )
    stage.add_argument(
        "--multiline", action="store_true", help="quoted cells may hold line breaks"
    )
    stage.add_argument(
        "--replace", action="store_true", help="restage a year that is already there"
    )

    stage_files = add_command(
        "stage-files", _stage_files, "folder", "lookups", "target"
    )
    stage_files.add_argument(
        "--replace",
        action="store_true",
        help="restage the years that are already there",
    )

    load = add_command("load", _load, "target")
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", metavar="PATH")
    source_group.add_argument(
        "--jdbc-url", help="staging databases, with {year} standing for the delivery"
    )
    load.add_argument("--years", type=int, nargs="+", default=DEFAULT_YEARS)
    load.add_argument(
        "--drop-target", action="store_true", help="empty the warehouse first"
    )
    load.add_argument(
        "--replace",
        action="store_true",
        help="swap out each year's facts instead of appending",
    )
    load.add_argument(
        "--clear-missing",
        action="store_true",
        help="let --replace empty a year that staging lacks",
    )
    load.add_argument(
        "--run-id", help="skip the years that a run of this name has finished"
    )

    add_command("publish-reports", _publish_reports, "source", "target")

    facts = add_command("publish-facts", _publish_facts, "source")
    facts.add_argument("--table", default="fact_flight")
    staging = add_command("publish-staging", _publish_staging, "source")
    staging.add_argument(
        "--target",
        metavar="PATH",
        help="keep the figures and the flights left out in this store",
    )
    staging.add_argument(
        "--resume",
        action="store_true",
        help="complete a year of which the database holds a part",
    )
    for subparser in (facts, staging):
        subparser.add_argument("--jdbc-url", required=True)
        subparser.add_argument(
            "--prefix", default="", help="put this before every table's name"
        )
        subparser.add_argument(
            "--batch-size",
            type=int,
            default=DEFAULT_BATCH_SIZE if subparser is facts else STAGING_BATCH_SIZE,
        )

    follow = add_command("follow", _run_stream, "inbox", "target")
    follow.add_argument("job", choices=STREAM_JOBS)
    follow.add_argument(
        "--source",
        metavar="PATH",
        help="the lookups or dimensions, if they are not in the target",
    )
    follow.add_argument("--files-per-batch", type=int)
    follow.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = add_command("query", _run_query, "source")
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    sql = add_command("sql", _run_sql, "source")
    sql.add_argument("statement")
    for subparser in (query, sql):
        subparser.add_argument(
            "--output", metavar="PATH", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to print when there is no output folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skymart").setLevel(logging.INFO)
    return args.run(build_session(), args)
