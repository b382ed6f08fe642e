"""An incrementally maintained monthly airline summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from skymart.functions.dates import date_key
from skymart.functions.measures import Measure, group_count, group_sum, truncated_mean
from skymart.operators.feeds import fk_semi_filter
from skymart.operators.grouping import summarize
from skymart.operators.star import StarSchema
from skymart.schemas import STAGED_FLIGHTS, STAGING_TABLES, Table
from skymart.sources.catalog import Source, Target, open_tables, open_target
from skymart.sources.store import Store
from skymart.sources.tables import Tables

GROUP_KEYS = ["airline_code", "year", "month"]

# Averages are not additive, so the sum and count are stored instead.
MONTHLY_SUMMARY = Table(
    "monthly_summary",
    "airline_code string, year int, month int, flights bigint, new_flights bigint, cancelled bigint, "
    "delay_minutes bigint, delays_reported bigint",
)
MERGED_YEARS = "monthly_summary/merged_years"


def _additive_measures(cancelled_col: str, staged: bool) -> dict[str, Measure]:
    return {
        "flights": group_count(),
        "new_flights": group_count(lit(staged)),
        "cancelled": group_count(cancelled_col),
        "delay_minutes": group_sum("arrival_delay"),
        "delays_reported": group_count(isnotnull("arrival_delay")),
    }


def merge_staged_year(staging: Tables, store: Store, year: int) -> bool:
    """Merge one staged year into the stored summary. Return False without writing if it was already merged."""
    merged_years = store.marks.get(MERGED_YEARS, [])
    if year in merged_years:
        return False
    flights = fk_semi_filter(
        *(staging.scan_years(table, [year]) for table in STAGING_TABLES)
    ).where(date_key().isNotNull())
    measures = _additive_measures("cancelled", staged=True)
    increment = summarize(
        flights.withColumnRenamed("airline", "airline_code"), GROUP_KEYS, **measures
    )
    combined = store.scan(MONTHLY_SUMMARY).unionByName(increment)
    with store.change() as txn:
        txn.replace(
            MONTHLY_SUMMARY,
            summarize(
                combined, GROUP_KEYS, **{name: group_sum(name) for name in measures}
            ),
        )
        txn.mark(MERGED_YEARS, [*merged_years, year])
    return True


def refresh_monthly_summary(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge any new staged years into the summary in ``target``, and return the summary.

    The fact table is read only once, to initialize the summary. ``new_flights`` counts the flights merged from
    staging since then.
    """
    tables = open_tables(spark, source)
    store = open_target(spark, target)
    if not store.has(MONTHLY_SUMMARY):
        initial_summary = StarSchema.open(spark, tables).summarize(
            GROUP_KEYS, **_additive_measures("cancelled_flag", staged=False)
        )
        store.append(MONTHLY_SUMMARY, initial_summary)

    years = tables.source_years(STAGED_FLIGHTS)
    for year in years:
        merge_staged_year(tables, store, year)
    if years and merge_staged_year(tables, Store(spark, store.root), years[-1]):
        raise RuntimeError(f"The merge of {years[-1]} was not recorded in {store.root}")

    avg_delay = truncated_mean(col("delay_minutes"), col("delays_reported")).alias(
        "avg_arrival_delay"
    )
    return store.scan(MONTHLY_SUMMARY).select(
        *GROUP_KEYS, "flights", "new_flights", "cancelled", avg_delay
    )
