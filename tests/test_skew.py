"""Skew join tests: flight-level joins must split the skewed partition when a third of the rows share a join key."""

from __future__ import annotations

import pytest

from skymart.operators.facts import fk_rejects, resolve_surrogate_keys
from skymart.operators.feeds import validate_flights, clean_lookup_feeds
from skymart.plans.reports import flights
from skymart.schemas import FACT_FLIGHT, FEED_FLIGHTS, STAGED_FLIGHTS
from skymart.sources.catalog import open_tables
from skymart.sources.tables import DataFrameSource
from tests.support import INPUT_TABLES, physical_plan

# Scale the AQE skew thresholds down to the sample tables and disable automatic broadcast joins.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    for name, value in SKEW_JOIN_CONF.items():
        session.conf.set(name, value)
    return session


def with_duplicated_rows(
    session, source_dir: str, table, predicate: str
) -> DataFrameSource:
    dfs = {
        input_table.name: open_tables(session, source_dir).scan(input_table)
        for input_table in INPUT_TABLES
    }
    df, id_col = dfs[table.name], table.columns[0]
    new_ids_expr = f"explode(sequence(-{df.count() // 2}L, -1L)) as {id_col}"
    duplicates_df = (
        df.where(predicate).limit(1).drop(id_col).selectExpr("*", new_ids_expr)
    )
    return DataFrameSource(
        **{**dfs, table.name: df.unionByName(duplicates_df).repartition(8, id_col)}
    )


def count_skew_joins(df) -> int:
    df.toArrow()
    return physical_plan(df).count("skew=true")


@pytest.mark.parametrize(
    "query", [flights.departure_congestion, flights.delay_outliers]
)
def test_flight_level_reports_use_skew_joins(session, sample_tables, query):
    tables = with_duplicated_rows(
        session, sample_tables, FACT_FLIGHT, "not cancelled_flag and arrival_delay = 0"
    )
    assert count_skew_joins(query(session, tables)) >= (
        2 if query is flights.departure_congestion else 1
    )


@pytest.mark.parametrize("operator", [resolve_surrogate_keys, fk_rejects])
def test_key_lookups_use_skew_joins(session, sample_tables, operator):
    tables = with_duplicated_rows(
        session, sample_tables, STAGED_FLIGHTS, "arrival_delay = 0"
    )
    assert count_skew_joins(operator(tables.scan(STAGED_FLIGHTS), tables)) == 3


def test_feed_validation_uses_skew_joins(session, sample_tables):
    tables = with_duplicated_rows(
        session, sample_tables, FEED_FLIGHTS, "cancellation_reason is null"
    )
    assert (
        count_skew_joins(
            validate_flights(tables.scan(FEED_FLIGHTS), *clean_lookup_feeds(tables))
        )
        == 3
    )
