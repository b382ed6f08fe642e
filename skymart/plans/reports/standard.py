"""The nine standard reports, and the job that publishes them.

They count every fact, cancelled or repeated, and group by display name, so two airports or airlines with one name
share a row. Average delays are whole minutes, truncated toward zero, unless ``exact`` is set. ``more_than`` hides
groups too small to mean much: a group needs strictly more facts than that.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skymart.functions.measures import (
    Measure,
    group_count,
    group_flag_rate,
    group_int_avg,
    group_sum,
)
from skymart.operators.checks import count_table_rows
from skymart.operators.grouping import (
    Measures,
    merged_columns,
    partial_columns,
    sort_by_measure,
    sort_by_period,
)
from skymart.operators.star import star_join, union_airport_roles
from skymart.schemas import FACT_FLIGHT, Table
from skymart.session import map_concurrently
from skymart.sources.catalog import Source, Target, open_tables, open_target
from skymart.sources.scratch import materialize
from skymart.sources.tables import Tables

ROUTE = ("origin", "destination")
AIRLINE_MONTH = ("airline", "year", "month")

# The measures of the reports, by the column that shows them. ``exact`` matters to the averages only.
_MEASURES: dict[str, Callable[[bool], Measure]] = {
    "flights": lambda exact: group_count(),
    "daily_cancellations": lambda exact: group_count("cancelled_flag"),
    "cancellation_rate": lambda exact: group_flag_rate("cancelled_flag"),
    "total_distance": lambda exact: group_sum("distance"),
    "avg_arrival_delay": lambda exact: group_int_avg("arrival_delay", exact),
    "avg_departure_delay": lambda exact: group_int_avg("departure_delay", exact),
}
_DELAYS = ("avg_arrival_delay", "avg_departure_delay")

# Every report starts by reducing the facts on one of these two pairs of keys.
_BY_ROUTE = ("origin_airport_key", "dest_airport_key")
_BY_AIRLINE_DAY = ("airline_key", "date_key")


@dataclass(frozen=True)
class Reduced:
    """A warehouse whose two reductions are already computed. The reports accept it in place of a source."""

    warehouse: Tables
    sums: Mapping[tuple[str, str], DataFrame]


def _preaggregate_facts(
    warehouse: Tables, keys: tuple[str, str], measures: Measures
) -> DataFrame:
    return warehouse.scan(FACT_FLIGHT).groupBy(*keys).agg(*partial_columns(measures))


def _build_report(
    spark: SparkSession,
    source: Source | Reduced,
    keys: tuple[str, str],
    by: Sequence[str],
    shown: Sequence[str],
    more_than: int = 0,
    exact: bool = False,
) -> DataFrame:
    """The ``shown`` measures per group of dimension attributes, unordered."""
    measures = {name: _MEASURES[name](exact) for name in ("flights", *shown)}
    if isinstance(source, Reduced):
        warehouse = source.warehouse
        sums = source.sums[keys]
    else:
        warehouse = open_tables(spark, source)
        sums = _preaggregate_facts(warehouse, keys, measures)
    if "airport_role" in by:
        sums = union_airport_roles(sums)
    groups = star_join(sums, warehouse, by).groupBy(*by).agg(*merged_columns(measures))
    return groups.where(col("flights") > more_than).select(*by, *shown)


def route_delays(
    spark: SparkSession,
    source: Source | Reduced,
    more_than: int = 50,
    exact: bool = False,
) -> DataFrame:
    """Flights and average arrival delay of each busy route, unordered. A to B and B to A are different routes."""
    by = ("origin", "origin_state", "destination", "dest_state")
    routes = _build_report(
        spark, source, _BY_ROUTE, by, ["flights", "avg_arrival_delay"], more_than, exact
    )
    return routes.withColumnRenamed("dest_state", "destination_state")


def route_avg_delay(
    spark: SparkSession,
    source: Source | Reduced,
    more_than: int = 50,
    exact: bool = False,
) -> DataFrame:
    """Average arrival delay of each busy route, worst first."""
    return sort_by_measure(
        route_delays(spark, source, more_than, exact).drop("flights"),
        "avg_arrival_delay",
    )


def airport_role_delay(
    spark: SparkSession,
    source: Source | Reduced,
    more_than: int = 50,
    exact: bool = False,
) -> DataFrame:
    """Each airport's average departure delay as an origin and average arrival delay as a destination."""
    by = ("airport_name", "state", "airport_role")
    roles = _build_report(
        spark, source, _BY_ROUTE, by, ["flights", *_DELAYS], more_than, exact
    )
    delay = "if(airport_role = 'Origin', avg_departure_delay, avg_arrival_delay) as avg_delay"
    return sort_by_measure(
        roles.selectExpr(*by, delay, "flights as num_flights"), "avg_delay"
    )


def route_total_distance(spark: SparkSession, source: Source | Reduced) -> DataFrame:
    """Miles scheduled on each route, largest first."""
    return sort_by_measure(
        _build_report(spark, source, _BY_ROUTE, ROUTE, ["total_distance"]),
        "total_distance",
    )


def route_cancellation_rate(
    spark: SparkSession, source: Source | Reduced, more_than: int = 50
) -> DataFrame:
    """Percentage of flights cancelled on each busy route, highest first."""
    routes = _build_report(
        spark, source, _BY_ROUTE, ROUTE, ["cancellation_rate"], more_than
    )
    return sort_by_measure(routes, "cancellation_rate")


def airline_monthly_delay(
    spark: SparkSession, source: Source | Reduced, exact: bool = False
) -> DataFrame:
    """Each airline's average arrival and departure delay, month by month."""
    months = _build_report(
        spark, source, _BY_AIRLINE_DAY, AIRLINE_MONTH, _DELAYS, exact=exact
    )
    return sort_by_period(months, "avg_arrival_delay")


def airline_monthly_flights(spark: SparkSession, source: Source | Reduced) -> DataFrame:
    """Each airline's number of flights, month by month."""
    months = _build_report(spark, source, _BY_AIRLINE_DAY, AIRLINE_MONTH, ["flights"])
    return sort_by_period(
        months.withColumnRenamed("flights", "total_flights"), "total_flights"
    )


def airline_monthly_cancellation_rate(
    spark: SparkSession, source: Source | Reduced, more_than: int = 100
) -> DataFrame:
    """Each airline's cancellation percentage in the months in which it had enough flights."""
    months = _build_report(
        spark, source, _BY_AIRLINE_DAY, AIRLINE_MONTH, ["cancellation_rate"], more_than
    )
    return sort_by_period(months, "cancellation_rate")


def dest_state_cancellation_rate(
    spark: SparkSession, source: Source | Reduced, more_than: int = 50
) -> DataFrame:
    """Percentage of flights cancelled by destination state, highest first."""
    states = _build_report(
        spark, source, _BY_ROUTE, ["dest_state"], ["cancellation_rate"], more_than
    )
    return sort_by_measure(states, "cancellation_rate")


def day_of_month_cancellations(
    spark: SparkSession, source: Source | Reduced
) -> DataFrame:
    """Cancellations on each day of the month, pooled over all months and years."""
    days = _build_report(
        spark, source, _BY_AIRLINE_DAY, ["day"], ["daily_cancellations"]
    )
    return sort_by_measure(days, "daily_cancellations")


STANDARD_REPORTS = (
    route_avg_delay,
    airport_role_delay,
    route_total_distance,
    route_cancellation_rate,
    airline_monthly_delay,
    airline_monthly_flights,
    airline_monthly_cancellation_rate,
    dest_state_cancellation_rate,
    day_of_month_cancellations,
)


def publish_reports(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store all nine reports of one state of the warehouse, and return each one's number of rows.

    The facts are scanned twice, not nine times. The results replace the previous ones together, so readers of
    ``target`` never see a mix of two runs.
    """
    warehouse = open_tables(spark, source)
    measures = {name: measure(False) for name, measure in _MEASURES.items()}
    both = (_BY_ROUTE, _BY_AIRLINE_DAY)
    sums = map_concurrently(
        spark,
        lambda keys: materialize(_preaggregate_facts(warehouse, keys, measures)),
        both,
    )
    reduced = Reduced(warehouse, dict(zip(both, sums)))
    published = open_target(spark, target)

    with published.change() as change:

        def write(report: Callable[..., DataFrame]) -> Table:
            rows = report(spark, reduced)
            table = Table.like(report.__name__, rows)
            change.replace(table, rows)
            return table

        tables = map_concurrently(
            spark, write, STANDARD_REPORTS, at_once=len(STANDARD_REPORTS)
        )
    return count_table_rows(
        {table.name: published.scan(table) for table in tables}
    ).toDF("report", "row_count")
