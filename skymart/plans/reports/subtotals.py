"""Reports with subtotals. Facts are pre-aggregated before the grouping sets expand the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, expr, grouping_id, when

from skymart.functions.measures import group_count, group_int_avg, group_sum, percentage
from skymart.operators.grouping import merged_columns, summarize
from skymart.operators.star import StarSchema, star_join, union_airport_roles
from skymart.sources.catalog import Source, Target, open_target


def delay_cube(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Write a cube of traffic, cancellation and delay measures by airline, origin state and year.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes a
    subtotal from a null state.
    """
    dimensions = ["airline_code", "origin_state", "year"]
    measures = {
        "flights": group_count(),
        "cancelled": group_count("cancelled_flag"),
        "total_distance": group_sum("distance"),
        "avg_arrival_delay": group_int_avg("arrival_delay"),
    }
    partial_aggs = (
        StarSchema.open(spark, source)
        .with_attributes("year")
        .partials(dimensions, **measures)
    )
    cube = partial_aggs.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"), *merged_columns(measures)
    )
    return open_target(spark, target).save(
        "delay_cube", cube.select("grouping_level", *dimensions, *measures)
    )


def airport_traffic_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up departures and arrivals by airport (depth 3), city, state and the whole network (depth 0).

    ``parent_share`` is a row's traffic as a percentage of its parent's.
    """
    hierarchy = ["state", "city", "airport_code"]
    flown = StarSchema.open(spark, source).flown()
    routes = summarize(
        flown.facts, ["origin_airport_key", "dest_airport_key"], flights=group_count()
    )
    airport_traffic = star_join(union_airport_roles(routes), flown.tables, hierarchy)
    rollup = airport_traffic.rollup(*hierarchy).agg(
        (len(hierarchy) - bit_count(grouping_id())).alias("depth"),
        expr("sum(if(airport_role = 'Origin', flights, 0)) as departures"),
        expr("sum(if(airport_role = 'Destination', flights, 0)) as arrivals"),
    )

    # A window sum over sibling rows gives the parent total, avoiding a join to the parent level.
    sibling_window = (
        "partition by depth, if(depth > 1, state, null), if(depth > 2, city, null)"
    )
    share = percentage(
        expr("departures + arrivals"),
        expr(f"sum(departures + arrivals) over ({sibling_window})"),
    )
    parent_share = when(col("depth") > 0, share).alias("parent_share")
    return rollup.select("depth", *hierarchy, "departures", "arrivals", parent_share)
