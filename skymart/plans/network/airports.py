"""Centrality, reachability and community detection on the airport route graph.

The fact table is scanned once and aggregated to routes; later iterations use only those routes. A route requires
at least one non-cancelled flight between two different airports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skymart.functions.measures import group_count
from skymart.functions.times import HOUR, epoch_to_time, epoch_to_date, to_epoch_seconds
from skymart.operators.graphs.communities import detect_communities
from skymart.operators.graphs.components import connected_components
from skymart.operators.graphs.indexing import IndexedGraph
from skymart.operators.graphs.pagerank import pagerank
from skymart.operators.graphs.paths import (
    betweenness,
    earliest_arrivals,
    shortest_paths,
)
from skymart.operators.star import StarSchema, star_join
from skymart.sources.catalog import Source
from skymart.sources.scratch import materialize

_EDGE_COLUMN_MAPPING = {"origin_code": "src", "dest_code": "dst"}


def _read_flown_flights(spark: SparkSession, source: Source) -> StarSchema:
    return (
        StarSchema.open(spark, source)
        .flown()
        .where("origin_airport_key != dest_airport_key")
    )


def _as_edges(routes: DataFrame) -> DataFrame:
    return routes.withColumnsRenamed(_EDGE_COLUMN_MAPPING).where("src != dst")


def _build_route_graph(
    spark: SparkSession, source: Source, within: Sequence[str] = ()
) -> IndexedGraph:
    """Build a directed graph of routes between airport codes, weighted by flight count."""
    routes = _read_flown_flights(spark, source).summarize(
        [*within, *_EDGE_COLUMN_MAPPING], weight=group_count()
    )
    return IndexedGraph.from_named_edges(_as_edges(routes), within)


def airport_pagerank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank, with routes weighted by flight count."""
    graph = _build_route_graph(spark, source)
    return graph.with_names(pagerank(graph.edges, damping), "node").toDF(
        "airport_code", "departures", "score"
    )


def airline_network_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of each airline's network, each labelled by its lowest airport code."""
    graph = _build_route_graph(spark, source, within=["airline_code"])
    components = connected_components(graph.edges)
    with_sizes = components.join(
        components.groupBy("component").agg(count("*").alias("component_size")),
        "component",
    )
    labelled = graph.with_names(with_sizes, "component").join(graph.nodes, "node")
    return labelled.selectExpr(
        "airline_code", "name as airport_code", "component", "component_size"
    )


def airport_shortest_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum leg count and minimum distance in miles from each airport to every other reachable one."""
    star = _read_flown_flights(spark, source).where("distance > 0")
    distances_by_key = star.facts.groupBy("origin_airport_key", "dest_airport_key").agg(
        F.min("distance").alias("length")
    )
    routes = (
        star_join(distances_by_key, star.tables, [*_EDGE_COLUMN_MAPPING])
        .groupBy(*_EDGE_COLUMN_MAPPING)
        .agg(F.min("length").alias("length"))
    )
    graph = IndexedGraph.from_named_edges(_as_edges(routes))
    paths = graph.with_names(shortest_paths(graph.edges), "start", "node")
    return paths.toDF("origin_code", "dest_code", "fewest_legs", "shortest_distance")


def airport_betweenness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each airport's betweenness centrality, measuring path length by leg count."""
    graph = _build_route_graph(spark, source)
    return graph.with_names(betweenness(graph.edges), "node").withColumnRenamed(
        "node", "airport_code"
    )


def airport_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities of airports with more flights between them than expected from their traffic volumes."""
    graph = _build_route_graph(spark, source)
    communities = graph.with_names(detect_communities(graph.edges), "node", "community")
    return communities.toDF("airport_code", "movements", "community")


def earliest_reach_from_hub(
    spark: SparkSession, source: Source, connection_seconds: int = 3 * HOUR
) -> DataFrame:
    """For each source year, find the earliest final-leg departure to each airport reachable from the busiest one.

    Arrival times are not recorded, so a connection needs ``connection_seconds`` between the two departures.
    """
    flights = _as_edges(
        _read_flown_flights(spark, source)
        .departed()
        .join("flight_date", *_EDGE_COLUMN_MAPPING)
    )
    departure_epoch = to_epoch_seconds(col("flight_date"), col("departure_time")).alias(
        "moment"
    )
    timetable = materialize(
        flights.select("source_year", "src", "dst", departure_epoch)
    )

    origin_counts = timetable.groupBy("source_year", "src").agg(
        count("*").alias("flights")
    )
    hubs = materialize(
        origin_counts.groupBy("source_year").agg(
            expr("min_by(src, struct(-flights, src)) as node")
        )
    )
    reachable = earliest_arrivals(timetable, hubs, ["source_year"], connection_seconds)
    return reachable.join(
        hubs.withColumnRenamed("node", "hub_code"), "source_year"
    ).select(
        "source_year",
        col("node").alias("airport_code"),
        "hub_code",
        epoch_to_date(col("moment")).alias("reach_date"),
        epoch_to_time(col("moment")).alias("reach_time"),
    )
