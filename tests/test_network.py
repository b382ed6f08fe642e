"""Test graph queries that SQL cannot express against dense matrix reference implementations."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from skymart.operators.graphs.communities import select_compatible_moves
from skymart.plans.network import airports
from skymart.plans.sql import FACTS_CTE
from tests.support import fact, collect_sorted_rows, run_sql, write_star_schema


@pytest.fixture(scope="module")
def odd_network(tmp_path_factory) -> str:
    """Write a directed cycle, a diamond ending in a sink, a disconnected pair, and flights that add no edge."""
    routes = [
        *pairwise([1, 2, 3, 4, 5, 6, 7, 1]),
        (1, 10),
        (1, 10),
        (10, 11),
        (10, 12),
        (11, 13),
        (12, 13),
        (20, 21),
    ]
    excluded_flights = [fact(30, 30), fact(13, 31, cancelled_flag=True)]
    return write_star_schema(
        tmp_path_factory.mktemp("network"),
        [fact(*route) for route in [*routes, (21, 20)]] + excluded_flights,
    )


@pytest.fixture(params=["sample_tables", "odd_network", "awkward_tables"])
def network(request) -> tuple[str, list[str], np.ndarray]:
    """Return the tables directory, sorted airport codes, and adjacency matrix weighted by flight count."""
    tables_dir = request.getfixturevalue(request.param)
    route_clauses = (
        "from facts where not cancelled_flag and origin_code != dest_code group by all"
    )
    routes = collect_sorted_rows(
        run_sql(
            tables_dir,
            f"with {FACTS_CTE} select origin_code, dest_code, count(*) {route_clauses}",
        )
    )
    codes = sorted({code for route in routes for code in route[:2]})
    adjacency = np.zeros((len(codes), len(codes)))
    for origin, dest, count in routes:
        adjacency[codes.index(origin), codes.index(dest)] = count
    return tables_dir, codes, adjacency


def fewest_legs(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute all-pairs shortest path lengths (in hops) and shortest path counts using matrix powers."""
    walks = path_counts = np.eye(len(adjacency))
    hops = np.where(path_counts > 0, 0, np.inf)
    while walks.any():
        walks = (walks @ (adjacency > 0)) * np.isinf(hops)
        hops = np.where(walks > 0, hops[np.isfinite(hops)].max() + 1, hops)
        path_counts = path_counts + walks
    return hops, path_counts


def modularity(weights: np.ndarray, labels: np.ndarray) -> float:
    modularity_matrix = (
        weights - np.outer(weights.sum(0), weights.sum(0)) / weights.sum()
    )
    return modularity_matrix[labels[:, None] == labels].sum() / weights.sum()


def greedy_modularity_communities(weights: np.ndarray) -> np.ndarray:
    """Repeatedly merge the two communities with the largest modularity gain and return the node labels."""
    modularity_matrix = (
        weights - np.outer(weights.sum(0), weights.sum(0)) / weights.sum()
    )
    labels = np.arange(len(weights))
    while (gains := np.triu(modularity_matrix, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        modularity_matrix[target] += modularity_matrix[source]
        modularity_matrix[:, target] += modularity_matrix[:, source]
        modularity_matrix[source] = modularity_matrix[:, source] = 0
        labels[labels == source] = target
    return labels


def test_pagerank_matches_exact_solution(spark, network):
    tables_dir, codes, adjacency = network
    n = len(codes)
    departures = adjacency.sum(1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, adjacency / np.maximum(departures, 1), 1 / n
    )
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    actual_codes, actual_departures, scores = zip(
        *collect_sorted_rows(airports.airport_pagerank(spark, tables_dir))
    )
    assert (list(actual_codes), list(actual_departures)) == (
        codes,
        departures.ravel().tolist(),
    )
    assert scores == pytest.approx(expected, rel=1e-9)


def test_betweenness_matches_shortest_path_fractions(spark, network):
    tables_dir, codes, adjacency = network
    hops, path_counts = fewest_legs(adjacency)
    expected = []
    for via, code in enumerate(codes):
        on_shortest_path = np.isfinite(hops) & (hops[:, [via]] + hops[[via]] == hops)
        on_shortest_path[via] = on_shortest_path[:, via] = False
        betweenness = (
            np.outer(path_counts[:, via], path_counts[via])[on_shortest_path]
            / path_counts[on_shortest_path]
        ).sum()
        expected.append(
            (
                code,
                pytest.approx(betweenness, rel=1e-9),
                np.isfinite(hops[via]).sum() - 1,
            )
        )
    assert (
        collect_sorted_rows(airports.airport_betweenness(spark, tables_dir)) == expected
    )


def test_communities_are_connected_with_modularity_comparable_to_greedy_baseline(
    spark, network
):
    tables_dir, codes, adjacency = network
    weights = adjacency + adjacency.T
    actual_codes, movements, communities = map(
        list, zip(*collect_sorted_rows(airports.airport_communities(spark, tables_dir)))
    )
    assert (actual_codes, movements) == (codes, weights.sum(0).tolist())
    labels = np.array([codes.index(community) for community in communities])
    for label in set(labels):
        members = np.flatnonzero(labels == label)
        assert members[0] == label
        assert np.isfinite(fewest_legs(weights[np.ix_(members, members)])[0]).all()
    assert (
        modularity(weights, labels)
        >= modularity(weights, greedy_modularity_communities(weights)) - 0.03
    )


def test_two_cliques_with_a_bridge_are_two_communities(spark, tmp_path):
    routes = [*combinations(range(1, 5), 2), *combinations(range(5, 9), 2), (4, 5)]
    communities_df = airports.airport_communities(
        spark, write_star_schema(tmp_path, [fact(*route) for route in routes])
    )
    assert [community for _, _, community in collect_sorted_rows(communities_df)] == [
        "P01"
    ] * 4 + ["P05"] * 4


def test_selects_highest_gain_move_and_rejects_conflicting_moves(spark):
    candidate_moves_df = spark.sql(
        """values (1, 50, 'a', 'b', 5d), (2, 10, 'c', 'b', 2d), (3, 10, 'b', 'a', 4d), (4, 1, 'd', 'b', 1d)
        as wishes (node, strength, community, target, gain)"""
    )
    assert collect_sorted_rows(
        select_compatible_moves(candidate_moves_df, total=100), "node", "target"
    ) == [(1, "b"), (2, None), (3, None), (4, "b")]


def test_long_path_with_shuffled_node_ids_is_one_component(spark, tmp_path):
    path_nodes = Random(0).sample(range(1, 100), 99)
    components_df = airports.airline_network_components(
        spark, write_star_schema(tmp_path, [fact(*leg) for leg in pairwise(path_nodes)])
    )
    assert set(collect_sorted_rows(components_df, "component", "component_size")) == {
        ("P01", 99)
    }


@pytest.mark.parametrize(
    "query",
    [
        airports.airport_pagerank,
        airports.airport_betweenness,
        airports.airport_communities,
    ],
)
def test_empty_fact_table_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
