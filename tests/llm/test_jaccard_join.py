from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from skymart.llm import set_clusters, token_groups
from skymart.llm.batches import Ragged
from skymart.llm.components import connected_components
from skymart.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    part_signatures,
    partitions,
)
from skymart.llm.token_groups import SetGroup, filter_by_overlap_bound
from tests.llm.support import (
    closure,
    documents,
    replace_random_words,
    random_text,
    shingle_set,
)
from tests.support import fail_first_task_attempt, collect_sorted_rows


def _build_corpus() -> list[tuple]:
    base_text = random_text("family", 150)
    chain_words = random_text("chain", 400).split()
    boilerplate = random_text("boilerplate", 60)
    texts = [replace_random_words(base_text, seed, seed % 6) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 8)]
    texts += [" ".join(chain_words[:size]) for size in range(1, 70)]
    texts += [f"{random_text(seed, 5 + seed)} {boilerplate}" for seed in range(25)]
    texts += [
        "One  TWO",
        "one\ttwo\n",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "",
        " \n",
        None,
        None,
    ]
    texts += [
        "x " * 500,
        "x x x",
        random_text("book", 30_000),
        replace_random_words(random_text("book", 30_000), 1, 40),
    ]
    Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    return (
        rows
        + rows[:4]
        + [
            (7, random_text("same id", 30)),
            (None, base_text),
            (None, "nameless"),
            (None, "nameless"),
        ]
    )


def _brute_force_jaccard_join(
    rows: list[tuple], width: int, percent: int
) -> tuple[list[tuple], dict[int, set]]:
    shingles = [shingle_set(text, width) for _, text in rows]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = closure(range(len(rows)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    min_doc_ids = [
        min((rows[m][0] for m in components[n] if rows[m][0] is not None), default=None)
        for n in range(len(rows))
    ]
    return [
        (row[0], len(shingles[n]), min_doc_ids[n], degrees[n])
        for n, row in enumerate(rows)
    ], components


@pytest.mark.parametrize(
    "width, percent, sets_per_group", [(3, 90, 8), (5, 80, 128), (2, 50, 3)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, width, percent, sets_per_group
):
    rows = _build_corpus()
    result = jaccard_join(
        fail_first_task_attempt(documents(spark, rows)),
        width,
        percent / 100,
        sets_per_group,
    )
    assert Counter(collect_sorted_rows(result)) == Counter(
        _brute_force_jaccard_join(rows, width, percent)[0]
    )


@pytest.mark.parametrize("width, percent, sets_per_group", [(3, 90, 2), (5, 80, 4)])
def test_skipping_intra_component_edges_preserves_components(
    spark, monkeypatch, width, percent, sets_per_group
):
    monkeypatch.setattr(set_clusters, "GROUPS_PER_PROBE", 1)
    monkeypatch.setattr(token_groups, "MEETINGS_PER_LANE", 3)
    rows = _build_corpus()
    result = jaccard_join(
        documents(spark, rows), width, percent / 100, sets_per_group, count_links=False
    )
    assert Counter(collect_sorted_rows(result)) == Counter(
        row[:3] for row in _brute_force_jaccard_join(rows, width, percent)[0]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def compare_groups_spy(matrix, group_pairs, threshold):
        pair_counts.append(group_pairs.distinct().count())
        return token_groups.compare_groups(matrix, group_pairs, threshold)

    monkeypatch.setattr(set_clusters, "compare_groups", compare_groups_spy)
    original = random_text("original", 200)
    size = 2000
    sets_per_group = 8
    rows = [(n, replace_random_words(original, n, 1)) for n in range(size)] + [
        (size, replace_random_words(original, size, 5))
    ]
    result = jaccard_join(
        documents(spark, rows), 3, 0.9, sets_per_group, count_links=False
    )
    assert Counter(collect_sorted_rows(result, "component_id")) == {
        (0,): size,
        (size,): 1,
    }
    assert sum(pair_counts) < 10 * size / sets_per_group


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = _build_corpus()
    expected, components = _brute_force_jaccard_join(rows, 5, 80)
    deduplicated = collect_sorted_rows(drop_near_duplicates(documents(spark, rows)))
    assert set(deduplicated) <= set(rows)
    assert Counter(row[0] for row in deduplicated) == Counter(
        expected[n][2] for n in components if n == min(components[n])
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 3), Fraction(1)]
)
def test_candidate_sets_share_partitioning_with_more_parts_than_differences(threshold):
    for small_size in range(1, 150):
        for large_size in range(small_size, int(small_size / threshold) + 1):
            min_overlap = -(-(small_size + large_size) * threshold // (1 + threshold))
            small_schemes, large_schemes = partitions(
                small_size, threshold
            ), partitions(large_size, threshold)
            tolerated_diffs = [
                a[0] - max(a[1], b[1])
                for a in small_schemes
                for b in large_schemes
                if a[0] == b[0] and min(a[1], b[1]) > 0
            ]
            assert max(tolerated_diffs) >= small_size + large_size - 2 * min_overlap


def test_each_token_affects_exactly_one_part_signature():
    tokens = np.sort(
        np.r_[
            np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 98),
            -(2**63),
            2**63 - 1,
        ]
    )
    baseline_hashes = part_signatures(Ragged.of([tokens]), Fraction(1)).hashes
    for index in range(len(tokens)):
        assert (
            part_signatures(Ragged.of([np.delete(tokens, index)]), Fraction(1)).hashes
            != baseline_hashes
        ).sum() == 1


def test_overlap_bound_prunes_queries_that_cannot_match_group():
    queries = SetGroup(None, np.array([100, 100, 50, 200]), None, None, None)
    target = SetGroup(None, np.array([90, 110]), None, None, None)
    assert filter_by_overlap_bound(
        queries, target, np.array([90, 89, 50, 200]), Fraction(9, 10)
    ).tolist() == [0]


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1), (5, 5)]
    )
    actual = collect_sorted_rows(
        connected_components(
            spark.createDataFrame(edges, "src bigint, dst bigint"), edges_per_task=20
        )
    )
    components = closure({node for edge in edges for node in edge}, edges)
    assert len(actual) == len(components) and all(
        label in components[node] for node, label in actual
    )
    assert len({label for _, label in actual}) == 3


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
