"""Cluster similar sets by comparing candidate groups from the token-group matrix and finding connected components.

Two groups are a candidate pair if they share a probe (a rare signature). A large cluster of near duplicates would
produce a quadratic number of pairs, nearly all of them redundant. Groups that share a hot probe are therefore first
compared with only a few hubs. A second pass compares only sets still in different clusters, so no connectivity is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from skymart.llm.batches import Ragged
from skymart.llm.components import connected_components
from skymart.llm.documents import materialize_lookup
from skymart.llm.intermediates import materialize, materialize_with_metrics
from skymart.llm.screening import Signatures
from skymart.llm.token_groups import SETS_PER_GROUP, build_matrix, compare_groups

# A probe in more than GROUPS_PER_PROBE groups is hot, and its largest group is its hub. Both settings only affect cost.
GROUPS_PER_PROBE = 8
HUBS_PER_GROUP = 3

# Sentinel ``family`` for sets outside any large cluster. Other families are identified by a set id.
_LOOSE = -1


def _select_probes(
    sets: DataFrame, signature_fn: Callable[[Ragged], Signatures]
) -> DataFrame:
    """Return each candidate set's rarest shared signatures and the smallest id of a set that has any of them.

    This is prefix filtering: a match shares ``needed`` signatures, so the ``needed - 1`` most frequent can be dropped.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, min_overlap = signature_fn(Ragged.from_arrow(batch["tokens"]))
            yield pa.record_batch(
                {
                    "set_id": batch["set_id"].take(rows),
                    "hash": hashes,
                    "needed": min_overlap,
                }
            )

    signatures = materialize(
        sets.select("set_id", "tokens").mapInArrow(
            compute_signatures, "set_id bigint, hash bigint, needed bigint"
        )
    )
    counts = signatures.groupBy("hash").agg(
        count("*").alias("holders"), F.min("set_id").alias("leader")
    )
    shared = signatures.join(
        materialize(counts.where("holders > 1")), "hash"
    ).repartition("set_id")
    frequency_window = Window.partitionBy("set_id", "needed").orderBy(
        desc("holders"), "hash"
    )
    rare = shared.withColumn("place", row_number().over(frequency_window)).where(
        "place >= needed"
    )
    return rare.groupBy("set_id").agg(
        F.min("leader").alias("leader"), collect_list("hash").alias("probes")
    )


def _build_probe_index(matrix: DataFrame) -> DataFrame:
    return matrix.selectExpr(
        "explode(probes) as probe", "group_id", "size(set_ids) as members"
    )


def _self_pairs(matrix: DataFrame) -> DataFrame:
    return matrix.where("size(set_ids) > 1").selectExpr(
        "group_id as query_id", "group_id as target_id"
    )


def _shared_probe_pairs(index: DataFrame) -> DataFrame:
    queries, targets = (
        index.selectExpr("probe", f"group_id as {side}")
        for side in ("query_id", "target_id")
    )
    return queries.join(targets, "probe").where("query_id > target_id").drop("probe")


def _hub_pairs(index: DataFrame, hot_probes: DataFrame) -> DataFrame:
    """Pair each group with the hubs of its hottest probes. Sets left unconnected are compared in the second pass."""
    hubs = (
        index.join(hot_probes, "probe")
        .groupBy("group_id", "hub")
        .agg(F.max("holders").alias("holders"))
    )
    hub_rank = row_number().over(
        Window.partitionBy("group_id").orderBy(desc("holders"), "hub")
    )
    top_hubs = hubs.withColumn("place", hub_rank).where(col("place") <= HUBS_PER_GROUP)
    return top_hubs.selectExpr("group_id as query_id", "hub as target_id")


def _cross_family_pairs(index: DataFrame) -> DataFrame:
    """Pair groups from different families that share a probe, without generating pairs within a family."""
    queries = index.selectExpr("probe", "family as own", "group_id as query_id")
    target_families = queries.join(
        index.select("probe", "family").distinct(), "probe"
    ).where("own < family")
    return target_families.join(index, ["probe", "family"]).selectExpr(
        "query_id", "group_id as target_id"
    )


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("set_id as src", "root as dst")
    ).withColumnRenamed("node", "set_id")


def _find_unresolved_probes(
    probes: DataFrame, hot_probes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Filter ``probes`` to hot probes that span multiple components, and add each set's component."""
    set_probes = probes.selectExpr("set_id", "explode(probes) as probe").join(
        hot_probes, "probe", "left_semi"
    )
    set_probes = set_probes.join(labels, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
    set_probes = materialize(set_probes)
    agg_exprs = F.min("set_id").alias("leader"), expr(
        "min(component) != max(component) as divided"
    )
    unresolved_probes = materialize_lookup(
        set_probes.groupBy("probe").agg(*agg_exprs).where("divided")
    )
    by_set = set_probes.join(unresolved_probes, "probe").groupBy("set_id", "component")
    return by_set.agg(
        F.min("leader").alias("leader"), collect_list("probe").alias("probes")
    )


def _find_remaining_links(
    sets: DataFrame, unresolved: DataFrame, threshold: Fraction, sets_per_group: int
) -> DataFrame:
    """Link unresolved sets. Each large component is regrouped as its own family to skip comparisons within it."""
    large_components = (
        unresolved.groupBy("component").count().where(col("count") >= sets_per_group)
    )
    assignments = unresolved.join(
        materialize_lookup(
            large_components.selectExpr("component", "component as family")
        ),
        "component",
        "left",
    )
    assignments = assignments.fillna(_LOOSE, ["family"])
    matrix = build_matrix(
        sets,
        assignments.withColumn("leader", struct("family", "leader")),
        sets_per_group,
    )
    labeled_groups = matrix.join(
        assignments.selectExpr("set_id as group_id", "family"), "group_id"
    )
    index = materialize(
        labeled_groups.selectExpr("explode(probes) as probe", "group_id", "family")
    )
    is_unassigned = col("family") == _LOOSE
    unassigned_pairs = _shared_probe_pairs(index.where(is_unassigned)).union(
        _self_pairs(labeled_groups.where(is_unassigned))
    )
    return compare_groups(
        matrix, _cross_family_pairs(index).union(unassigned_pairs), threshold
    )


def _find_components(
    sets: DataFrame, probes: DataFrame, threshold: Fraction, sets_per_group: int
) -> DataFrame:
    """Return ``set_id`` and ``component`` for each set with at least one link."""
    matrix = build_matrix(sets, probes, sets_per_group)
    index = _build_probe_index(matrix)
    largest_group = expr("max(struct(members, group_id)).group_id as hub")
    hot_probes = index.groupBy("probe").agg(largest_group, count("*").alias("holders"))
    hot_probes = materialize_lookup(hot_probes.where(col("holders") > GROUPS_PER_PROBE))
    candidate_pairs = _shared_probe_pairs(
        index.join(hot_probes, "probe", "left_anti")
    ).union(_hub_pairs(index, hot_probes))
    links = compare_groups(
        matrix, candidate_pairs.union(_self_pairs(matrix)), threshold
    )
    labels = _label_components(links)
    if hot_probes.isEmpty():
        return labels
    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_probes(probes, hot_probes, labels), sets=count("*")
    )
    if not metrics["sets"]:
        return labels
    return _label_components(
        links.union(_find_remaining_links(sets, unresolved, threshold, sets_per_group))
    )


def _find_components_with_counts(
    sets: DataFrame, probes: DataFrame, threshold: Fraction, sets_per_group: int
) -> DataFrame:
    """Like ``_find_components``, but compute every link to add ``partners``, the row count of each set's neighbors."""
    matrix = build_matrix(sets, probes, sets_per_group)
    links = compare_groups(
        matrix,
        _shared_probe_pairs(_build_probe_index(matrix)).union(_self_pairs(matrix)),
        threshold,
    )
    return _label_components(links).join(
        links.groupBy("set_id").agg(F.sum("partners").alias("partners")), "set_id"
    )


def cluster_sets(
    members: DataFrame,
    signature_fn: Callable[[Ragged], Signatures],
    threshold: Fraction,
    sets_per_group: int = SETS_PER_GROUP,
    count_links: bool = False,
) -> DataFrame:
    """Link sets with a Jaccard similarity of at least ``threshold`` and cluster them into connected components.

    ``members`` is a materialized table with an orderable ``member``, its non-empty sorted ``tokens`` and their
    ``digest``. ``signature_fn`` returns the signatures used to find candidates, each tagged with the minimum number
    that a matching set must share. Identical sets are deduplicated before comparison.

    Returns one row per linked input row, with its ``member`` and the ``first`` and ``last`` member of its cluster.
    ``count_links`` adds ``n_links``, the number of other rows it links to, and does not affect the clusters.
    """
    member_bounds = F.min("member").alias("first"), F.max("member").alias("last")
    sets = members.groupBy("digest").agg(
        count("*").alias("copies"), first("tokens").alias("tokens"), *member_bounds
    )
    sets = materialize(
        sets.withColumns(
            {"size": size("tokens"), "set_id": monotonically_increasing_id()}
        )
    )

    components_fn = _find_components_with_counts if count_links else _find_components
    labels = components_fn(
        sets, materialize(_select_probes(sets, signature_fn)), threshold, sets_per_group
    )
    linked = sets.join(labels, "set_id", "left").where(
        "component is not null or copies > 1"
    )
    n_links = ["coalesce(partners, 0) + copies - 1 as n_links"] if count_links else []
    linked = materialize(
        linked.selectExpr(
            "digest", "first", "last", "nvl(component, set_id) as cluster", *n_links
        )
    )
    clusters = materialize_lookup(
        linked.groupBy("cluster").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    )
    assignments = members.select("member", "digest").join(
        linked.drop("first", "last"), "digest"
    )
    return assignments.join(clusters, "cluster").drop("cluster", "digest")
