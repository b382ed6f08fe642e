"""Exact Jaccard similarity join on sets using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its members' tokens.
A set's overlap with that union is an upper bound on its overlap with any member, so only sets that pass the bound
are compared with the members. Comparing two groups emits one row per matched set rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, ceil, count, expr, greatest, struct

from skymart.llm.batches import Ragged
from skymart.llm.components import find_local_components
from skymart.llm.documents import materialize_lookup
from skymart.llm.intermediates import materialize

SETS_PER_GROUP = 128
TOKENS_PER_GROUP = 1 << 18
MEETINGS_PER_LANE = 32

# Number of a group's tokens to unpack per block.
_TOKENS_AT_ONCE = 1 << 14


class SetGroup(NamedTuple):
    """One row of the matrix. ``holders`` is a membership bitmap with one bit per ``union`` token and member set."""

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    holders: np.ndarray

    @classmethod
    def read(cls, stored: pa.StructScalar) -> SetGroup:
        *member_fields, union = (
            stored[name].values.to_numpy() for name in cls._fields[:-1]
        )
        return cls(
            *member_fields,
            union,
            np.frombuffer(stored["holders"].as_buffer(), np.uint8).reshape(
                len(union), -1
            ),
        )

    def unpack(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the 0/1 membership matrix for the given indices into ``union``, one block of tokens at a time."""
        for start in range(0, len(tokens), _TOKENS_AT_ONCE):
            yield np.unpackbits(
                self.holders[tokens[start : start + _TOKENS_AT_ONCE]],
                axis=1,
                count=len(self.set_ids),
            )


def set_digests(sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each sorted set."""
    return pa.array(
        [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets], pa.binary()
    )


def _build_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for members in batch["members"]:
            set_ids, copies, tokens, probes = members.values.flatten()
            sets = Ragged.from_arrow(tokens)
            union, token_idx = np.unique(sets.values, return_inverse=True)
            membership = np.zeros((len(union), len(set_ids)), bool)
            membership[token_idx, sets.rows()] = True
            bitmap = np.packbits(membership, axis=1).tobytes()
            probes = np.unique(probes.flatten().to_numpy())
            rows.append(
                (
                    set_ids.to_numpy(),
                    sets.sizes(),
                    copies.to_numpy(),
                    union,
                    bitmap,
                    probes,
                )
            )
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)],
            names=[*SetGroup._fields, "probes"],
        )


def build_matrix(sets: DataFrame, probes: DataFrame, sets_per_group: int) -> DataFrame:
    """Build the matrix by grouping sets by ``leader``, hash-splitting groups that have too many sets or tokens."""
    with_sizes = probes.join(sets.select("set_id", "size"), "set_id")
    load = greatest(count("*") / sets_per_group, F.sum("size") / TOKENS_PER_GROUP)
    oversized = materialize_lookup(
        with_sizes.groupBy("leader").agg(ceil(load).alias("blocks")).where("blocks > 1")
    )
    members = probes.join(oversized, "leader", "left").join(sets, "set_id")
    groups = members.groupBy(
        "leader", expr("pmod(xxhash64(set_id), coalesce(blocks, 1))")
    )
    collected = groups.agg(
        expr("collect_list(struct(set_id, copies, tokens, probes)) as members")
    ).select("members")
    array_fields = ", ".join(
        f"`{name}` array<bigint>" for name in SetGroup._fields[:-1]
    )
    matrix = collected.mapInArrow(
        _build_matrix_rows, f"{array_fields}, holders binary, probes array<bigint>"
    )
    return materialize(matrix.withColumn("group_id", array_min("set_ids")))


def _join_group_pairs(group_pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Join each pair to its ``query`` and ``target`` groups. Hot groups are salted across ``lanes`` to reduce skew."""
    by_group = group_pairs.selectExpr(
        "explode(array(query_id, target_id)) as group_id"
    ).groupBy("group_id")
    hot_keys = materialize_lookup(
        by_group.agg(ceil(count("*") / MEETINGS_PER_LANE).alias("lanes")).where(
            "lanes > 1"
        )
    )
    all_salts = expr("explode(sequence(0, coalesce(lanes, 1) - 1))")
    salted = matrix.join(hot_keys, "group_id", "left").select(
        "group_id", all_salts, struct(*SetGroup._fields)
    )
    sides = ("query", "target")
    salt = expr("pmod(xxhash64(query_id, target_id), coalesce(lanes, 1))")
    for side in sides:
        group_pairs = group_pairs.join(
            hot_keys.toDF(f"{side}_id", "lanes"), f"{side}_id", "left"
        )
        group_pairs = group_pairs.withColumn(f"{side}_lane", salt).drop("lanes")
    for side in sides:
        group_pairs = group_pairs.join(
            salted.toDF(f"{side}_id", f"{side}_lane", side),
            [f"{side}_id", f"{side}_lane"],
        )
    return group_pairs.select(*sides)


def filter_by_overlap_bound(
    queries: SetGroup, target: SetGroup, overlap_bound: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return indices of the queries that could meet the threshold, given their overlap with the target's union."""
    overlap = np.minimum(overlap_bound, target.sizes.max())
    union_size = queries.sizes + np.maximum(target.sizes.min() - overlap, 0)
    return np.flatnonzero(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )


def _find_similar_pairs(
    queries: SetGroup, target: SetGroup, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and target indices of set pairs that meet the threshold. Within-group pairs appear once."""
    _, query_idx, target_idx = np.intersect1d(
        queries.union, target.union, assume_unique=True, return_indices=True
    )
    overlap_bound = sum(
        block.sum(axis=0, dtype=np.int64) for block in queries.unpack(query_idx)
    )
    candidates = filter_by_overlap_bound(queries, target, overlap_bound, threshold)
    if not len(candidates):
        return candidates, candidates
    overlap = sum(
        (
            query_block[:, candidates].T.astype(np.float32)
            @ target_block.astype(np.float32)
        ).astype(np.int64)
        for query_block, target_block in zip(
            queries.unpack(query_idx), target.unpack(target_idx)
        )
    )
    union_size = queries.sizes[candidates, None] + target.sizes - overlap
    is_similar = overlap * threshold.denominator >= union_size * threshold.numerator
    if queries.set_ids[0] == target.set_ids[0]:
        is_similar &= candidates[:, None] > np.arange(len(target.set_ids))
    left, right = np.nonzero(is_similar)
    return candidates[left], right


def compare_groups(
    matrix: DataFrame, group_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each distinct unordered pair of groups (``query_id``, ``target_id``).

    Return one row per group pair and matched ``set_id``. ``root`` is the smallest set ID in its connected component
    within that pair, and ``partners`` is the number of source rows represented by the sets it matches.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [np.empty((3, 0), np.int64)]
            for queries, target in zip(
                map(SetGroup.read, batch["query"]), map(SetGroup.read, batch["target"])
            ):
                left, right = _find_similar_pairs(queries, target, threshold)
                endpoints = queries.set_ids[left], target.set_ids[right]
                set_ids, roots = find_local_components(*endpoints)
                weights = np.concatenate([target.copies[right], queries.copies[left]])
                match_counts = np.bincount(
                    np.searchsorted(set_ids, np.concatenate(endpoints)), weights
                )
                results.append(
                    np.stack([set_ids, roots, match_counts.astype(np.int64)])
                )
            yield pa.record_batch(
                list(np.hstack(results)), names=["set_id", "root", "partners"]
            )

    ordered_ids = (
        "greatest(query_id, target_id) as query_id",
        "least(query_id, target_id) as target_id",
    )
    groups = _join_group_pairs(
        materialize(group_pairs.selectExpr(*ordered_ids).distinct()), matrix
    )
    return materialize(
        groups.mapInArrow(
            compare_batches, "set_id bigint, root bigint, partners bigint"
        )
    )
