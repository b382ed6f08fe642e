"""Exact self-join of documents on the Jaccard similarity of their word shingles.

``token_groups`` performs the comparisons. Candidate generation uses the pigeonhole principle to avoid false
negatives: similar sets differ in few shingles, so if the hash space is split into more partitions than there are
differences, some partitions must be identical in both sets. Across the full corpus, only one hash per partition of
each set is shuffled. Shingles are shuffled only for documents that share enough partitions to possibly match.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from skymart.llm.batches import Ragged, apply_text_udf, make_struct_array, to_numpy
from skymart.llm.documents import (
    enrich_from_lookup,
    materialize_lookup,
    screening_key,
    row_key,
    sanitized_text,
)
from skymart.llm.intermediates import materialize, materialize_with_metrics
from skymart.llm.screening import Signatures, find_shared_signatures
from skymart.llm.set_clusters import cluster_sets
from skymart.llm.token_groups import SETS_PER_GROUP, set_digests
from skymart.llm.words import to_sorted_sets, hash_words, mix_hashes, hash_shingles


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so floating-point error cannot exclude pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold is above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    words = hash_words(texts)
    return to_sorted_sets(
        hash_shingles(words.values, words.offsets[:-1], words.sizes(), width)
    )


def partitions(size: int, threshold: Fraction) -> list[tuple[int, int]]:
    """Return the partitioning schemes for a set of this size as (partition count, required matches) pairs.

    Set sizes are bucketed into classes that grow by 1.5x, and a pair uses the scheme of its smaller set's class. Each
    class has 25% more partitions than its sets can have differences, so the most frequent ones need not be probed.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    schemes, class_min = [], 1
    while class_min <= size:
        class_max = class_min * 3 // 2
        if class_max * denominator >= size * numerator:
            n_parts = class_max * (denominator - numerator) // numerator * 5 // 4 + 2
            schemes.append(
                (
                    n_parts,
                    n_parts
                    - min(size, class_max) * (denominator - numerator) // numerator,
                )
            )
        class_min = class_max + 1
    return schemes


def part_signatures(sets: Ragged, threshold: Fraction) -> Signatures:
    """Compute one signature per hash-space partition of each sorted set."""
    part_hashes, rows, required_matches = [], [], []
    for row, tokens in enumerate(sets):
        prefix_sums = np.concatenate([[0], np.cumsum(tokens)])
        for n_parts, n_required in partitions(len(tokens), threshold):
            indices = np.arange(n_parts + 1)
            boundaries = np.searchsorted(
                tokens >> 32, (indices << 32) // n_parts - 2**31
            )
            part_hashes.append(
                np.diff(prefix_sums[boundaries]) + indices[1:] + (n_parts << 32)
            )
            rows.append(row)
            required_matches.append(n_required)
    hashes = Ragged.of(part_hashes)
    rows, required_matches = np.array([rows, required_matches], np.int64).repeat(
        hashes.sizes(), axis=1
    )
    return Signatures(rows, mix_hashes(hashes.values), required_matches)


def _cluster_documents(
    docs: DataFrame,
    width: int,
    threshold: float,
    sets_per_group: int = SETS_PER_GROUP,
    count_links: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``member`` key and ``n_shingles``, plus cluster assignments for rows with a match."""
    docs = docs.select("doc_id", "text")
    min_similarity = threshold_to_fraction(threshold)
    signature_fn = partial(part_signatures, threshold=min_similarity)
    shared = find_shared_signatures(
        docs, lambda texts: signature_fn(_shingle_sets(texts, width))
    )
    candidates = (
        shared.groupBy("key", "tag")
        .count()
        .where("count >= tag")
        .select("key")
        .distinct()
    )
    flagged = enrich_from_lookup(
        docs,
        screening_key(),
        materialize_lookup(candidates),
        lambda match: {"hopeful": match.isNotNull()},
    )

    def shingle_batch(texts: pa.Array, candidate_mask: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, width)
        candidate_sets = Ragged.of(
            [
                tokens if keep else tokens[:0]
                for tokens, keep in zip(sets, to_numpy(candidate_mask))
            ]
        )
        return make_struct_array(
            n_shingles=sets.sizes(),
            digest=set_digests(candidate_sets),
            tokens=candidate_sets.to_arrow(),
        )

    schema = "n_shingles bigint, digest binary, tokens array<bigint>"
    profile = apply_text_udf(
        shingle_batch, schema, sanitized_text(), col("hopeful")
    ).alias("profile")
    rows = materialize(
        flagged.select(row_key().alias("member"), profile).select("member", "profile.*")
    )
    return rows, cluster_sets(
        rows.where("size(tokens) > 0"),
        signature_fn,
        min_similarity,
        sets_per_group,
        count_links,
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_group: int = SETS_PER_GROUP,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, ASCII-lowercased and compared by
    64-bit hash. Shorter text forms a single shingle. Null text or text without words has no shingles and never
    matches. Two rows, including duplicate rows, are linked when their similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the row's connected component, including its own, and is null only if all
    those ids are null. Empty input produces no rows. ``sets_per_group`` affects performance only.

    Counting links visits every linked pair of distinct texts, which is quadratic in the size of a near-duplicate
    cluster. With ``count_links=False``, ``n_links`` is omitted and the same components are found in roughly linear
    time.
    """
    rows, clusters = _cluster_documents(
        docs, shingle_words, threshold, sets_per_group, count_links
    )
    return rows.join(clusters.distinct(), "member", "left").selectExpr(
        "member.id as doc_id",
        "n_shingles",
        "coalesce(first, member).id as component_id",
        *(["coalesce(n_links, 0) as n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping only the row with the smallest id in each ``jaccard_join`` component.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    _, clusters = _cluster_documents(docs, shingle_words, threshold)
    duplicates = clusters.groupBy(
        col("member").alias("key"), expr("member = first as stays")
    ).count()
    duplicates, metrics = materialize_with_metrics(
        duplicates.where("not stays or count > 1"), repeated=count_if("stays")
    )

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys, row_key() == keys["key"], how)

    unique_docs = join_on_row_key(
        materialize_lookup(duplicates.select("key")), "left_anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    return unique_docs.union(
        join_on_row_key(
            duplicates.where("stays").select("key"), "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )
