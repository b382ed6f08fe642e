"""Detect benchmark contamination in a corpus, including questions whose numbers, names or units were changed."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    size,
    sort_array,
    when,
)

from skymart.llm import bloom
from skymart.llm.batches import Ragged, flat_map_texts
from skymart.llm.documents import (
    enrich_from_lookup,
    materialize_lookup,
    row_key,
    sanitized_text,
)
from skymart.llm.templates import LITERAL, NAME, parse_templates

# Cap the broadcast Bloom filter of benchmark windows at 16 MB. Overfilling it only raises the false positive rate.
MAX_FILTER_WORDS = 1 << 21

# Windows with fewer literal (non-placeholder) words would match by chance.
MIN_LITERAL_WORDS = 4


def _extract_windows(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(widths)])
    return Ragged(
        values[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], widths)],
        offsets,
    ).to_arrow()


def _extract_item_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, list]:
    """Extract benchmark item windows with enough literal words. An item shorter than ``window`` is one window."""
    templates = parse_templates(texts)
    words = templates.words
    chunks = [np.empty((3, 0), np.int64)]
    max_widths = np.minimum(words.sizes(), window)[words.rows()]
    for width in np.unique(max_widths).tolist():
        for variant, starts, hashes in templates.windows(width):
            literal_cumsum = np.concatenate([[0], np.cumsum(~templates.slots(variant))])
            eligible = (max_widths[starts] == width) & (
                literal_cumsum[starts + width] - literal_cumsum[starts]
                >= MIN_LITERAL_WORDS
            )
            chunks.append(
                np.stack([starts, hashes, np.full(len(starts), width)])[:, eligible]
            )
    starts, hashes, widths = np.hstack(chunks)
    rows, positions = words.locate(starts)
    slots = [
        _extract_windows(values, starts, widths)
        for values in (templates.kinds, words.values)
    ]
    return rows, [hashes, positions, words.sizes()[rows], *slots]


def _match_windows(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Join document and benchmark template windows on hash, prefiltering with a Bloom filter during the scan."""
    schema = "hash bigint, item_place int, item_words int, kind array<tinyint>, original array<bigint>"
    items = benchmark.select("item_id", "text").distinct()
    index = flat_map_texts(
        items,
        partial(_extract_item_windows, window=window),
        schema,
        row_key("item_id"),
        sanitized_text(),
    )
    index = materialize_lookup(index.withColumnRenamed("key", "item"), 9 * size("kind"))
    counts_by_width = dict(index.groupBy(size("kind")).count().collect())
    bloom_filter = bloom.collect_bloom_filter(
        index, "hash", min(sum(counts_by_width.values()) + 1, MAX_FILTER_WORDS)
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_batch(texts: pa.Array) -> tuple[np.ndarray, list]:
        templates = parse_templates(texts)
        chunks = [np.empty((3, 0), np.int64)]
        for width in counts_by_width:
            for _, starts, hashes in templates.windows(width):
                hits = bloom.probe_bloom_filter(broadcast_filter.value, hashes)
                chunks.append(
                    np.stack([starts[hits], hashes[hits], np.full(len(hits), width)])
                )
        starts, hashes, widths = np.hstack(chunks)
        rows, positions = templates.words.locate(starts)
        return rows, [
            hashes,
            positions,
            _extract_windows(templates.words.values, starts, widths),
        ]

    candidates = flat_map_texts(
        docs,
        probe_batch,
        "hash bigint, place int, value array<bigint>",
        row_key(),
        sanitized_text(),
    )
    return candidates.join(index, "hash")


def _filter_consistent_matches(matches: DataFrame, max_conflicts: float) -> DataFrame:
    """Return the matched words of item occurrences whose slot bindings are consistent.

    An occurrence is a group of matching windows with the same offset between document and item. Slots conflict when
    one item value maps to multiple document values, or multiple item names map to the same document value.
    """
    explode_words = "posexplode(arrays_zip(kind, original, value)) as (step, word)"
    words = matches.selectExpr(
        "key",
        "item",
        "item_words",
        "place - item_place as shift",
        "item_place",
        explode_words,
    )
    occurrences = words.groupBy("key", "item", "item_words", "shift").agg(
        expr(
            "collect_set(struct(item_place + step as item_place, word.kind, word.original, word.value)) as words"
        )
    )
    with_conflicts = occurrences.selectExpr(
        "*",
        f"filter(words, word -> word.kind != {LITERAL}) as slots",
        "array_distinct(transform(slots, slot -> struct(slot.kind, slot.original, slot.value))) as bindings",
        "sort_array(array_distinct(transform(bindings, one -> struct(one.original, one.value))).original) as originals",
        f"sort_array(filter(bindings, one -> one.kind = {NAME}).value) as names",
        "filter(originals, (original, i) -> original = get(originals, i - 1)) as split",
        "filter(names, (name, i) -> name = get(names, i - 1)) as merged",
        "filter(slots, one -> array_contains(split, one.original) or array_contains(merged, one.value)) as conflicts",
    )
    is_consistent = size("conflicts") <= max_conflicts * size("slots")
    return with_conflicts.select(
        "key", "item", "item_words", inline(when(is_consistent, col("words")))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    max_conflicts: float = 0.25,
) -> DataFrame:
    """Return ``leaked_words`` and ``reparameterised`` for each document ``key`` and leaked benchmark ``item``.

    Both sides are parsed as templates, ignoring case and punctuation. An item is leaked when matching windows of
    ``window`` words cover at least ``min_words`` of its words, or all of a shorter item. An occurrence counts only if
    its fraction of conflicting slots is at most ``max_conflicts``. Null items and items under four words never match.
    """
    words = _filter_consistent_matches(
        _match_windows(docs, benchmark, window), max_conflicts
    )
    coverage = words.groupBy("key", "item", "item_words").agg(
        size(collect_set("item_place")).alias("leaked_words"),
        expr("any(original != value) as reparameterised"),
    )
    return coverage.where(col("leaked_words") >= least("item_words", lit(min_words)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids``, ``leaked_words`` (maximum across items) and ``reparameterised``.

    ``benchmark`` must have ``item_id`` and ``text``; ``match_options`` are passed to ``find_leaks``. Null or empty
    text is never flagged, and an empty benchmark flags nothing. Duplicate items count once. An item with a null id
    still flags a document but is omitted from ``item_ids``. Each row of ``docs`` is evaluated on its own full text
    and keeps its input columns.
    """
    leaks = (
        find_leaks(docs, benchmark, **match_options)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item.id")).alias("item_ids"),
            F.max("leaked_words").alias("leaked_words"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    return enrich_from_lookup(
        docs,
        row_key(),
        materialize_lookup(leaks, 8 * size("item_ids")),
        lambda leak: {
            "contaminated": leak.isNotNull(),
            "item_ids": coalesce(leak.item_ids, array()),
            "leaked_words": coalesce(leak.leaked_words, lit(0)).cast("bigint"),
            "reparameterised": coalesce(leak.reparameterised, lit(False)),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving the input schema."""
    contaminated_keys = materialize_lookup(
        find_leaks(docs, benchmark, **match_options).select("key").distinct()
    )
    return docs.join(
        contaminated_keys, row_key() == contaminated_keys["key"], "left_anti"
    )
