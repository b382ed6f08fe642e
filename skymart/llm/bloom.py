"""Blocked Bloom filters. Each hash sets four bits in one 64-bit word, so a filter is a table keyed by word index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, shiftright

from skymart.llm.batches import run_start_mask

# This many hashes per word gives a false positive rate of about 1 in 200.
HASHES_PER_WORD = 4

_QUARTERS = range(4)
_FILTER_SCHEMA = "word bigint, once bigint, twice bigint"
_ROWS_PER_MERGE = 1 << 19
_SHARD_BITS = 8


def word_index(hash_col: str, n_words: int) -> Column:
    return expr(f"pmod(shiftright({hash_col}, 16), {n_words})")


def bit_mask(hash_col: str) -> Column:
    """Build a mask with one bit set in each quarter of a word, selected by the lowest 16 bits of the hash."""
    bit_exprs = (
        f"shiftleft(1L, {16 * n} + int(shiftright({hash_col}, {4 * n}) & 15))"
        for n in _QUARTERS
    )
    return expr(" | ".join(bit_exprs))


def collect_bloom_filter(df: DataFrame, hash_col: str, n_words: int) -> np.ndarray:
    """Collect a Bloom filter of ``hash_col`` as an array, using ``8 * n_words`` bytes regardless of row count."""
    words = (
        df.groupBy(word_index(hash_col, n_words))
        .agg(bit_or(bit_mask(hash_col)))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return bloom_filter


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that a collected filter might contain."""
    words = bloom_filter[(hashes >> 16) % len(bloom_filter)]
    indices = np.arange(len(hashes))
    for n in _QUARTERS:
        hits = np.flatnonzero((words >> (16 * n + ((hashes >> 4 * n) & 15))) & 1)
        words = words[hits]
        hashes = hashes[hits]
        indices = indices[hits]
    return indices


def _merge(pairs: pa.Table) -> pa.Table:
    """Merge filter pairs by word. A ``twice`` bit is set if any pair has it in ``twice`` or two have it in ``once``."""
    word, once, twice = (
        column.to_numpy()
        for column in pairs.sort_by("word").select(["word", "once", "twice"])
    )
    starts = np.flatnonzero(run_start_mask(word))
    twice = np.bitwise_or.reduceat(twice, starts)
    for bit in range(64):
        twice |= (np.add.reduceat((once >> bit) & 1, starts) > 1).astype(
            np.int64
        ) << bit
    return pa.table(
        {
            "word": word[starts],
            "once": np.bitwise_or.reduceat(once, starts),
            "twice": twice,
        }
    )


def _merge_partition_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_MERGE:
            yield from _merge(pa.Table.from_batches(buffer)).to_batches()
            buffer = []
    if buffer:
        yield from _merge(pa.Table.from_batches(buffer)).to_batches()


def build_duplicate_filter(df: DataFrame, hash_col: str, n_words: int) -> DataFrame:
    """Build a Bloom filter (``word``, ``twice``) that matches every duplicate hash, with few false positives.

    Each task builds a seen-once and a seen-twice filter and emits only the words it updated. These are merged in
    small shards, so the filters scale with the data and are never held in full on one node. Words that
    cannot match any hash are dropped.
    """
    masks_df = df.select(
        word_index(hash_col, n_words), bit_mask(hash_col), lit(0).cast("bigint")
    )
    partial_df = masks_df.toDF("word", "once", "twice").mapInArrow(
        _merge_partition_filters, _FILTER_SCHEMA
    )
    merged_df = (
        partial_df.withColumn("shard", shiftright("word", _SHARD_BITS))
        .groupBy("shard")
        .applyInArrow(_merge, _FILTER_SCHEMA)
    )
    return merged_df.where(
        " and ".join(f"shiftright(twice, {16 * n}) & 65535 != 0" for n in _QUARTERS)
    ).drop("once")
