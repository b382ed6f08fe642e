"""Find the few candidate documents that share a hash with another, to avoid shuffling the rest."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr

from skymart.llm.batches import flat_map_texts, run_start_mask
from skymart.llm.documents import screening_key, sanitized_text


class Signatures(NamedTuple):
    """Hashes for a batch, each with its source row index and a caller-defined integer tag."""

    rows: np.ndarray
    hashes: np.ndarray
    tags: np.ndarray


def find_shared_signatures(
    docs: DataFrame, signature_fn: Callable[[pa.Array], Signatures]
) -> DataFrame:
    """Return the ``tag`` of every duplicated signature, with its document's ``screening_key`` as ``key``.

    A hash that repeats within a batch is already known to be shared. Only its first occurrence is shuffled on the
    original hash, to match other batches, and the rest are salted to avoid skew. Even a hot key therefore sends only
    one row per batch to its task. Documents are sorted within partitions so that a retried task forms the same batches.
    """

    def compute_signatures(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        signatures = signature_fn(texts)
        order = np.argsort(signatures.hashes)
        is_first = run_start_mask(signatures.hashes[order])
        repeat_codes = np.empty(len(order), np.int8)
        repeat_codes[order] = np.where(is_first, ~np.roll(is_first, -1), 2)
        return signatures.rows, [signatures.hashes, signatures.tags, repeat_codes]

    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    # ``repeat`` is 0 if a hash is unique in its batch, 1 for the first of several occurrences, and 2 for the rest.
    hashes = flat_map_texts(
        sorted_docs,
        compute_signatures,
        "hash bigint, tag int, repeat tinyint",
        screening_key(),
        sanitized_text(),
    )
    salted = hashes.withColumn(
        "hash", expr("if(repeat = 2, xxhash64(hash, key, tag), hash)")
    )
    with_counts = salted.withColumn(
        "holders", count("*").over(Window.partitionBy("hash"))
    )
    return with_counts.where("repeat > 0 or holders > 1").select("key", "tag")
