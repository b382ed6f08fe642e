"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    lit,
    size,
    sort_array,
    split,
    zip_with,
)

from skymart.llm import bloom
from skymart.llm.batches import flat_map_texts, to_numpy
from skymart.llm.documents import (
    LARGEST_ID,
    enrich_from_lookup,
    materialize_lookup,
    row_key,
    sanitized_text,
    with_derived_columns,
)
from skymart.llm.intermediates import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)


def _fingerprint_lines(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the 1-based line number and fingerprint of each normalized line of at least ``min_chars`` characters.

    The fingerprint is the first 128 bits of the SHA-256 digest, split into two 64-bit halves.
    """
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible = np.flatnonzero(to_numpy(pc.utf8_length(keys)) >= min_chars)
    encoded = to_numpy(keys.take(eligible).cast(pa.large_binary()))
    hash_halves = np.frombuffer(
        b"".join(sha256(key).digest()[:16] for key in encoded), np.int64
    )
    rows = to_numpy(pc.list_parent_indices(lines))[eligible]
    return rows, [
        eligible - to_numpy(lines.offsets)[rows] + 1,
        hash_halves[::2],
        hash_halves[1::2],
    ]


def find_duplicate_candidates(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return line fingerprints that pass the Bloom filter: all duplicates, with a false positive rate of about 0.5%."""
    fingerprint_fn = partial(_fingerprint_lines, min_chars=min_chars)
    lines = flat_map_texts(
        docs,
        fingerprint_fn,
        "line int, high bigint, low bigint",
        row_key(),
        sanitized_text(),
    )
    lines, metrics = materialize_with_metrics(lines, lines=count("*"))
    n_words = metrics["lines"] // bloom.HASHES_PER_WORD + 1
    duplicate_filter = broadcast_if_small(
        bloom.build_duplicate_filter(lines, "high", n_words)
    )
    probes = lines.withColumns(
        {"word": bloom.word_index("high", n_words), "bits": bloom.bit_mask("high")}
    )
    return (
        probes.join(duplicate_filter, "word")
        .where("twice & bits = bits")
        .select(*lines.columns)
    )


def _exclude_lines(lines: Column, line_numbers: Column) -> Column:
    """Remove the given line numbers from ``lines``. ``line_numbers`` must be 1-based and in ascending order."""
    starts = concat(array(lit(0)), line_numbers)
    stops = concat(line_numbers, array(size(lines) + 1))
    return flatten(
        zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(lines, start + 1, stop - start - 1),
        )
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Text is split on line feeds; null or empty text counts as one empty line and is returned empty. Lines are
    normalized by trimming ASCII whitespace and lowercasing ASCII letters. A normalized line of at least ``min_chars``
    code points that appears in at least ``min_docs`` documents is removed from all but the document with the smallest
    id, or the largest if ``keep`` is "last". Rows with the same id count as one document. All rows with a null id
    also count as one, with the lowest priority. A document whose lines are all removed is kept with empty text.
    Other columns pass through, and empty input produces empty output.

    Bloom filters select duplicate candidates, so only those lines are shuffled and counted by fingerprint.
    """
    keep_agg, null_id_sentinel = {
        "first": (F.min, LARGEST_ID),
        "last": (F.max, -LARGEST_ID - 1),
    }[keep]
    candidates = materialize(find_duplicate_candidates(docs, min_chars)).withColumn(
        "doc", coalesce("key.id", lit(null_id_sentinel))
    )
    docs_by_line = (
        candidates.select("high", "low", "doc").distinct().groupBy("high", "low")
    )
    common_lines = docs_by_line.agg(
        count("*").alias("docs"), keep_agg("doc").alias("keeper")
    ).where(col("docs") >= min_docs)
    duplicates = candidates.join(
        materialize_lookup(common_lines), ["high", "low"]
    ).where("doc != keeper")
    lines_to_drop = duplicates.groupBy("key").agg(
        sort_array(collect_set("line")).alias("lines")
    )

    def build_output_columns(lines: Column) -> dict[str, Column]:
        dropped = coalesce("n_dropped", array().cast("array<int>"))
        return {
            "text": array_join(_exclude_lines(lines, dropped), "\n"),
            "n_lines": size(lines).cast("bigint"),
            "n_dropped": size(dropped).cast("bigint"),
        }

    # ``n_dropped`` temporarily holds the dropped line numbers; ``build_output_columns`` replaces them with a count.
    enriched = enrich_from_lookup(
        docs,
        row_key(),
        materialize_lookup(lines_to_drop, 4 * size("lines")),
        lambda match: {"n_dropped": match.lines},
    )
    return with_derived_columns(
        enriched, split(sanitized_text(), "\n"), build_output_columns
    )
