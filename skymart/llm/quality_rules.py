"""Filter out short or repetitive documents in a single scan, without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from skymart.llm.batches import apply_text_udf, make_struct_array, to_numpy
from skymart.llm.documents import sanitized_text, with_derived_columns
from skymart.llm.suffix_array import longest_repeat_lengths
from skymart.llm.words import split_words

# Characters counted as symbols, typically artifacts of markup and tables.
SYMBOLS = b"#*$%&|<>"

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "n_repeat_spans",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. A repeat is a sequence of at least ``min_repeat_words`` words that recurs in a text."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 20
    max_longest_repeat: int = 100


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.Array:
    vocabulary, words = split_words(texts)
    rows = words.rows()
    positions = np.arange(len(words.values))

    # Give each text a disjoint alphabet and its own sentinel so that one suffix array covers the whole batch.
    alphabet_size = len(vocabulary) + 1
    symbols = np.insert(
        rows * alphabet_size + words.values + 1,
        words.offsets[1:],
        np.arange(len(texts)) * alphabet_size,
    )
    repeat_lengths = longest_repeat_lengths(symbols)[positions + rows]
    repeat_lengths[repeat_lengths < min_repeat_words] = 0
    max_repeat_end = np.maximum.accumulate(
        np.where(repeat_lengths > 0, positions + repeat_lengths, 0)
    )
    in_repeat = max_repeat_end > positions
    is_span_start = np.diff(max_repeat_end, prepend=0) > 0

    word_lengths = to_numpy(pc.utf8_length(vocabulary))[words.values]
    encoded = to_numpy(texts.cast(pa.large_binary()))
    return make_struct_array(
        n_words=words.sizes(),
        word_chars=words.total(word_lengths),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
            np.int64,
        ),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in encoded], np.int64
        ),
        n_repeat_words=words.total(in_repeat),
        repeat_chars=words.total(word_lengths * in_repeat),
        n_repeat_spans=words.total(is_span_start),
        longest_repeat=words.reduce(np.maximum, repeat_lengths),
    )


def _metrics_column(limits: QualityThresholds) -> Column:
    schema = ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
    return apply_text_udf(
        partial(_compute_metrics, min_repeat_words=limits.min_repeat_words),
        schema,
        sanitized_text(),
    )


def _evaluate_rules(metrics: Column, limits: QualityThresholds) -> dict[str, Column]:
    exceeds_repeat_word_limit = (
        100 * metrics.n_repeat_words > limits.max_repeat_word_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < limits.min_words) | exceeds_repeat_word_limit
    within_repeat_char_limit = (
        100 * metrics.repeat_chars
        <= limits.max_repeat_char_percent * metrics.word_chars
    )
    return {
        "repeat_fraction": metrics.repeat_chars / greatest(metrics.word_chars, lit(1)),
        "base_failed": base_failed,
        "kept": ~base_failed
        & within_repeat_char_limit
        & (metrics.longest_repeat <= limits.max_longest_repeat),
    }


def judge_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns, ``repeat_fraction``, ``base_failed`` and ``kept`` to every row.

    Words are split on ASCII whitespace and compared exactly. A suffix array finds each text's maximal repeats.
    ``n_repeat_words`` and ``repeat_chars`` measure the union of their spans, including first occurrences and
    overlaps. ``n_repeat_spans`` counts spans not contained in another, and ``longest_repeat`` is measured in words.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.

    ``base_failed`` is true if a text has too few words or too high a share of repeated words. ``kept`` is true if it
    passes both checks and is within the limits on repeated characters and repeat length. Limits are inclusive. Null
    and empty texts have all-zero metrics and fail. Rows are evaluated independently, so ids, duplicate rows, other
    columns and table size do not affect the result.
    """
    return with_derived_columns(
        docs,
        _metrics_column(limits),
        lambda metrics: {
            **{name: metrics[name] for name in QUALITY_METRICS},
            **_evaluate_rules(metrics, limits),
        },
    )


def drop_low_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that ``judge_quality`` flags as ``kept``, with only the input columns."""
    with_metrics = docs.select(
        struct("*").alias("doc"), _metrics_column(limits).alias("found")
    )
    return with_metrics.where(_evaluate_rules(col("found"), limits)["kept"]).select(
        "doc.*"
    )
