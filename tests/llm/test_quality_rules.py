from __future__ import annotations

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skymart.llm.quality_rules import judge_quality
from skymart.llm.suffix_array import longest_repeat_lengths, suffix_array
from tests.llm.support import collect_by_doc_id, documents, random_text
from tests.support import physical_plan


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_and_repeat_lengths_match_brute_force(values):
    symbols = [*values, 0]
    positions = range(len(symbols))
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        positions, key=lambda start: symbols[start:]
    )
    prefix_lengths = [
        [len(commonprefix([symbols[a:], symbols[b:]])) for b in positions if b != a]
        for a in positions
    ]
    assert longest_repeat_lengths(np.array(symbols)).tolist() == [
        max(row, default=0) for row in prefix_lengths
    ]


def test_quality_rules_at_threshold_boundaries(spark):
    def repeat_around_filler(phrase: str, filler_words: int) -> str:
        return f"{phrase} {random_text('filler', filler_words)} {phrase}"

    # Each text with its expected n_words, n_repeat_words, longest_repeat, n_repeat_spans, base_failed and kept.
    cases = [
        (None, (0, 0, 0, 0, True, False)),
        (" \n", (0, 0, 0, 0, True, False)),
        (random_text(0, 9), (9, 0, 0, 0, True, False)),
        (random_text(0, 10), (10, 0, 0, 0, False, True)),
        (repeat_around_filler("a b c d", 2), (10, 0, 0, 0, False, True)),
        (repeat_around_filler("a b c d e", 40), (50, 10, 5, 2, False, True)),
        (repeat_around_filler("a b c d e", 39), (49, 10, 5, 2, True, False)),
        (f"A b c d e {random_text(1, 5)} a b c d e", (15, 0, 0, 0, False, True)),
        (
            repeat_around_filler(" ".join(letter * 30 for letter in "abcde"), 40),
            (50, 10, 5, 2, False, False),
        ),
        (
            repeat_around_filler(random_text("repeat", 100), 2000),
            (2200, 200, 100, 2, False, True),
        ),
        (
            repeat_around_filler(random_text("repeat", 101), 2000),
            (2202, 202, 101, 2, False, False),
        ),
        (f"x x x x x x {random_text(2, 30)}", (36, 6, 5, 2, False, True)),
        ("x " * 400_000, (400_000, 400_000, 399_999, 2, True, False)),
    ]
    rows = collect_by_doc_id(
        judge_quality(documents(spark, enumerate(text for text, _ in cases)))
    )
    columns = (
        "n_words",
        "n_repeat_words",
        "longest_repeat",
        "n_repeat_spans",
        "base_failed",
        "kept",
    )
    assert [
        tuple(rows[n][column] for column in columns) for n in range(len(cases))
    ] == [expected for _, expected in cases]


def test_counts_characters_symbols_and_duplicate_lines(spark):
    (row,) = judge_quality(
        documents(
            spark, [(1, "é😀 <a|b>\n\n \n\n \né😀 <a|b>\né😀 <a|b> \n\xa0\n\xa0")]
        )
    ).collect()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (
        8,
        23,
        9,
        2,
    )


def test_quality_plan_has_single_udf_pass_and_no_shuffle(spark, sample_tables):
    plan = physical_plan(
        judge_quality(spark.read.parquet(f"{sample_tables}/documents.parquet")).where(
            "kept"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
