"""Tests for the conventions shared by all document operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from skymart.llm import documents as conventions
from skymart.llm.bpe import ByteBpe, encode_documents
from skymart.llm.decontamination import flag_contamination
from skymart.llm.jaccard_join import jaccard_join
from skymart.llm.line_dedup import dedup_lines
from skymart.llm.pii import replace_pii
from skymart.llm.quality_rules import judge_quality
from skymart.llm.substring_dedup import dedup_substrings
from skymart.llm.token_counts import count_tokens
from skymart.llm.tokenizer_files import tokenizer_path
from skymart.session import map_concurrently
from skymart.sources.scratch import scratch_path
from tests.llm.support import documents, random_text

# The email address is synthetic test data.
TEXT = f"{random_text(0, 60)} ana@example.org"
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, "other"),
    (None, TEXT),
    (None, None),
    (2, ""),
    *((n, TEXT) for n in range(3, 9)),
]
CONFLICTING_COLUMNS = "key found own_key found_key computed digest hash spans edits marks member hopeful content doc a.b".split()

OPERATORS = {
    "jaccard_join": jaccard_join,
    "decontamination": lambda docs: flag_contamination(
        docs, documents(docs.sparkSession, [(1, TEXT)], "item_id")
    ),
    "substring_dedup": dedup_substrings,
    "token_counts": lambda docs: count_tokens(
        docs,
        tokenizer_path("byte_bpe_50k.json"),
        scratch_path(docs.sparkSession, "counts"),
    ),
    "line_dedup": dedup_lines,
    "quality_rules": judge_quality,
    "pii": lambda docs: replace_pii(docs, "test secret"),
    "bpe": lambda docs: encode_documents(
        docs, ByteBpe(docs.sparkSession, tokenizer_path("byte_bpe_50k.tiktoken")), 99
    ),
}


def _run_all_operators(spark, docs) -> dict:
    return dict(
        zip(
            OPERATORS,
            map_concurrently(
                spark, lambda operator: operator(docs).toArrow(), OPERATORS.values()
            ),
        )
    )


@pytest.fixture(scope="module")
def plain(spark):
    return _run_all_operators(spark, documents(spark, ROWS))


def test_empty_input_returns_empty_result_with_same_columns(spark, plain):
    for name, result in _run_all_operators(spark, documents(spark, [])).items():
        assert (result.num_rows, result.column_names) == (
            0,
            plain[name].column_names,
        ), name


def test_all_null_input_preserves_row_count(spark):
    for name, result in _run_all_operators(
        spark, documents(spark, [(None, None)] * 3)
    ).items():
        assert result.num_rows == 3, name


def test_results_are_unaffected_by_conflicting_columns_and_disabled_broadcasts(
    spark, plain, monkeypatch
):
    monkeypatch.setattr(conventions, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    output_columns = {
        column for result in plain.values() for column in result.column_names
    } - {"doc_id", "text"}
    docs = documents(session, ROWS).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *output_columns], lit("mine"))
    )
    for name, result in _run_all_operators(session, docs).items():
        expected = plain[name]
        assert (
            result.num_rows == len(ROWS)
            and len(set(result.column_names)) == result.num_columns
        ), name
        rows = result.select(expected.column_names).to_pylist()
        assert sorted(rows, key=repr) == sorted(expected.to_pylist(), key=repr), name
        if name != "jaccard_join":
            assert all(
                result[column].unique().to_pylist() == ["mine"]
                for column in CONFLICTING_COLUMNS
            ), name
