from __future__ import annotations

from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skymart.llm import queries
from skymart.llm.jaccard_join import jaccard_join
from skymart.llm.sql import NEAR_DUPLICATE_LINK_COUNTS
from skymart.llm.tokenizer_files import tokenizer_path
from tests.llm.test_bpe import library
from tests.support import collect_sorted_rows, get_reference_sql


@pytest.fixture(scope="module")
def tables(data_folder) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            queries.read_table(spark, tables, "documents"), "doc_id", "text"
        )
    )


def _assert_matches_sql(df: DataFrame, sql: str, tables: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.common_line_removals,
        queries.repetition_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    _assert_matches_sql(
        query(spark, sample_tables), get_reference_sql(query), sample_tables
    )


def test_link_counts_match_reference_sql(spark, sample_tables):
    joined_df = jaccard_join(
        queries.read_table(spark, sample_tables, "documents"),
        shingle_words=3,
        threshold=0.9,
    )
    _assert_matches_sql(joined_df, NEAR_DUPLICATE_LINK_COUNTS, sample_tables)


def test_token_counts(spark, tables, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert collect_sorted_rows(queries.document_token_counts(spark, tables)) == expected


def test_token_round_trips(spark, tables, texts):
    encode = library(queries.ENCODING_RANKS).encode_ordinary
    token_ids = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in texts.items()
    }
    expected = [
        (
            n,
            len(token_ids[n]),
            sha256(token_ids[n]).hexdigest(),
            sha256(texts[n].encode()).hexdigest(),
        )
        for n in texts
    ]
    assert collect_sorted_rows(queries.token_round_trips(spark, tables)) == expected


def test_flags_exactly_the_benchmark_contaminated_documents(spark, tables, texts):
    items = collect_sorted_rows(
        queries.read_table(spark, tables, "benchmark"), "item_id", "text"
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item in text
    }
    flagged = set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, tables).selectExpr(
                "doc_id", "explode(item_ids)"
            )
        )
    )
    assert exact_matches and exact_matches <= flagged
    for doc_id, item_id in flagged:
        words = [word.strip(".,").lower() for word in dict(items)[item_id].split()]
        assert sum(word in texts[doc_id].lower() for word in words) >= 13


def test_each_non_system_turn_is_a_training_target_once(spark, tables):
    turns_df = queries.read_table(spark, tables, "conversations").where(
        "role != 'system'"
    )
    messages_df = queries.chat_examples(spark, tables).selectExpr(
        "conv_id", "perspective", "inline(messages)"
    )
    training_targets = collect_sorted_rows(
        messages_df.where("trained"), "conv_id", "perspective", "content"
    )
    assert training_targets == collect_sorted_rows(turns_df, "conv_id", "role", "text")
