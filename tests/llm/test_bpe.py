from __future__ import annotations

import base64
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skymart.llm.bpe import SPLIT_PATTERN, ByteBpe, decoded, encode_documents
from skymart.llm.tokenizer_files import tokenizer_path
from tests.llm.support import documents, random_text
from tests.support import fail_first_task_attempt

VOCAB_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\r\n",
    "\xa0",
    "\x1c",
    "\u0301",
    *"a ab tion ' 's 'll l é 語 😀 7 ½ ! = _".split(),
]
TEXT_STRATEGY = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 9, 40])),
    max_size=10,
).map(lambda runs: "".join(fragment * count for fragment, count in runs)) | st.text(
    max_size=60
)


@cache
def library(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, tokenizer_path(VOCAB_FILES[0]))


@pytest.mark.parametrize("name", VOCAB_FILES)
def test_join_matches_encoding_of_concatenated_text(spark, name):
    tokenizer = ByteBpe(spark, tokenizer_path(name), leaf_chars=7)
    reference_encode = library(name).encode_ordinary

    @settings(max_examples=600, deadline=None, database=None)
    @given(TEXT_STRATEGY, TEXT_STRATEGY)
    def check_join_and_round_trip(left, right):
        assert (
            tokenizer.join(reference_encode(left), reference_encode(right))
            == reference_encode(left + right)
            == tokenizer.encode(left + right)
        )
        assert (
            tokenizer.decode(reference_encode(left + right)) == (left + right).encode()
        )

    check_join_and_round_trip()


@pytest.mark.parametrize("space", [" ", ""])
def test_join_reencodes_only_boundary_window_even_within_long_word(
    bpe, monkeypatch, space
):
    text = random_text(0, 5000).replace(" ", space)
    reference_encode = library(VOCAB_FILES[0]).encode_ordinary
    windows = []
    monkeypatch.setattr(
        bpe, "_merge", lambda window: windows.append(window) or reference_encode(window)
    )
    assert bpe.join(
        reference_encode(text[:15_001]), reference_encode(text[15_001:])
    ) == reference_encode(text)
    assert sum(map(len, windows)) < 300


def test_encodes_long_whitespace_runs(bpe):
    text = "a" + "\n" * 300_001 + "b" + " " * 60_000
    assert bpe.encode(text) == library(VOCAB_FILES[0]).encode_ordinary(text)
    text_over_tiktoken_limit = "a" + "\n" * 2_500_001 + "b"
    assert (
        bpe.decode(bpe.encode(text_over_tiktoken_limit))
        == text_over_tiktoken_limit.encode()
    )


def test_encodes_documents_within_and_across_tasks(spark, bpe):
    long_text = random_text("book", 3000) + "語" * 2000 + "<|endoftext|>" + "=" * 3001
    rows = [
        (1, None),
        (2, ""),
        (3, "short <|endoftext|>"),
        (4, long_text),
        (4, long_text),
        (None, long_text[::-1]),
        (5, "x" * 1000),
    ]
    result = encode_documents(
        fail_first_task_attempt(documents(spark, rows)),
        bpe,
        round_trip=True,
        task_chars=1000,
    )
    result = (
        result.withColumn("back", decoded(col("token_ids"), bpe)).toArrow().to_pylist()
    )
    assert len(result) == len(rows)
    for row in result:
        assert row["token_ids"] == library(VOCAB_FILES[0]).encode_ordinary(
            row["text"] or ""
        )
        assert row["back"] == row["decoded"] == (row["text"] or "").encode()
