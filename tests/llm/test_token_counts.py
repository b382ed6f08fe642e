from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import expr, lit, lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skymart.llm.documents import digest
from skymart.llm.token_counts import TokenCountCache, TokenCounter, count_tokens
from skymart.llm.tokenizer_files import tokenizer_path
from tests.llm.support import documents, random_text
from tests.support import fail_first_task_attempt, collect_sorted_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x7f",
    "the",
    "'s",
    "é",
    "語",
    "😀",
    "42",
    "!",
    "—",
]


def _generate_texts() -> list[str | None]:
    rng = Random(0)
    mixed_texts = [
        "".join(
            rng.choices([*TEXT_FRAGMENTS, "<|endoftext|>", "<s>"], k=rng.randint(1, 30))
        )
        for _ in range(500)
    ]
    return [None, "", " ", "copy", "copy", random_text("long", 20_000), *mixed_texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    path = tokenizer_path(name)
    texts = _generate_texts()
    non_null_texts = [text or "" for text in texts]
    if name.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=path).encode(non_null_texts)
    else:
        encodings = Tokenizer.from_file(path).encode_batch(
            non_null_texts, add_special_tokens=False
        )
    counts_df = count_tokens(
        fail_first_task_attempt(documents(spark, enumerate(texts))), path, str(tmp_path)
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, encodings))
    )


def test_only_distinct_cache_misses_are_encoded_and_cached(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    other_path = tokenizer_path("word_bpe_49k.json")
    cache = TokenCountCache(spark, str(tmp_path), TokenCounter(spark, path).version)
    # Cache a deliberately wrong count to prove that hits are not re-encoded. Append it twice to simulate two jobs.
    for _ in range(2):
        cache.append(
            spark.range(1).select(
                digest(lit("known")).alias("digest"), expr("999L as n_tokens")
            )
        )

    docs = documents(
        spark, [(1, "known"), (2, "new one"), (3, "NEW ONE"), (3, "NEW ONE")]
    )
    counts_df = count_tokens(docs, path, str(tmp_path), normalise=lower)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (1, 999),
        (2, 2),
        (3, 2),
        (3, 2),
    ]
    assert collect_sorted_rows(cache.read(), "n_tokens") == [(2,), (999,), (999,)]
    count_tokens(docs, path, str(tmp_path), normalise=lower)
    assert cache.read().count() == 3
    assert collect_sorted_rows(
        count_tokens(docs, other_path, str(tmp_path)), "doc_id", "n_tokens"
    )[0] == (1, 1)
