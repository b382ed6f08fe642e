from __future__ import annotations

import numpy as np

from skymart.llm import batches
from skymart.llm.screening import Signatures, find_shared_signatures
from skymart.llm.words import hash_words
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def test_finds_shared_signatures_within_and_across_batches_and_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 200)

    def compute_word_signatures(texts) -> Signatures:
        word_hashes = hash_words(texts)
        row_indices, positions = word_hashes.locate(np.arange(len(word_hashes.values)))
        return Signatures(row_indices, word_hashes.values, positions)

    docs = documents(
        spark, [(n, f"everywhere pair{n % 150} own{n}") for n in range(300)]
    )
    assert collect_sorted_rows(
        find_shared_signatures(docs, compute_word_signatures)
    ) == [(n, pos) for n in range(300) for pos in (0, 1)]
