from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from skymart.llm.batches import Ragged
from skymart.llm.minhash import LshBanding
from skymart.llm.substring_dedup import dedup_substrings
from tests.llm.support import (
    WORD_PATTERN,
    closure,
    documents,
    replace_random_words,
    ascii_lower,
    random_text,
    shingle_set,
)

PARAGRAPH = random_text("paragraph", 90)
PASSAGE = random_text("passage", 50)


def _build_corpus() -> list[tuple]:
    chain_words = random_text("chain", 200).split()
    texts = [
        f"title\n{PARAGRAPH}\nend",
        f"heading\n\n{PARAGRAPH.upper()}\nother end",
        f"{PARAGRAPH}\n  tail ",
    ]
    texts += [
        f"{random_text(seed, seed)} {PASSAGE} {random_text(-seed, 80)}"
        for seed in range(1, 30)
    ]
    texts += [
        f"{random_text(f'a{seed}', 9)}\n{replace_random_words(PARAGRAPH, seed, 1 + seed % 4)}"
        for seed in range(30)
    ]
    texts += [
        replace_random_words(" ".join(chain_words[start : start + 120]), start, 2)
        for start in range(0, 60, 3)
    ]
    texts += [
        f"{random_text(f'b{seed}', 40)} {random_text('too short', 49)} {random_text(f'c{seed}', 40)}"
        for seed in range(2)
    ]
    texts += [
        PASSAGE.replace(" ", "\n"),
        f"{random_text('own', 60)}\n{random_text('own', 60)}",
        "brief",
        "brief",
        "",
        None,
    ]
    texts += [random_text("copied", 70)] * 3 + [
        "x " * 300,
        "x " * 70,
        f"{random_text('book', 50_000)} {PASSAGE}",
    ]
    rows = list(enumerate(texts))
    return (
        rows
        + rows[:2]
        + [
            (0, f"again {PARAGRAPH}"),
            (None, f"nameless {PASSAGE}"),
            (None, random_text("alone", 60)),
        ]
    )


def _brute_force_substring_dedup(rows: list[tuple]) -> list[tuple[set[int], set[int]]]:
    """Return the positions of the repeated words and of the removed words for each row."""
    spans_by_ngram, paragraphs = defaultdict(list), []
    for row_index, (_, text) in enumerate(rows):
        words = WORD_PATTERN.findall(ascii_lower(text))
        start = 0
        for pos in range(len(words) - 49):
            spans_by_ngram[" ".join(words[pos : pos + 50])].append(
                (row_index, range(pos, pos + 50))
            )
        for line in ascii_lower(text).split("\n"):
            stop = start + len(WORD_PATTERN.findall(line))
            if stop - start >= 50:
                paragraphs.append(
                    ((row_index, range(start, stop)), shingle_set(line, 5))
                )
            start = stop
    pairs = combinations(paragraphs, 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    clusters = closure((span for span, _ in paragraphs), edges).values()

    results = [(set(), set()) for _ in rows]
    sort_keys = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    for spans in (*spans_by_ngram.values(), *clusters):
        doc_keys = {sort_keys[row_index] for row_index, _ in spans}
        for row_index, positions in spans if len(doc_keys) > 1 else ():
            results[row_index][0].update(positions)
            results[row_index][1].update(
                positions if sort_keys[row_index] != min(doc_keys) else ()
            )
    return results


@pytest.fixture(scope="module")
def cleaned(spark):
    docs = documents(spark, _build_corpus())
    return (
        dedup_substrings(docs.withColumn("original", docs.text)).toArrow().to_pylist()
    )


def test_dedup_matches_brute_force(cleaned):
    rows = _build_corpus()
    expected = dict(zip(rows, _brute_force_substring_dedup(rows)))
    assert len(cleaned) == len(rows)
    for row in cleaned:
        repeated, removed = expected[row["doc_id"], row["original"]]
        words = WORD_PATTERN.findall(row["original"] or "")
        assert (row["has_repeats"], row["repeated_words"]) == (
            bool(repeated),
            len(repeated),
        )
        assert row["removed_words"] == len(removed)
        assert WORD_PATTERN.findall(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row["text"] == (row["original"] or "")


def test_span_removal_preserves_the_stronger_whitespace_separator(cleaned):
    texts = {row["doc_id"]: row["text"] for row in cleaned}
    assert (texts[1], texts[2], texts[4]) == (
        "heading\n\nother end",
        "tail ",
        f"{random_text(2, 2)} {random_text(-2, 80)}",
    )


def test_lsh_banding_meets_recall_target_with_few_false_positives():
    banding = LshBanding.tuned(0.8, 0.999)
    rng = np.random.default_rng(0)

    def measure_collision_rate(n_shared: int, n_unique: int) -> float:
        tokens = rng.integers(-(2**63), 2**63 - 1, (4000, n_shared + 2 * n_unique))
        left, right = (
            banding.sign(Ragged.of(list(sets))).hashes
            for sets in (tokens[:, n_unique:], tokens[:, :-n_unique])
        )
        return (left == right).reshape(4000, -1).any(axis=1).mean()

    assert (
        measure_collision_rate(80, 10) >= 0.997
        and measure_collision_rate(20, 40) <= 0.02
    )


def test_unreachable_recall_target_raises():
    with pytest.raises(ValueError, match="recall"):
        LshBanding.tuned(0.1, 0.999, max_hashes=8)
