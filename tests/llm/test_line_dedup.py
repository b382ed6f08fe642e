from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from skymart.llm import bloom
from skymart.llm.line_dedup import dedup_lines, find_duplicate_candidates
from tests.llm.support import documents, ascii_lower, random_text
from tests.support import fail_first_task_attempt, collect_sorted_rows


def _build_corpus() -> list[tuple]:
    rng = Random(0)
    pool = [random_text(seed, 8) for seed in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "short",
        "",
    ]

    def generate_line() -> str:
        base_line = rng.choice(pool)
        variants = [
            base_line,
            base_line,
            f" \t{base_line}\r",
            base_line.title(),
            f"\xa0{base_line}",
        ]
        return rng.choice([*variants, random_text(rng.random(), 9)])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 12))))
        for doc_id in range(-3, 80)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "\n"),
        (103, "\n".join([pool[0]] * 30_000)),
        (104, f"{pool[0]}\n{pool[0]}"),
    ]
    return (
        rows
        + rows[:9]
        + [(5, pool[1]), (None, pool[2]), (None, pool[3])]
        + [(200, random_text("one document", 9))] * 6
    )


def _brute_force_line_dedup(rows: list[tuple], keep: str) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    select_id = min if keep == "first" else max
    canonical_ids = {
        line: select_id(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("keep", ["first", "last"])
def test_dedup_lines_matches_brute_force(spark, keep):
    rows = _build_corpus()
    result = dedup_lines(fail_first_task_attempt(documents(spark, rows)), keep=keep)
    assert Counter(
        collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_dropped")
    ) == Counter(_brute_force_line_dedup(rows, keep))


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    rows = [(n, random_text(n, 9)) for n in range(10_000)] + [
        (-n - 1, random_text(n, 9)) for n in range(100)
    ]
    candidate_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            find_duplicate_candidates(documents(spark, rows), 40).select("key.id")
        )
    }
    assert candidate_ids >= set(range(-100, 100)) and len(candidate_ids) < 200 + 150


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    inserted_hashes, absent_hashes = (
        spark.range(start, start + 4000).select(xxhash64("id").alias("hash"))
        for start in (0, 4000)
    )
    bloom_filter = bloom.collect_bloom_filter(inserted_hashes, "hash", 1001)
    assert (
        len(
            bloom.probe_bloom_filter(
                bloom_filter, inserted_hashes.toArrow()["hash"].to_numpy()
            )
        )
        == 4000
    )
    assert (
        len(
            bloom.probe_bloom_filter(
                bloom_filter, absent_hashes.toArrow()["hash"].to_numpy()
            )
        )
        < 60
    )
