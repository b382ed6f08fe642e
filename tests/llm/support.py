"""Builders for small test corpora and brute-force references for shared operator logic. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Hashable, Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    schema = pa.schema([(id_column, pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def random_text(seed: Hashable, num_words: int) -> str:
    """Generate random words, so that texts with different seeds do not overlap."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def shingle_set(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    words = WORD_PATTERN.findall(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def closure(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def collect_by_doc_id(result: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in result.toArrow().to_pylist()}
