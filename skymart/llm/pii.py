"""Pseudonymize PII with realistic surrogates that are consistent across the corpus."""

from __future__ import annotations

import hmac
from functools import reduce
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, size, struct, when

from skymart.llm.batches import apply_text_udf, flat_map_texts, to_numpy
from skymart.llm.documents import (
    enrich_from_lookup,
    materialize_lookup,
    row_key,
    unused_column_name,
    sanitized_text,
    with_derived_columns,
)
from skymart.llm.intermediates import materialize, materialize_with_metrics
from skymart.llm.pii_entities import (
    PATTERN_PREFILTER,
    PERSON_PREFILTER,
    Mention,
    find_mentions,
    generate_surrogate,
    format_surrogate,
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("entities", pa.list_(_SPAN_TYPE))])


def detect_entities(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention: document ``key``, ``start`` and ``stop``, and entity ``kind`` and ``value``."""

    def detect_batch(texts: pa.Array) -> tuple[np.ndarray, list]:
        pattern_mask, person_mask = (
            to_numpy(pc.match_substring_regex(texts, regex))
            for regex in (PATTERN_PREFILTER, PERSON_PREFILTER)
        )
        candidate_rows = np.flatnonzero(pattern_mask | person_mask)
        mentions_by_row = [
            find_mentions(texts[row].as_py(), person_mask[row])
            for row in candidate_rows
        ]
        fields = [
            [
                getattr(mention, name)
                for mentions in mentions_by_row
                for mention in mentions
            ]
            for name in Mention._fields
        ]
        return (
            candidate_rows.repeat([len(mentions) for mentions in mentions_by_row]),
            fields,
        )

    return flat_map_texts(
        docs,
        detect_batch,
        "start int, stop int, kind string, value string",
        row_key(),
        sanitized_text(),
    )


def _surrogate_candidate(secret: str, attempt: int) -> Column:
    def generate_candidate(kind: str, value: str) -> str:
        seed = hmac.digest(
            secret.encode(), f"{kind}\0{value}\0{attempt}".encode(), "sha256"
        )
        return generate_surrogate(kind, value, Random(seed), attempt)

    def generate_batch(values: pa.Array, kinds: pa.Array) -> pa.Array:
        return pa.array(
            map(generate_candidate, kinds.to_pylist(), values.to_pylist()), pa.string()
        )

    return apply_text_udf(generate_batch, "string", col("value"), col("kind"))


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) pair a unique ``surrogate`` that differs from every real value.

    Candidates are seeded with an HMAC of the entity. On a collision, the entity that sorts first gets the candidate
    and unassigned entities retry. The mapping is therefore deterministic for the same entities and secret.
    """
    pending = materialize(entities.select("kind", "value").distinct())
    reserved = pending.selectExpr("value as surrogate")
    assignments = []
    for attempt in count():
        candidates = materialize(
            pending.select(
                "kind",
                "value",
                _surrogate_candidate(secret, attempt).alias("surrogate"),
            )
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(struct("kind", "value")).alias("winner")
        )
        assigned = materialize(
            deduplicated.join(reserved, "surrogate", "left_anti").select(
                "winner.*", "surrogate"
            )
        )
        assignments.append(assigned)
        pending, metrics = materialize_with_metrics(
            candidates.join(assigned, ["kind", "value"], "left_anti"), rows=F.count("*")
        )
        if not metrics["rows"]:
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assigned.select("surrogate"))


def _apply_replacements(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[str, int, int]]]:
    segments = []
    spans = []
    input_pos = 0
    output_pos = 0
    for edit in edits:
        surrogate = format_surrogate(
            edit["kind"], edit["surrogate"], text[edit["start"] : edit["stop"]]
        )
        segments += text[input_pos : edit["start"]], surrogate
        output_pos += edit["start"] - input_pos + len(surrogate)
        spans.append((edit["kind"], output_pos - len(surrogate), output_pos))
        input_pos = edit["stop"]
    return "".join(segments) + text[input_pos:], spans


def replace_pii(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``n_entities`` and ``entities`` (kinds and output offsets).

    Detects email and IP addresses; phone, card, bank account and social security numbers; secrets; and names that
    start with a title or common given name. Surrogates preserve the original's format, script and gender. Each entity
    maps to the same surrogate in every document, and no two entities share one. Anyone who knows ``secret`` can
    verify guesses of the original values.

    Text without entities is unchanged, and null text is returned empty. Ids do not affect the result, duplicate rows
    are all rewritten, other columns pass through unchanged, and empty input produces empty output.
    """
    mentions = materialize(detect_entities(docs))
    edits = mentions.join(
        assign_surrogates(mentions, secret), ["kind", "value"]
    ).groupBy("key")
    edits = edits.agg(
        expr("sort_array(collect_set(struct(start, stop, kind, surrogate))) as edits")
    )
    edit_bytes = expr(
        "aggregate(edits, 0L, (total, edit) -> total + 64 + octet_length(edit.surrogate))"
    )

    def rewrite_batch(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), edit_lists.to_pylist())
        return pa.array(
            [
                _apply_replacements(text, row_edits) if row_edits else (None, [])
                for text, row_edits in pairs
            ],
            _RESULT_TYPE,
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        text = coalesce(result.text, sanitized_text())
        entities = result.entities
        return {
            "text": text,
            "n_entities": size(entities).cast("bigint"),
            "entities": entities,
        }

    edits_col = unused_column_name(docs, "edits")
    enriched = enrich_from_lookup(
        docs,
        row_key(),
        materialize_lookup(edits, edit_bytes),
        lambda match: {edits_col: match.edits},
    )
    text_to_edit = when(col(edits_col).isNotNull(), sanitized_text()).otherwise("")
    schema = "text string, entities array<struct<kind string, start int, stop int>>"
    return with_derived_columns(
        enriched,
        apply_text_udf(rewrite_batch, schema, text_to_edit, col(edits_col)),
        build_output_columns,
    ).drop(edits_col)
