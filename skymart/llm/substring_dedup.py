"""Remove passages duplicated across documents, preserving the rest of each document.

Paragraphs that collide in a MinHash band are verified by exact Jaccard similarity and clustered. Paragraph similarity
misses passages embedded in a longer paragraph, so exact substring matches are also detected, using winnowing
fingerprints, or anchors (Schleimer, Wilkerson and Aiken, 2003), which share a shuffle with the bands.

Spans use zero-based word offsets, and ``stop`` is exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from skymart.llm.batches import Ragged, apply_text_udf, flat_map_texts, to_numpy
from skymart.llm.documents import (
    LARGEST_ID,
    enrich_from_lookup,
    digest,
    materialize_lookup,
    screening_key,
    row_key,
    unused_column_name,
    sanitized_text,
    with_derived_columns,
)
from skymart.llm.intermediates import materialize
from skymart.llm.jaccard_join import threshold_to_fraction
from skymart.llm.minhash import LshBanding
from skymart.llm.screening import Signatures, find_shared_signatures
from skymart.llm.set_clusters import cluster_sets
from skymart.llm.token_groups import set_digests
from skymart.llm.words import to_sorted_sets, hash_words, rolling_hashes, hash_shingles

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_END_OF_TEXT = 2**31 - 1
_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("repeated_words", pa.int64()),
        ("removed_words", pa.int64()),
    ]
)


def _rolling_reduce(operation: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over forward windows of ``width`` values, truncated at the array's end."""
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = operation(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class _SpanExtractor:
    """Extracts paragraphs and n-grams of at least ``min_words`` words from batches of texts."""

    min_words: int
    shingle_words: int
    separator: str
    banding: LshBanding

    def _split(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return each text's word hashes, and the starts and sizes of paragraphs with at least ``min_words`` words."""
        paragraphs = pc.split_pattern(texts, self.separator)
        words = hash_words(paragraphs.flatten())
        is_long = words.sizes() >= self.min_words
        words_by_text = Ragged(
            words.values, words.offsets[to_numpy(paragraphs.offsets)]
        )
        return words_by_text, words.offsets[:-1][is_long], words.sizes()[is_long]

    def _anchor_choices(self) -> int:
        return self.min_words // 2 + 1

    def _anchors(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Select the lowest-hash half-length n-gram in each ``min_words`` window. Equal windows have equal anchors."""
        n_candidates = self._anchor_choices()
        remaining = words.room()
        width = self.min_words - n_candidates + 1
        hashes = rolling_hashes(
            words.values, np.arange(len(remaining)), np.minimum(remaining, width)
        )
        window_mins = np.where(
            remaining >= self.min_words,
            _rolling_reduce(np.minimum, hashes, n_candidates),
            -LARGEST_ID - 1,
        )
        anchor_starts = np.flatnonzero(
            hashes == _rolling_reduce(np.maximum, window_mins[::-1], n_candidates)[::-1]
        )
        return anchor_starts, hashes[anchor_starts]

    def sign(self, texts: pa.Array) -> Signatures:
        """Return the paragraph band hashes and winnowing anchors, each tagged with its starting word offset."""
        words, starts, sizes = self._split(texts)
        bands = self.banding.sign(
            hash_shingles(words.values, starts, sizes, self.shingle_words)
        )
        anchor_starts, anchors = self._anchors(words)
        rows, positions = words.locate(
            np.concatenate([starts[bands.rows], anchor_starts])
        )
        return Signatures(rows, np.concatenate([bands.hashes, anchors]), positions)

    @staticmethod
    def _marked(words: Ragged, candidate_starts: pa.Array) -> np.ndarray:
        positions = Ragged.from_arrow(candidate_starts)
        in_bounds = positions.values < words.sizes()[positions.rows()]
        mask = np.zeros(len(words.values), bool)
        mask[(words.offsets[positions.rows()] + positions.values)[in_bounds]] = True
        return mask

    def paragraphs(
        self, texts: pa.Array, candidate_starts: pa.Array
    ) -> tuple[np.ndarray, list]:
        """Return the span and shingle set of each paragraph that starts at a candidate offset."""
        words, starts, sizes = self._split(texts)
        is_candidate = self._marked(words, candidate_starts)[starts]
        sets = to_sorted_sets(
            hash_shingles(
                words.values,
                starts[is_candidate],
                sizes[is_candidate],
                self.shingle_words,
            )
        )
        rows, positions = words.locate(starts[is_candidate])
        return rows, [
            positions,
            positions + sizes[is_candidate],
            set_digests(sets),
            sets.to_arrow(),
        ]

    def runs(
        self, texts: pa.Array, candidate_starts: pa.Array
    ) -> tuple[np.ndarray, list]:
        """Return the start and hash of each ``min_words``-word n-gram whose anchor may start at a candidate offset."""
        words = hash_words(texts)
        near_candidate = _rolling_reduce(
            np.maximum, self._marked(words, candidate_starts), self._anchor_choices()
        )
        starts = np.flatnonzero(near_candidate & (words.room() >= self.min_words))
        rows, positions = words.locate(starts)
        return rows, [positions, rolling_hashes(words.values, starts, self.min_words)]


def _doc_id_from_key(key: str) -> Column:
    return coalesce(col(f"{key}.id"), lit(LARGEST_ID))


def _flag_cross_document_duplicates(df: DataFrame, value_col: str) -> DataFrame:
    """Return rows whose ``value_col`` occurs in multiple documents, flagged ``removed`` in all but the first document."""
    id_bounds = df.groupBy(value_col).agg(
        F.min(_doc_id_from_key("key")).alias("first"),
        F.max(_doc_id_from_key("key")).alias("last"),
    )
    duplicates = df.join(
        materialize(id_bounds.where("first != last").drop("last")), value_col
    )
    return duplicates.withColumn("removed", _doc_id_from_key("key") != col("first"))


def _find_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Return a full-text span for each document whose text exactly matches another document's."""
    digests = materialize(
        docs.select(row_key().alias("key"), digest(sanitized_text()).alias("digest"))
    )
    return _flag_cross_document_duplicates(digests, "digest").selectExpr(
        "key", "0 as start", f"{_END_OF_TEXT} as stop", "removed"
    )


def _find_similar_paragraphs(
    candidates: DataFrame, extractor: _SpanExtractor, threshold: float
) -> DataFrame:
    schema = "start int, stop int, digest binary, tokens array<bigint>"
    paragraphs = flat_map_texts(
        candidates,
        extractor.paragraphs,
        schema,
        row_key(),
        sanitized_text(),
        col("marks"),
    )
    members = materialize(
        paragraphs.selectExpr("struct(key, start, stop) as member", "digest", "tokens")
    )
    clustered = cluster_sets(
        members, extractor.banding.sign, threshold_to_fraction(threshold)
    )
    cross_doc_matches = clustered.where(
        _doc_id_from_key("first.key") != _doc_id_from_key("last.key")
    )
    return cross_doc_matches.select(
        "member.*",
        (_doc_id_from_key("member.key") != _doc_id_from_key("first.key")).alias(
            "removed"
        ),
    )


def _find_duplicate_substrings(
    candidates: DataFrame, extractor: _SpanExtractor
) -> DataFrame:
    ngrams = flat_map_texts(
        candidates,
        extractor.runs,
        "start int, hash bigint",
        row_key(),
        sanitized_text(),
        col("marks"),
    )
    starts = _flag_cross_document_duplicates(materialize(ngrams), "hash").groupBy(
        "key", "removed"
    )
    starts = starts.agg(sort_array(collect_set("start")).alias("starts"))
    contiguous_ranges = starts.selectExpr(
        "key",
        "removed",
        "filter(starts, (word, i) -> not get(starts, i - 1) <=> word - 1) as start",
        "filter(starts, (word, i) -> not get(starts, i + 1) <=> word + 1) as last",
    ).selectExpr("key", "removed", "inline(arrays_zip(start, last))")
    return contiguous_ranges.selectExpr(
        "key", "start", f"last + {extractor.min_words} as stop", "removed"
    )


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    separator: str = "\n",
) -> DataFrame:
    """Return ``key``, ``start``, ``stop`` and ``removed`` for spans that also occur in a document with another id.

    A span has at least ``min_words`` words and is either an exact match, ignoring whitespace and ASCII case, or a
    paragraph whose near-duplicate cluster includes another document. Paragraphs are split on ``separator``, which must
    be whitespace, and are linked when the Jaccard similarity of their shingles is at least ``threshold``. LSH finds a
    pair exactly at the threshold with probability ``recall``, and more similar pairs with higher probability.

    A span is flagged ``removed`` in every document except the one with the smallest id. Spans may overlap. A fully
    duplicated text of any length produces a single open-ended span.
    """
    if separator.strip():
        raise ValueError(
            f"Paragraphs must be separated by white space, not {separator!r}"
        )
    docs = docs.select("doc_id", "text")
    extractor = _SpanExtractor(
        min_words, shingle_words, separator, LshBanding.tuned(threshold, recall)
    )
    exact_duplicates = materialize_lookup(_find_duplicate_texts(docs).distinct())
    deduped_docs = docs.join(
        exact_duplicates.where("removed"), row_key() == col("key"), "left_anti"
    )

    candidate_starts = (
        find_shared_signatures(deduped_docs, extractor.sign)
        .groupBy("key")
        .agg(collect_set("tag").alias("marks"))
    )
    candidates = materialize(
        docs.join(
            materialize_lookup(candidate_starts, 4 * size("marks")),
            screening_key() == col("key"),
        )
    )
    spans = _find_similar_paragraphs(candidates, extractor, threshold).unionByName(
        _find_duplicate_substrings(candidates, extractor)
    )
    return spans.unionByName(exact_duplicates)


def _remove_spans(
    text: str, spans: list[dict], min_words: int
) -> tuple[str, int, int] | None:
    """Delete the spans flagged ``removed``, keeping the whitespace from whichever side of a gap has more newlines."""
    words = [word.span() for word in _WORD_PATTERN.finditer(text)]
    if len(words) < min_words:
        return None
    repeated, removed = np.zeros((2, len(words)), bool)
    for span in spans:
        repeated[span["start"] : span["stop"]] = True
        removed[span["start"] : span["stop"]] |= span["removed"]

    segments, space_after = [], None
    for start, stop in (
        np.flatnonzero(np.diff(~removed, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        space_before = text[words[start - 1][1] if start else 0 : words[start][0]]
        if space_after is not None:
            segments.append(
                max(space_after, space_before, key=lambda space: space.count("\n"))
            )
        at_end = stop == len(words)
        segments.append(
            text[
                words[start][0] if start else 0 : None if at_end else words[stop - 1][1]
            ]
        )
        space_after = None if at_end else text[words[stop - 1][1] : words[stop][0]]
    return "".join(segments), int(repeated.sum()), int(removed.sum())


def dedup_substrings(
    docs: DataFrame, min_words: int = 50, **matching: float | str
) -> DataFrame:
    """Remove duplicate passages from ``text``. ``matching`` options are forwarded to ``find_repeated_spans``.

    Adds ``removed_words``, ``repeated_words`` and ``has_repeats``. The last two also count passages retained because
    this document is the first to contain them. Texts with no removals are unchanged, while null and fully removed
    texts become empty strings. Rows with the same id are treated as one document and are not deduplicated against
    each other. Rows with a null id form one document that sorts last. Other columns pass through, and empty input
    produces empty output.
    """
    spans = find_repeated_spans(docs, min_words, **matching).groupBy("key")
    spans = materialize_lookup(
        spans.agg(expr("collect_set(struct(start, stop, removed)) as spans")),
        40 * size("spans"),
    )

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                _remove_spans(text, doc_spans, min_words) if doc_spans else None
                for text, doc_spans in pairs
            ],
            _RESULT_TYPE,
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        counts = {
            name: coalesce(result[name], lit(0))
            for name in ("repeated_words", "removed_words")
        }
        return {
            "text": coalesce(result.text, sanitized_text()),
            "has_repeats": counts["repeated_words"] > 0,
            **counts,
        }

    spans_col = unused_column_name(docs, "spans")
    docs_with_spans = enrich_from_lookup(
        docs, row_key(), spans, lambda match: {spans_col: match.spans}
    )
    text_to_rewrite = when(col(spans_col).isNotNull(), sanitized_text()).otherwise("")
    result = apply_text_udf(
        remove_batch_spans,
        "text string, repeated_words bigint, removed_words bigint",
        text_to_rewrite,
        col(spans_col),
    )
    return with_derived_columns(docs_with_spans, result, build_output_columns).drop(
        spans_col
    )
