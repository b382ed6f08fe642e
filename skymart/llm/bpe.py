"""Byte-level BPE as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b))`` equals ``encode(a + b)`` and only re-encodes a window around
the boundary. A text can therefore be split anywhere, its chunks encoded independently in one or many tasks, and the
results joined associatively. tiktoken applies the merges within each leaf or window.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import add
from typing import TypeVar

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    sort_array,
    struct,
)

from skymart.llm.batches import Ragged, apply_text_udf, make_struct_array
from skymart.llm.documents import (
    enrich_from_lookup,
    digest,
    sanitized_text,
    with_derived_columns,
)
from skymart.llm.intermediates import materialize, materialize_with_metrics
from skymart.llm.tokenizer_files import read_tokenizer_file

Part = TypeVar("Part")

# The GPT-2 pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_CHARS = 2048
LEAF_TOKENS = 1024
TASK_CHARS = 1 << 16

# The Unicode characters that SPLIT_PATTERN treats as whitespace.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Positions where a SPLIT_PATTERN match always ends, regardless of context beyond the two adjacent characters.
_SAFE_SPLIT_PATTERN = re.compile(
    rf"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])|(?<=[^\W_])(?=[!-/:-@\[-`{{-~、。，！？])"
)

# tiktoken's regex engine overflows its stack on a million spaces, so long whitespace runs are split out first.
_LONG_WHITESPACE_MIN_CHARS = 50_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{_LONG_WHITESPACE_MIN_CHARS},}})(?![^{_WHITESPACE_CHARS}])"
)

# Contractions are at most three characters, so a position with four of the same class on each side is inside a match.
_DEPTH = 4


def reduce_tree(combine: Callable[[Part, Part], Part], parts: Sequence[Part]) -> Part:
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    return combine(
        reduce_tree(combine, parts[:middle]), reduce_tree(combine, parts[middle:])
    )


def _character_class(character: str) -> str | None:
    """Return one of the pattern's four character classes, or None if unassigned (a later Unicode may assign it)."""
    category = unicodedata.category(character)
    if category == "Cn":
        return None
    return (
        "space"
        if re.match(f"[{_WHITESPACE_CHARS}]", character)
        else category[0] if category[0] in "LN" else "other"
    )


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a .tiktoken ranks file and broadcast once. It has no special tokens."""

    def __init__(
        self, spark: SparkSession, ranks_file: str, leaf_chars: int = LEAF_CHARS
    ):
        lines = map(bytes.split, read_tokenizer_file(ranks_file).splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(ranks.values()) + 1
        self.leaf_chars = leaf_chars

        def broadcast_encoding(pattern: str) -> Broadcast:
            encoding = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            return spark.sparkContext.broadcast(encoding)

        self._by_match = broadcast_encoding(SPLIT_PATTERN)
        self._unsplit = broadcast_encoding(r"[\s\S]+")

    def encode(self, text: str) -> list[int]:
        leaves = [
            self._merge(text[start : start + self.leaf_chars])
            for start in range(0, len(text), self.leaf_chars)
        ]
        return reduce_tree(self.join, leaves or [[]])

    def decode(self, ids: list[int]) -> bytes:
        leaves = [
            self._bytes(ids[start : start + LEAF_TOKENS])
            for start in range(0, len(ids), LEAF_TOKENS)
        ]
        return reduce_tree(add, leaves or [b""])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Merge the encodings of two adjacent texts into the encoding of their concatenation.

        The window around the boundary doubles until both edges are stable, so that no token outside it can change.
        An edge is stable at the end of a text or at a guaranteed split point of the pattern. Inside a match it is
        stable if re-encoding leaves the adjacent token unchanged: a sequence is a valid encoding if and only if each
        adjacent token pair is (Berglund and van der Merwe, 2023), and every pair then comes from a valid encoding.
        """
        if not left or not right:
            return left + right
        radius = 4
        while True:
            radius *= 2
            start, start_is_split = self._edge(
                left, range(len(left) - 1, max(len(left) - radius, 0) - 1, -1)
            )
            stop, stop_is_split = self._edge(
                right, range(1, min(radius, len(right)) + 1)
            )
            if start is None or stop is None:
                continue
            window = self._merge(self._bytes(left[start:] + right[:stop]).decode())
            if (start_is_split or window[0] == left[start]) and (
                stop_is_split or window[-1] == right[stop - 1]
            ):
                return left[:start] + window + right[stop:]

    def _edge(self, ids: list[int], candidates: range) -> tuple[int | None, bool]:
        """Return a window edge among the outermost ``candidates`` (or None) and whether it is a safe split point."""
        inside_match_pos = None
        for pos in candidates[-2 * _DEPTH :]:
            if pos in (0, len(ids)):
                return pos, True
            next_bytes = self._bytes(ids[pos : pos + 4 * _DEPTH])
            if next_bytes[0] & 0xC0 == 0x80:
                continue
            left_context = self._bytes(ids[max(pos - 4 * _DEPTH, 0) : pos]).decode(
                errors="ignore"
            )[-_DEPTH:]
            context = left_context + next_bytes.decode(errors="ignore")[:_DEPTH]
            if _SAFE_SPLIT_PATTERN.match(context, len(left_context)):
                return pos, True
            char_classes = set(map(_character_class, context))
            if (
                len(context) == 2 * _DEPTH
                and len(char_classes) == 1
                and None not in char_classes
            ):
                inside_match_pos = pos
        return inside_match_pos, False

    def _bytes(self, ids: list[int]) -> bytes:
        return self._by_match.value.decode_bytes(ids)

    def _merge(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_MIN_CHARS
            else [text]
        ):
            ids += (self._unsplit if i % 2 else self._by_match).value.encode_ordinary(
                part
            )
        return ids


def _to_ragged_ids(encodings: Iterable[list[int]]) -> Ragged:
    return Ragged.of([np.array(ids, np.int32) for ids in encodings], np.int32)


def encode_text(text: Column, bpe: ByteBpe) -> Column:
    """Encode a non-null text column to token IDs within each task, without a shuffle."""
    return apply_text_udf(
        lambda texts: _to_ragged_ids(map(bpe.encode, texts.to_pylist())).to_arrow(),
        "array<int>",
        text,
    )


def decoded(ids: Column, bpe: ByteBpe) -> Column:
    """Decode an array of token IDs to bytes. Nulls are preserved, and out-of-vocabulary IDs raise an error."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        rows = (
            bpe.decode(row.values.to_numpy().tolist()) if row.is_valid else None
            for row in id_lists
        )
        return pa.array(rows, pa.binary())

    return arrow_udf(decode_batch, "binary")(ids)


@dataclass(frozen=True)
class _EncodingOutput:
    """The encoder's output columns. All are built in one UDF, since a second Python step would double memory usage."""

    bpe: ByteBpe
    packed: bool
    round_trip: bool

    def kind(self) -> str:
        return (
            f"token_ids {'binary' if self.packed else 'array<int>'}"
            + ", decoded binary" * self.round_trip
        )

    def build(self, encodings: Iterable[list[int]]) -> pa.Array:
        ids = _to_ragged_ids(encodings)
        fields = {
            "token_ids": (
                pa.array(row.astype("<u4").tobytes() for row in ids)
                if self.packed
                else ids.to_arrow()
            )
        }
        if self.round_trip:
            fields["decoded"] = pa.array(self.bpe.decode(row.tolist()) for row in ids)
        return make_struct_array(**fields)

    def columns(self, struct_col: Column) -> dict[str, Column]:
        return {
            name: struct_col[name]
            for name in ["token_ids"] + ["decoded"] * self.round_trip
        }


def _encode_distributed(
    docs: DataFrame, output: _EncodingOutput, task_chars: int
) -> DataFrame:
    """Encode each distinct text in blocks across tasks and merge them in one task. Return ``key`` and ``built``."""

    def split_blocks(texts: pa.Array) -> pa.Array:
        blocks = (
            [text[i : i + task_chars] for i in range(0, len(text), task_chars)]
            for text in texts.to_pylist()
        )
        return pa.array(blocks, pa.list_(pa.string()))

    def merge_blocks(encoded_docs: pa.Array) -> pa.Array:
        blocks = (
            [ids.tolist() for ids in Ragged.from_arrow(doc.values)]
            for doc in encoded_docs
        )
        return output.build(reduce_tree(output.bpe.join, parts) for parts in blocks)

    texts_df = docs.select(
        digest(sanitized_text()).alias("key"), "text"
    ).dropDuplicates(["key"])
    blocks_df = texts_df.select(
        "key",
        apply_text_udf(split_blocks, "array<string>", sanitized_text()).alias("blocks"),
    )
    blocks_df = blocks_df.selectExpr(
        "key", "posexplode(blocks) as (place, block)"
    ).repartition("key", "place")
    encoded_df = blocks_df.select(
        "key",
        struct("place", encode_text(col("block"), output.bpe).alias("ids")).alias(
            "part"
        ),
    )
    grouped_df = encoded_df.groupBy("key").agg(
        sort_array(collect_list("part")).alias("parts")
    )
    return materialize(
        grouped_df.select(
            "key", arrow_udf(merge_blocks, output.kind())("parts.ids").alias("built")
        )
    )


def encode_documents(
    docs: DataFrame,
    bpe: ByteBpe,
    packed: bool = False,
    round_trip: bool = False,
    task_chars: int = TASK_CHARS,
) -> DataFrame:
    """Add ``token_ids`` as an array, or as little-endian uint32 bytes if ``packed`` is set.

    ``round_trip`` also adds ``decoded``, the bytes decoded from the IDs, which should equal the UTF-8 encoded text.

    Texts of up to ``task_chars`` bytes are encoded in the task that reads them. Only longer ones are shuffled, in
    blocks, to avoid straggler tasks. Null or empty text yields no tokens. Document IDs are ignored, duplicate rows
    are all encoded, other columns pass through, and empty input returns an empty DataFrame.
    """
    output = _EncodingOutput(bpe, packed, round_trip)
    is_long = coalesce(octet_length(col("text").cast("string")), lit(0)) > task_chars
    encoded_col = apply_text_udf(
        lambda texts: output.build(map(bpe.encode, texts.to_pylist())),
        output.kind(),
        sanitized_text(),
    )
    short_df = with_derived_columns(docs.where(~is_long), encoded_col, output.columns)
    long_df, metrics = materialize_with_metrics(docs.where(is_long), rows=count("*"))
    if not metrics["rows"]:
        return short_df
    lookup_df = _encode_distributed(long_df, output, task_chars)
    return short_df.union(
        enrich_from_lookup(
            long_df,
            digest(sanitized_text()),
            lookup_df,
            lambda matched: output.columns(matched.built),
        )
    )
