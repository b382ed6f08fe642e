"""Build training examples from multi-party conversations, one per participant perspective."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    transform,
    when,
    xxhash64,
)

from skymart.llm.batches import Ragged, apply_text_udf, make_struct_array
from skymart.llm.bpe import ByteBpe
from skymart.llm.documents import (
    materialize_lookup,
    sanitized_text,
    with_derived_columns,
)
from skymart.llm.intermediates import materialize
from skymart.operators.numbering import id_blocks, running_total

# ChatML special tokens that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_SPECIAL_TOKEN_PATTERN = re.compile(f"({re.escape(START)}|{re.escape(END)})")


def _split_conversations(turns: DataFrame, max_turns: int, max_chars: int) -> DataFrame:
    """Add a ``part`` column that splits oversized conversations into chunks.

    Only oversized conversations are sorted. The sort is range-partitioned, so none has to fit in a single task.
    """
    cost = greatest(length("text").cast("bigint") * max_turns, lit(max_chars))
    budget = max_turns * max_chars
    totals = turns.groupBy("conversation").agg(F.sum(cost).alias("cost"))
    oversized = materialize_lookup(
        totals.where(col("cost") > budget).select("conversation")
    )
    if oversized.isEmpty():
        return turns.withColumn("part", lit(0).cast("bigint"))

    ordered = materialize(
        turns.join(oversized, "conversation", "left_semi").distinct()
    ).orderBy("conversation", "place")
    numbered = materialize(ordered.withColumn("serial", monotonically_increasing_id()))
    cumulative = running_total(
        numbered,
        "spent",
        cost,
        ["serial"],
        id_blocks("serial", dense=True),
        ["conversation"],
    )
    chunked = cumulative.select(
        *turns.columns,
        call_function("div", col("spent") - cost, lit(budget)).alias("part"),
    )
    return chunked.unionByName(
        turns.join(oversized, "conversation", "left_anti").withColumn("part", lit(0))
    )


def _escape_special_tokens(text: Column) -> Column:
    """Escape speaker-provided text so it cannot be parsed as ChatML special tokens."""
    return replace(text, lit("<|im_"), lit("<\\|im_"))


def _build_message(turn: Column) -> Column:
    """Convert a turn to a message struct, treating the speaker in the ``perspective`` column as the assistant."""
    is_assistant = turn.speaker.eqNullSafe(col("perspective"))
    is_system = turn.speaker.eqNullSafe(SYSTEM)
    name = replace(
        _escape_special_tokens(coalesce(turn.speaker, lit(UNKNOWN_SPEAKER))),
        lit("\n"),
        lit("\\n"),
    )
    return struct(
        when(is_assistant, "assistant")
        .when(is_system, SYSTEM)
        .otherwise("user")
        .alias("role"),
        when(~is_assistant & ~is_system, name).alias("name"),
        _escape_special_tokens(turn.text).alias("content"),
        is_assistant.alias("trained"),
    )


def _render_header(message: Column) -> Column:
    return concat(
        lit(START), concat_ws(" name=", message.role, message["name"]), lit("\n")
    )


def _render_message(message: Column) -> Column:
    return concat(_render_header(message), message.content, lit(f"{END}\n"))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.read + length(_render_header(message))
        stop = start + length(message.content) + len(END)
        span = struct(start.alias("start"), stop.alias("stop"))
        spans = when(message.trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct((stop + 1).alias("read"), spans.alias("spans"))

    initial = expr(
        "struct(0 as read, cast(array() as array<struct<start int, stop int>>) as spans)"
    )
    return aggregate(messages, initial, accumulate_spans).spans


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    max_turns: int = 256,
    max_chars: int = 1 << 18,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``; other columns are ignored.
    The result has ``conv_id``, ``part``, ``perspective``, ``messages``, the rendered ChatML ``text``, and
    ``loss_spans``: zero-based, half-open code point ranges covering the assistant's content and end tokens.
    Conversations are split at turn boundaries into parts of about ``max_turns`` turns or ``max_chars`` characters.
    A single turn is never split, even if it exceeds the limit.

    The "system" speaker keeps the system role, and a null speaker becomes an unknown user. Neither counts as a
    participant. A part with no participants produces no rows, as does empty input. Null text is treated as empty,
    turns with a null ``conv_id`` form one conversation, and rows are deduplicated. Turns are ordered by turn number
    (nulls last), with ties broken by content hash.
    """
    speaker_col = col(speaker).cast("string")
    conv_id = col("conv_id")
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        xxhash64(speaker_col, sanitized_text()).alias("tie"),
    )
    turns = turns.select(struct(conv_id), sort_key, speaker_col, sanitized_text()).toDF(
        "conversation", "place", "speaker", "text"
    )
    dialogues = _split_conversations(turns, max_turns, max_chars).groupBy(
        "conversation", "part"
    )
    dialogues = dialogues.agg(
        expr("sort_array(collect_set(struct(place, speaker, text))) as turns")
    )

    participants = array_remove(array_compact(array_distinct("turns.speaker")), SYSTEM)
    perspectives = dialogues.select(
        "conversation.conv_id",
        "part",
        explode(participants).alias("perspective"),
        "turns",
    )
    examples = perspectives.withColumn(
        "messages", transform("turns", _build_message)
    ).drop("turns")
    text = array_join(transform("messages", _render_message), "")
    return examples.withColumns(
        {"text": text, "loss_spans": _loss_spans(col("messages"))}
    )


def _split_segments(text: str, spans: list[dict]) -> Iterator[tuple[str, bool]]:
    """Split text at special tokens and span boundaries, yielding ``(segment, in_span)`` pairs."""
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    for index, (start, stop) in enumerate(pairwise(boundaries)):
        for segment in filter(None, _SPECIAL_TOKEN_PATTERN.split(text[start:stop])):
            yield segment, index % 2 == 1


def with_token_masks(examples: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add ``input_ids`` and a per-token ``loss_mask`` to the output of ``rotate_perspectives``.

    The two special tokens get the first ids after the vocabulary. Tokens never cross a span boundary.
    """

    def tokenize_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        # A conversation's perspectives are adjacent rows with the same turns, so most segments are encoded only once.
        cache = {
            START: np.array([bpe.size], np.int32),
            END: np.array([bpe.size + 1], np.int32),
        }
        encodings, loss_flags, row_offsets = [], [], [0]
        for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
            for segment, in_span in _split_segments(text, row_spans):
                if segment not in cache:
                    cache[segment] = np.array(bpe.encode(segment), np.int32)
                encodings.append(cache[segment])
                loss_flags.append(in_span)
            row_offsets.append(len(encodings))
        segments = Ragged.of(encodings, np.int32)
        mask = np.array(loss_flags, bool).repeat(segments.sizes())
        offsets = segments.offsets[row_offsets]
        input_ids, loss_mask = (
            Ragged(values, offsets).to_arrow() for values in (segments.values, mask)
        )
        return make_struct_array(input_ids=input_ids, loss_mask=loss_mask)

    tokens = apply_text_udf(
        tokenize_batch,
        "input_ids array<int>, loss_mask array<boolean>",
        col("text"),
        col("loss_spans"),
    )
    return with_derived_columns(
        examples,
        tokens,
        lambda result: {"input_ids": result.input_ids, "loss_mask": result.loss_mask},
    )
