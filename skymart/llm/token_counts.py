"""Count tokens once per distinct text and tokenizer version, using a cache that persists across runs."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from hashlib import sha256
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skymart.llm.batches import Ragged, apply_text_udf, to_numpy
from skymart.llm.documents import (
    enrich_from_lookup,
    digest,
    materialize_lookup,
    sanitized_text,
)
from skymart.llm.intermediates import materialize
from skymart.llm.tokenizer_files import read_tokenizer_file
from skymart.sources.files import Folder

_MAX_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 4096

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _supports_per_word_counting(config: dict) -> bool:
    """Return whether the tokenizer is guaranteed to split at every space followed by a non-whitespace character."""
    splitter = config["pre_tokenizer"] or {}
    byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    spans_spaces = any(
        " " in tok["content"] or tok["lstrip"] or tok["rstrip"]
        for tok in config["added_tokens"]
    )
    return byte_level and not config["normalizer"] and not spans_spaces


def _split_before_words(
    texts: pa.Array, no_split_bytes: list[int]
) -> tuple[pa.Array, np.ndarray]:
    """Split at the space before each word not starting with ``no_split_bytes``. Return pieces and per-text offsets."""
    data = b"".join(to_numpy(texts.cast(pa.large_binary())))
    raw = np.frombuffer(data, np.uint8)
    text_offsets = np.concatenate([[0], np.cumsum(to_numpy(pc.binary_length(texts)))])
    is_piece_start = np.zeros(len(raw) + 1, bool)
    is_piece_start[:-2] = (
        (raw[:-1] == ord(" "))
        & (raw[1:] > ord(" "))
        & ~np.isin(raw[1:], no_split_bytes)
    )
    is_piece_start[text_offsets] = True
    piece_offsets = np.flatnonzero(is_piece_start)
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(piece_offsets, text_offsets)


class TokenCounter:
    """Counts tokens using ``tokenizers`` for a .json file or ``sentencepiece`` for a .model file.

    No BOS or EOS tokens are added, and truncation and padding are disabled. ``version`` is a hash of the file
    content and the library version.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = read_tokenizer_file(path)
        self._by_word = False
        self._uncut = [*_WHITESPACE_LEAD_BYTES]
        self._known_words = {}
        if path.endswith(".model"):
            library = sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
        else:
            library = tokenizers
            model = tokenizers.Tokenizer.from_buffer(content)
            model.no_truncation()
            model.no_padding()
            config = json.loads(model.to_str())
            self._by_word = _supports_per_word_counting(config)
            # An added token ends the preceding segment, so a space before it is part of that segment's whitespace.
            self._uncut += [
                tok["content"].encode()[0] for tok in config["added_tokens"]
            ]
        self._model = spark.sparkContext.broadcast(model)
        self.version = sha256(
            f"{library.__name__} {library.__version__} ".encode() + content
        ).hexdigest()

    def count(self, texts: pa.Array) -> pa.Array:
        """Count tokens per text. If counts are additive over words, encode each distinct word once, not whole texts."""
        if not self._by_word:
            return pa.array(self._encode(texts.to_pylist()), pa.int64())
        pieces, offsets = _split_before_words(texts, self._uncut)
        dict_encoded = pieces.dictionary_encode()
        words = Ragged(to_numpy(dict_encoded.indices), offsets)
        return pa.array(
            words.total(
                self._count_words(to_numpy(dict_encoded.dictionary))[words.values]
            )
        )

    def _count_words(self, words: np.ndarray) -> np.ndarray:
        counts = np.fromiter(
            map(self._known_words.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(counts < 0)
        for chunk in np.split(
            misses, range(_WORDS_PER_CALL, len(misses), _WORDS_PER_CALL)
        ):
            counts[chunk] = self._encode(words[chunk].tolist())
        free_slots = max(_MAX_CACHED_WORDS - len(self._known_words), 0)
        self._known_words.update(
            zip(words[misses[:free_slots]], counts[misses[:free_slots]].tolist())
        )
        return counts

    def _encode(self, texts: list[str]) -> list[int]:
        model = self._model.value
        if not isinstance(model, tokenizers.Tokenizer):
            return [len(model.encode(text)) for text in texts]
        # A Spark task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(map(len, model.encode_batch_fast(texts, add_special_tokens=False)))


class TokenCountCache:
    """Append-only Parquet cache of ``digest`` and ``n_tokens``, stored under ``<root>/tokenizer=<version>``.

    Entries are deterministic, so jobs can share a cache and partial output from a failed job is harmless.
    """

    def __init__(self, spark: SparkSession, root: str, version: str):
        self._spark = spark
        self._folder = Folder(spark, f"{root}/tokenizer={version}")

    def is_empty(self) -> bool:
        return not self._folder.names()

    def read(self) -> DataFrame:
        reader = self._spark.read.schema("digest binary, n_tokens bigint").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder.path)

    def append(self, counts: DataFrame) -> None:
        counts.write.parquet(f"{self._folder.path}/counts-{uuid4().hex}")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_root: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``n_tokens`` to every row, tokenizing only distinct uncached texts and caching their counts.

    Text is normalised before hashing and counting: nulls become empty strings, invalid UTF-8 is sanitized, and
    ``normalise`` is applied if given. Empty text has 0 tokens. IDs are ignored, duplicate rows each get a count,
    other columns are preserved, and empty input produces empty output.
    """
    counter = TokenCounter(docs.sparkSession, tokenizer_file)
    cache = TokenCountCache(docs.sparkSession, cache_root, counter.version)
    content = normalise(sanitized_text()) if normalise else sanitized_text()
    texts = docs.select(digest(content).alias("digest"), content.alias("content"))
    digests = materialize(texts.select("digest").distinct())

    misses = texts.dropDuplicates(["digest"])
    if not cache.is_empty():
        # If the missing digests are small enough to broadcast, Spark filters on them before shuffling any text.
        misses = misses.join(
            materialize_lookup(digests.join(cache.read(), "digest", "left_anti")),
            "digest",
            "left_semi",
        )
    cache.append(
        misses.select(
            "digest",
            apply_text_udf(counter.count, "bigint", col("content")).alias("n_tokens"),
        )
    )

    counts = (
        cache.read()
        .join(digests, "digest", "left_semi")
        .groupBy(col("digest").alias("key"))
    )
    counts = materialize(counts.agg(F.min("n_tokens").alias("n_tokens")))
    return enrich_from_lookup(
        docs, digest(content), counts, lambda matched: {"n_tokens": matched.n_tokens}
    )
