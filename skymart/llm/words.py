"""Word splitting and 64-bit n-gram hashing for batches of texts.

Words are delimited by ASCII whitespace. Hashes are ``int64`` and wrap around on overflow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skymart.llm.batches import Ragged, run_start_mask, to_numpy

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the batch vocabulary and each text as indices into it, so per-word work runs once per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts)
    flat_words = word_lists.flatten()
    non_empty = to_numpy(pc.binary_length(flat_words)) > 0
    encoded = flat_words.dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(non_empty)])[to_numpy(word_lists.offsets)]
    return encoded.dictionary, Ragged(to_numpy(encoded.indices)[non_empty], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)


def hash_words(texts: pa.Array) -> Ragged:
    """Return the word hashes of each text after ASCII lowercasing."""
    vocabulary, words = split_words(pc.ascii_lower(texts))
    return Ragged(hash_strings(vocabulary)[words.values], words.offsets)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that sums of related hashes do not collide."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(_FIRST_MIX)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(_SECOND_MIX)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Hash each window ``hashes[start:start + width]``, at a cost independent of the width."""
    prefix_sums = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=prefix_sums[1:])
    return mix_hashes(
        (prefix_sums[starts + widths] - prefix_sums[starts])
        * _powers(pow(_BASE, -1, 2**64), len(hashes))[starts]
    )


def hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> Ragged:
    """Hash every ``width``-word shingle in each span. A shorter, non-empty span yields a single shingle."""
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    shingle_starts = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
    return Ragged(
        rolling_hashes(
            hashes, shingle_starts, np.repeat(np.minimum(sizes, width), counts)
        ),
        offsets,
    )


def to_sorted_sets(rows: Ragged) -> Ragged:
    """Return each row's distinct values in ascending order."""
    return Ragged.of(
        [sorted_row[run_start_mask(sorted_row)] for sorted_row in map(np.sort, rows)]
    )
