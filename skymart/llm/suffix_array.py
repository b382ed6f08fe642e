"""Find repeated substrings in an integer sequence using a suffix array. The last symbol must be a unique sentinel."""

from __future__ import annotations

import numpy as np

from skymart.llm.batches import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes whose ranks are still tied."""
    size = len(symbols)
    sa = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_len = 1
    while len(tied):
        sort_idx = np.argsort(keys)
        sa[tied] = sa[tied][sort_idx]
        is_run_start = run_start_mask(keys[sort_idx])
        rank[sa[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = rank[sa[tied]] * size + rank[sa[tied] + prefix_len]
        prefix_len *= 2
    return sa


def lcp_array(symbols: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in the suffix array ``sa`` and its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. The LCP of any other pair is one less than
    that of the pair starting one position earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    left_maximal = symbols[sa[1:] - 1] != symbols[sa[:-1] - 1]
    curr = sa[1:][left_maximal]
    prev = sa[:-1][left_maximal]
    lengths = np.zeros(size, np.int64)
    compared = 0
    step = 1
    while len(curr):
        offsets = np.arange(compared, compared + step)[:, None]
        is_equal = symbols.take(curr + offsets, mode="clip") == symbols.take(
            prev + offsets, mode="clip"
        )
        matched = np.logical_and.accumulate(is_equal).sum(axis=0)
        lengths[curr] += matched
        curr = curr[matched == step]
        prev = prev[matched == step]
        compared = compared + step
        step = min(2 * step, size // max(len(curr), 1))
    positions = np.arange(size)
    return (np.maximum.accumulate(positions + lengths) - positions)[sa]


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Suffixes that start with the same repeat form an LCP interval whose depth is the length of that repeat.
    The deepest interval containing a suffix is the one it shares with an adjacent suffix.
    """
    sa = suffix_array(symbols)
    lcp = lcp_array(symbols, sa)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[sa] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths
