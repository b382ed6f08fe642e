"""Parse texts into templates in which numbers, units and names are replaced by typed placeholders (slots)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skymart.llm.batches import Ragged, to_numpy
from skymart.llm.words import hash_strings, rolling_hashes, split_words

LITERAL, NUMBER, UNIT, NAME = range(4)

# Masking levels: each masks all kinds up to and including its own. Leaving names unmasked makes matching robust
# to case changes, and masking nothing still finds copies of texts that consist mostly of slots.
READINGS = (NAME, UNIT, LITERAL)

# Punctuation stripped from both ends of a word.
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„–—…€£¥°"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and money, and a few others. Plurals ending in "s" are added automatically.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft
    yard mile mg g kg gram kilogram ounce oz pound lb ton tonne ml l liter litre gallon pint cup
    second sec minute min hour hr day week month year dollar cent euro yen rupee percent degree mph km/h m/s watt volt
""".split()

# English words that often start a sentence, so capitalisation alone does not make them names.
SENTENCE_OPENERS = """
    a after an and answer are as at before but by calculate can choose do does each every find for from given he her
    his how if in is it let on question she so solve suppose that the their then there these they this to today we
    what when where which while who why with you
""".split()


@dataclass(frozen=True)
class Templates:
    """The word hashes (lowercased, punctuation stripped) and word kinds of a batch of texts."""

    words: Ragged
    kinds: np.ndarray

    def windows(self, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (masking level, starts, hashes) of ``width``-grams, skipping any unchanged from the previous level."""
        starts = np.flatnonzero(self.words.room() >= width)
        prev_hashes = None
        for mask_level in READINGS:
            hashes = rolling_hashes(
                np.where(self.slots(mask_level), self.kinds, self.words.values),
                starts,
                width,
            )
            changed = slice(None) if prev_hashes is None else hashes != prev_hashes
            yield mask_level, starts[changed], hashes[changed]
            prev_hashes = hashes

    def slots(self, mask_level: int) -> np.ndarray:
        return (self.kinds != LITERAL) & (self.kinds <= mask_level)


def parse_templates(texts: pa.Array) -> Templates:
    """Hash and classify words. Numbers start with a digit or are spelled out; names are capitalised, not all caps."""
    vocabulary, words = split_words(texts)
    stripped = pc.utf8_trim(vocabulary, PUNCTUATION)
    for possessive in ("'s", "’s", "'S", "’S"):
        stripped = pc.replace_substring(stripped, possessive, "")
    lowercased = pc.utf8_lower(stripped)
    initial = pc.utf8_slice_codeunits(stripped, 0, 1)

    def is_in(word_list: list[str]) -> np.ndarray:
        return to_numpy(pc.is_in(lowercased, pa.array(word_list)))

    kinds = np.select(
        [
            to_numpy(pc.utf8_is_numeric(initial)) | is_in(NUMBER_WORDS),
            is_in([unit + plural for unit in UNIT_WORDS for plural in ("", "s")]),
            to_numpy(pc.utf8_is_upper(initial))
            & ~to_numpy(pc.utf8_is_upper(stripped))
            & ~is_in(SENTENCE_OPENERS),
        ],
        [NUMBER, UNIT, NAME],
        LITERAL,
    ).astype(np.int8)
    non_empty = (to_numpy(pc.binary_length(stripped)) > 0)[words.values]
    word_ids = words.values[non_empty]
    offsets = np.concatenate([[0], np.cumsum(words.total(non_empty))])
    return Templates(
        Ragged(hash_strings(lowercased)[word_ids], offsets), kinds[word_ids]
    )
