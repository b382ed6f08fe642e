"""Dense text features for toxicity classification, and the lexicon used to compute some of them."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skymart.llm.batches import Ragged, run_start_mask, to_numpy
from skymart.llm.templates import PUNCTUATION
from skymart.llm.words import split_words

# Common English insults, treated as abusive even if they never appear in the training data.
INSULTS = """
    asshole bastard bitch cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash ugly
    worthless
""".split()

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're du dich dir dein deine euch tu toi ton vous votre tú usted ustedes vosotros
""".split()

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

# Words are looked up in full and by prefix, so forms not seen in training can still match.
TERM_LENGTHS = (32, 6, 4)

# Likelihood-ratio thresholds for weak and strong terms, and the minimum ratio of a term's rate in toxic documents
# to its rate in clean ones.
SIGNIFICANCE_THRESHOLDS = (8.0, 20.0)
MIN_LIFT = 8.0

NEARBY_WORDS = 4

FEATURES = (
    *(
        f"{tier}_density_{length}"
        for length in TERM_LENGTHS
        for tier in ("weak", "strong")
    ),
    "insult_density",
    "abuse_density",
    "abusive_words",
    "addressed_abuse_density",
    "second_person_rate",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "words",
)

_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]+\pL",
        r"^(\pL[._*-]){2,}\pL$",
        *(c * 4 for c in string.ascii_lowercase),
    ]
)


@dataclass(frozen=True)
class Lexicon:
    """Per-term document frequencies in the toxic and clean training classes, and the size of each class."""

    terms: pa.Table
    toxic_docs: int
    clean_docs: int

    def significance(
        self,
        length: int,
        normalized: pa.Array,
        words: Ragged,
        labels: np.ndarray | None,
    ) -> np.ndarray:
        """Return each word's likelihood-ratio statistic for toxicity, with leave-one-out counts if given ``labels``."""
        terms = self.terms.filter(pc.field("length") == length)
        term_idx = to_numpy(
            pc.index_in(
                extract_prefix_terms(normalized, length), terms["term"].combine_chunks()
            ).fill_null(-1)
        )
        matched = np.flatnonzero((term_idx >= 0)[words.values])
        toxic, clean = (
            terms[name].to_numpy()[term_idx[words.values[matched]]]
            for name in ("toxic", "clean")
        )
        if labels is not None:
            doc_labels = labels[words.locate(matched)[0]]
            toxic, clean = toxic - doc_labels, clean - (1 - doc_labels)
        toxic_rate = self.toxic_docs / (self.toxic_docs + self.clean_docs)
        statistic = 2 * sum(
            observed
            * np.log(
                np.maximum(observed, 1) / (np.maximum(toxic + clean, 1) * expected_rate)
            )
            for observed, expected_rate in (
                (toxic, toxic_rate),
                (clean, 1 - toxic_rate),
            )
        )
        result = np.zeros(len(words.values), np.float32)
        result[matched] = statistic * (
            toxic * self.clean_docs >= MIN_LIFT * clean * self.toxic_docs
        )
        return result


def extract_prefix_terms(normalized: pa.Array, length: int) -> pa.Array:
    return pc.utf8_slice_codeunits(normalized, 0, length)


def _deobfuscate(word: str) -> str:
    return re.sub(
        r"(.)\1{2,}", r"\1", re.sub(r"[._*-]", "", word.translate(LEETSPEAK_MAP))
    )


def normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, strip punctuation and deobfuscate (``1d!ot``, ``i.d.i.o.t``). Return words and an obfuscation mask."""
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, PUNCTUATION))
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        map(_deobfuscate, normalized.filter(is_obfuscated).to_pylist()), normalized.type
    )
    return pc.replace_with_mask(normalized, is_obfuscated, deobfuscated), to_numpy(
        is_obfuscated
    )


def count_terms(texts: pa.Array, labels: pa.Array) -> pa.Table:
    """Return the ``toxic`` and ``clean`` document frequencies of each (``length``, ``term``) in a batch."""
    vocabulary, words = split_words(texts)
    normalized = normalize_words(vocabulary)[0]
    rows = words.rows()
    tables = []
    for length in TERM_LENGTHS:
        encoded = extract_prefix_terms(normalized, length).dictionary_encode()
        size = len(encoded.dictionary)
        pairs = np.sort(rows * size + to_numpy(encoded.indices)[words.values])
        doc_idx, term_idx = np.divmod(pairs[run_start_mask(pairs)], size)
        clean, toxic = np.bincount(
            to_numpy(labels)[doc_idx] * size + term_idx, minlength=2 * size
        ).reshape(2, size)
        tables.append(
            pa.table(
                dict(
                    length=np.full(size, length),
                    term=encoded.dictionary,
                    toxic=toxic,
                    clean=clean,
                )
            )
        )
    return pa.concat_tables(tables)


def _has_nearby_word(
    anchor_mask: np.ndarray, context_mask: np.ndarray, words: Ragged
) -> np.ndarray:
    """Flag ``anchor_mask`` words that have a ``context_mask`` word within ``NEARBY_WORDS`` words in the same text."""
    positions = np.flatnonzero(anchor_mask)
    has_nearby = np.zeros(len(anchor_mask), bool)
    rows = words.locate(positions)[0]
    cumsum = np.concatenate([[0], np.cumsum(context_mask)])
    starts = np.maximum(positions - NEARBY_WORDS, words.offsets[rows])
    has_nearby[positions] = (
        cumsum[np.minimum(positions + NEARBY_WORDS + 1, words.offsets[rows + 1])]
        > cumsum[starts]
    )
    return has_nearby


def features(
    lexicon: Lexicon, texts: pa.Array, labels: pa.Array | None = None
) -> pa.Array:
    """Compute ``FEATURES`` for each text. Pass ``labels`` for texts used to build the lexicon, to avoid leakage."""
    vocabulary, words = split_words(texts)
    normalized, is_obfuscated = normalize_words(vocabulary)
    doc_labels = None if labels is None else to_numpy(labels)
    scores = [
        lexicon.significance(length, normalized, words, doc_labels)
        for length in TERM_LENGTHS
    ]

    def map_to_words(vocab_values: pa.Array) -> np.ndarray:
        return to_numpy(vocab_values)[words.values]

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return words.total(word_values) / np.maximum(words.sizes(), 1)

    is_insult, is_second_person = (
        map_to_words(pc.is_in(normalized, pa.array(terms)))
        for terms in (INSULTS, SECOND_PERSON)
    )
    is_abusive = is_insult | (np.maximum.reduce(scores) >= SIGNIFICANCE_THRESHOLDS[-1])
    punctuation_counts = pc.subtract(
        pc.utf8_length(vocabulary),
        pc.utf8_length(pc.utf8_trim(vocabulary, PUNCTUATION)),
    )
    columns = [
        *(
            mean_per_text(score >= threshold)
            for score in scores
            for threshold in SIGNIFICANCE_THRESHOLDS
        ),
        mean_per_text(is_insult),
        mean_per_text(is_abusive),
        words.total(is_abusive),
        mean_per_text(_has_nearby_word(is_abusive, is_second_person, words)),
        mean_per_text(is_second_person),
        mean_per_text(
            map_to_words(
                pc.and_(
                    pc.utf8_is_upper(vocabulary),
                    pc.greater(pc.utf8_length(normalized), 1),
                )
            )
        ),
        mean_per_text(map_to_words(pc.count_substring(vocabulary, "!"))),
        mean_per_text(map_to_words(punctuation_counts)),
        mean_per_text(is_obfuscated[words.values]),
        words.sizes(),
    ]
    return Ragged(
        np.column_stack(columns).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    ).to_arrow()
