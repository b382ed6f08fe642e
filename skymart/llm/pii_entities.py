"""Detect PII in a single text, generate surrogate values, and format them to match the original.

An entity is identified by its ``kind`` and a normalized ``value`` shared by all of its mentions: digits without
separators, or lowercase letters.
"""

from __future__ import annotations

import ipaddress
import string
import unicodedata
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import regex

from skymart.llm.person_names import (
    FAMILY,
    FEMALE,
    GENDER_BY_NAME,
    GENDER_BY_TITLE,
    MALE,
    generate_name,
    detect_script,
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]"
_SECRET_NAME = "(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)"

# Patterns for each entity kind, in priority order. Only group 1 is replaced, preserving country codes and key prefixes.
PATTERNS = [
    (
        "email",
        r"(?<![\w.+-])([\w.+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}){0,8}\.\p{L}{2,24})",
    ),
    ("secret", rf"""{_SECRET_NAME}["']? ?[:=] ?["']([^\s"']{{8,}})["']"""),
    ("secret", rf"{_SECRET_NAME} ?[:=] ?(?=\p{{L}}*[0-9])([\w+/-]{{8,}})"),
    ("secret", r"\b(?:AKIA|gh[pos]_|sk-|sk_live_)([A-Za-z0-9]{16,})"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ("ipv4", rf"(?<![0-9]\.?)({_OCTET}(?:\.{_OCTET}){{3}})(?!\.?[0-9])"),
    ("ipv6", rf"(?<![\w:])({_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{2,7}})(?![\w:])"),
    (
        "phone",
        r"(?<![0-9])(?:\+1[ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
    ),
    (
        "phone",
        r"(?<!\w)\+(?:[17]|[0-9]{2})[ .-]?(\(?[0-9](?:\)?[ -]?\(?[0-9]){6,11})(?![0-9])",
    ),
    ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    (
        "card",
        r"(?<!\w|[0-9][.,])([0-9]{13,19}|[0-9]{4}([ -])[0-9]{4,6}\2[0-9]{4,5}(?:\2[0-9]{4})?)(?!\w)",
    ),
]
_COMPILED_PATTERNS = [(kind, regex.compile(pattern)) for kind, pattern in PATTERNS]

_CAPITAL = r"(?=[\p{Latin}\p{Cyrillic}\p{Greek}])\p{Lu}"
_NAME = rf"(?:O['’]|Ma?c)?{_CAPITAL}\p{{Ll}}+(?:-\p{{Lu}}\p{{Ll}}+)?\b"
_TITLE = "|".join(GENDER_BY_TITLE)
_GIVEN = "|".join(name.capitalize() for name in GENDER_BY_NAME)
_PERSON = regex.compile(
    rf"\b(?:({_TITLE})\.? ({_NAME})(?: ({_NAME})){{0,2}}|({_GIVEN})(?: ({_NAME})){{1,2}})"
)
_CAPITALISED = regex.compile(r"\b(?:O['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?")

# Any line containing an entity matches one of these prefilters, which Arrow evaluates far faster than the full patterns.
PATTERN_PREFILTER = r"[0-9@]|AKIA|gh[pos]_|sk[-_]|[:=]"
PERSON_PREFILTER = rf"(?:{_TITLE}|{_GIVEN})\.? \p{{Lu}}"
_CANDIDATE_LINE = regex.compile(rf"^.*?(?:{PATTERN_PREFILTER}).*", regex.MULTILINE)

# After this many collisions, the format's value space is treated as exhausted and each retry adds a digit.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 12


class Mention(NamedTuple):
    """An occurrence of an entity. Offsets are zero-based code points, and ``stop`` is exclusive."""

    start: int
    stop: int
    kind: str
    value: str


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )


def _iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _parse_entity_value(kind: str, mention_text: str) -> str | None:
    """Return the normalized value of a match, or None if it fails validation. 16-digit cards skip the Luhn check."""
    compact = "".join(filter(str.isalnum, mention_text))
    if kind == "card":
        return (
            compact
            if len(compact) == 16
            or (len(compact) > 12 and _luhn_sum(compact) % 10 == 0)
            else None
        )
    if kind == "iban":
        return compact if _iban_remainder(compact) == 1 else None
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(mention_text))
        except ValueError:
            return None
    return {"phone": compact, "ssn": compact, "email": mention_text.lower()}.get(
        kind, mention_text
    )


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for line in _CANDIDATE_LINE.finditer(text):
        for kind, pattern in _COMPILED_PATTERNS:
            for match in pattern.finditer(text, *line.span()):
                if value := _parse_entity_value(kind, match[1]):
                    yield Mention(*match.span(1), kind, value)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Detect names that start with a title or known given name, then yield each name part's mentions in the text."""
    kind_by_part = {}
    for match in _PERSON.finditer(text):
        parts = [
            part.lower() for group in range(2, 6) for part in match.captures(group)
        ]
        gender = GENDER_BY_NAME.get(parts[0]) or GENDER_BY_TITLE[match[1]]
        for part in parts:
            kind_by_part.setdefault(
                part, GENDER_BY_NAME.get(part, FAMILY if part == parts[-1] else gender)
            )
    for word in _CAPITALISED.finditer(text):
        if (value := word[0].lower()) in kind_by_part:
            yield Mention(*word.span(), kind_by_part[value], value)


def find_mentions(text: str, include_names: bool = True) -> list[Mention]:
    """Return the PII mentions in a text, sorted by position. Overlaps resolve to the higher-priority match."""
    covered, mentions = bytearray(len(text)), []
    for mention in (
        *_find_pattern_mentions(text),
        *(_find_person_mentions(text) if include_names else ()),
    ):
        if not any(covered[mention.start : mention.stop]):
            covered[mention.start : mention.stop] = b"\1" * (
                mention.stop - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def _randomize_characters(value: str, rng: Random) -> str:
    """Randomize digits and letters, preserving character class, case and script. Hex values remain valid hex."""
    ascii_alphabet = (
        "abcdef"
        if all(character in string.hexdigits for character in value)
        else string.ascii_lowercase
    )

    def randomize(character: str) -> str:
        if character.isdigit():
            return rng.choice(string.digits)
        if not character.isalpha():
            return character
        if unicodedata.category(character) == "Lo":
            block_start = ord(character) & ~0x3F
            return rng.choice(
                [
                    letter
                    for letter in map(chr, range(block_start, block_start + 0x40))
                    if letter.isalpha()
                ]
            )
        script = detect_script(character)
        letter = rng.choice(
            ascii_alphabet if character.isascii() else script.consonants + script.vowels
        )
        return letter.upper() if character.isupper() else letter

    return "".join(map(randomize, value))


def generate_surrogate(kind: str, value: str, rng: Random, attempt: int) -> str:
    """Generate a surrogate of the same kind and format, with valid check digits. All randomness comes from ``rng``."""
    if kind in (FEMALE, MALE, FAMILY):
        return generate_name(kind, value, rng, attempt)
    padding = "0" * max(attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_randomize_characters(padding + address, rng)}.{tld}"
    if kind == "card":
        body = value[0] + _randomize_characters(value[1:-1] + padding, rng)
        return f"{body}{-_luhn_sum(body + '0') % 10}"
    if kind == "iban":
        account = _randomize_characters(value[4:] + padding, rng)
        return (
            f"{value[:2]}{98 - _iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    if kind == "ipv4":
        ranges = (
            {1: (1, 9), 2: (10, 99), 3: (100, 254)}
            if attempt < _MAX_FORMAT_PRESERVING_ATTEMPTS // 4
            else {}
        )
        octets = (
            rng.randint(*ranges.get(len(octet), (1, 254))) for octet in value.split(".")
        )
        return ".".join(map(str, octets)) + _randomize_characters(padding, rng)
    if kind == "ipv6":
        return str(ipaddress.IPv6Address("2001:db8::") + rng.getrandbits(96))
    return _randomize_characters(value + padding, rng)


def format_surrogate(kind: str, surrogate: str, mention_text: str) -> str:
    """Format a surrogate with the separators and case of the original mention."""
    if kind in ("phone", "ssn", "card", "iban"):
        characters = iter(surrogate)
        return "".join(
            next(characters) if char.isalnum() else char for char in mention_text
        ) + "".join(characters)
    if kind != "secret" and mention_text.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if kind in (FEMALE, MALE, FAMILY) else surrogate
