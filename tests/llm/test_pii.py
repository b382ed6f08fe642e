"""All names, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from skymart.llm.person_names import FEMALE, GENDER_BY_NAME, MALE, SCRIPTS
from skymart.llm.pii import assign_surrogates, replace_pii
from skymart.llm.pii_entities import find_mentions, generate_surrogate, format_surrogate
from tests.llm.support import collect_by_doc_id, documents, random_text
from tests.support import fail_first_task_attempt, collect_sorted_rows

# Each case is (text with a single entity, entity kind, regex the text must match after replacement).
FORMATS = [
    (
        "to ana.34@mail7.example.com###",
        "email",
        r"to [a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com###",
    ),
    ("иван@почта.рф", "email", r"[а-я]{4}@[а-я]{5}\.рф"),
    ("+1 (415) 555-0100.", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}\."),
    ("+49 30 1234567", "phone", r"\+49 \d\d \d{7}"),
    ("at 203.0.113.77!!", "ipv4", r"at \d{3}\.\d\.\d{3}\.\d\d!!"),
    ("fe80::1ff:fe23:4567:890a", "ipv6", r"2001:db8:[0-9a-f:]+"),
    ("4111-1111-1111-1111", "card", r"4\d{3}(-\d{4}){3}"),
    ("378282246310005", "card", r"3\d{14}"),
    ("000-12-3456", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ('token = "00ff00ff00ff00ff"', "secret", r'token = "(\d\d[a-f]{2}){4}"'),
    ("password: Hunter22x", "secret", r"password: [A-Z][a-z]{5}\d\d[a-z]"),
]


@pytest.mark.parametrize("text, kind, shape", FORMATS)
def test_surrogate_preserves_format_and_detected_kind(text, kind, shape):
    (mention,) = find_mentions(text)
    surrogate = format_surrogate(
        kind,
        generate_surrogate(kind, mention.value, Random(0), 0),
        text[mention.start : mention.stop],
    )
    replaced_text = text[: mention.start] + surrogate + text[mention.stop :]
    assert (
        mention.kind == kind
        and replaced_text != text
        and re.fullmatch(shape, replaced_text)
    )
    assert [detected.kind for detected in find_mentions(replaced_text)] == [kind]


@pytest.mark.parametrize(
    "text",
    [
        "Apache License, Version 2.0.",
        "1.2.3.4.5 999.1.1.1",
        "12:30:45 on 2023-01-05",
        "pi is 3.1415926535897932",
        "a@b",
    ]
    + [
        "Mary had a lamb",
        "the password: unknown to all",
        "1234567890123",
        "a" * 100_000 + "1",
        "1 " * 50_000,
    ],
    ids=lambda text: text[:20],
)
def test_finds_no_mentions_in_text_without_pii(text):
    assert find_mentions(text) == []


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = [
        "Maria Quillfeather met Mr. Oakhollow. QUILLFEATHER said that Maria's number is (415) 555-0100.",
        "Call Maria Quillfeather on +1 415.555.0100, or Peter Oakhollow on 415-555-0101.",
        "Анна Выдумкина и Иван Выдумкин",
        f"{random_text('book', 100_000)} Ana@Example.org ana@example.org",
        random_text("clean", 50),
        None,
    ]
    docs = fail_first_task_attempt(documents(spark, enumerate(texts)))
    rows = collect_by_doc_id(replace_pii(docs, "test secret"))
    surrogates = [
        [row["text"][span["start"] : span["stop"]] for span in row["entities"]]
        for _, row in sorted(rows.items())
    ]
    return texts, rows, surrogates


def test_entity_maps_to_same_surrogate_across_documents(rewritten):
    _, rows, surrogates = rewritten
    first_name, surname, other_surname, upper_surname, repeated_name, phone = (
        surrogates[0]
    )
    assert (
        rows[0]["text"]
        == f"{first_name} {surname} met Mr. {other_surname}. {upper_surname} said that {first_name}'s number is {phone}."
    )
    assert (
        surrogates[1][:3] == [first_name, surname, ".".join(re.findall(r"\d+", phone))]
        and surrogates[1][4] == other_surname
    )
    assert len(set(surrogates[1])) == 6 and (upper_surname, repeated_name) == (
        surname.upper(),
        first_name,
    )
    assert len(surrogates[3]) == 2 and len(set(surrogates[3])) == 1
    assert not re.search(
        "(?i)maria|quillfeather|oakhollow|555.010|ana@",
        "".join(row["text"] for row in rows.values()),
    )


def test_name_surrogates_preserve_gender_and_script(rewritten):
    female_name, female_surname, male_name, male_surname = rewritten[2][2]
    assert re.fullmatch(
        "([А-Я][а-яё]+ ?){4}",
        " ".join([female_name, female_surname, male_name, male_surname]),
    )
    assert (
        female_name.endswith(("а", "я"))
        and female_surname.endswith("а")
        and not {male_name[-1], male_surname[-1]} & {"а", "я"}
    )
    for kind, endings in (
        (FEMALE, SCRIPTS["GREEK"].female_endings),
        (MALE, SCRIPTS["GREEK"].male_endings),
    ):
        assert GENDER_BY_NAME[generate_surrogate(kind, "ελένη", Random(1), 0)] == kind
        assert generate_surrogate(kind, "ελένη", Random(1), 1).endswith(
            tuple(endings.split())
        )


def test_texts_without_pii_are_unchanged(rewritten):
    texts, rows, _ = rewritten
    assert [(rows[n]["text"], rows[n]["n_entities"]) for n in (4, 5)] == [
        (texts[4], 0),
        ("", 0),
    ]


def test_surrogates_are_unique_when_initial_candidates_collide(spark):
    entities = [(kind, name) for name, kind in GENDER_BY_NAME.items()][::2] + [
        (FEMALE, f"zed{n}") for n in range(200)
    ]
    entities += [("ipv4", f"1.{a}.{b}.1") for a in range(1, 10) for b in range(1, 10)]
    entities_df = spark.createDataFrame(entities * 2, "kind string, value string")
    baseline, repartitioned = (
        collect_sorted_rows(assign_surrogates(df, "one secret"))
        for df in (entities_df, entities_df.repartition(3))
    )
    surrogates = {surrogate for _, _, surrogate in baseline}
    assert len(baseline) == len(surrogates) == len(entities) and not surrogates & {
        value for _, value in entities
    }
    assert baseline == repartitioned
    assert (
        len(
            set(baseline)
            & set(collect_sorted_rows(assign_surrogates(entities_df, "another secret")))
        )
        < 10
    )
