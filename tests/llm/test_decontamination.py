"""All questions here are synthetic test data."""

from __future__ import annotations

import pytest

from skymart.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import collect_by_doc_id, documents, random_text
from tests.support import collect_sorted_rows

TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} cycles {3} {4} to the station. "
    "How much farther than {0} does {1} have to travel, if nobody takes a shortcut?"
)
QUESTION = TEMPLATE.format("Alice", "Bob", 3, 12, "miles")
LONG_ITEM = random_text("item", 60)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, LONG_ITEM),
    (3, "name the largest ocean"),
    (4, "yes"),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [
    (7, " ".join(map(str, range(100, 120)))),
    (None, random_text("nameless", 20)),
]

# Each case is (text, expected benchmark item IDs, whether the match substitutes different names, numbers or units).
CASES = {
    "verbatim": (QUESTION, [1], False),
    "shouted": (QUESTION.upper().replace(" ", "!! "), [1], False),
    "lower case on many lines": (QUESTION.lower().replace(" ", " |\n"), [1], False),
    "other numbers, names and units": (
        TEMPLATE.format("Priya", "Jürgen", "seven", "1,200.5", "km"),
        [1],
        True,
    ),
    "other numbers in lower case": (
        TEMPLATE.format("alice", "bob", 8, 9, "yards"),
        [1],
        True,
    ),
    "two people become one": (
        TEMPLATE.format("Carl", "Carl", 3, 12, "miles"),
        [],
        False,
    ),
    "roles swapped halfway": (
        QUESTION.replace("than Alice does Bob", "than Bob does Alice"),
        [],
        False,
    ),
    "thirteen words": (" ".join(LONG_ITEM.split()[20:33]), [2], False),
    "twelve words": (" ".join(LONG_ITEM.split()[20:32]), [], False),
    "a word slipped in": (
        " ".join([*LONG_ITEM.split()[:9], "extra", *LONG_ITEM.split()[9:18]]),
        [2],
        False,
    ),
    "two items": (f"Name the largest ocean. {LONG_ITEM}", [2, 3], False),
    "too short to tell": ("yes", [], False),
    "the same row of numbers": (" ".join(map(str, range(100, 120))), [7], False),
    "another row of numbers": (" ".join(map(str, range(300, 320))), [], False),
    "deep in a long text": (f"{random_text('book', 200_000)} {QUESTION}", [1], False),
}
ROWS = [
    (n, f"{random_text(n, 30)} {text} {random_text(-n - 1, 30)}")
    for n, (text, _, _) in enumerate(CASES.values())
]


@pytest.fixture(scope="module")
def flagged(spark):
    rows = [*ROWS, (100, None), (101, ""), (None, random_text("nameless", 20))]
    return collect_by_doc_id(
        flag_contamination(
            documents(spark, rows), documents(spark, BENCHMARK_ITEMS, "item_id")
        )
    )


@pytest.mark.parametrize("doc_id, case", list(enumerate(CASES)))
def test_flags_contamination_without_false_positives(flagged, doc_id, case):
    _, item_ids, reparameterised = CASES[case]
    row = flagged[doc_id]
    assert (row["contaminated"], row["item_ids"], row["reparameterised"]) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_null_texts_are_not_flagged_and_null_ids_are_checked(flagged):
    assert not flagged[100]["contaminated"] and not flagged[101]["contaminated"]
    assert (
        flagged[None]["contaminated"],
        flagged[None]["item_ids"],
        flagged[None]["leaked_words"],
    ) == (True, [], 20)


def test_rows_with_duplicate_ids_are_checked_independently(spark):
    docs = documents(
        spark, [(1, QUESTION), (1, QUESTION), (1, "harmless"), (1, "harmless")]
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(docs, documents(spark, BENCHMARK_ITEMS, "item_id"))
        )
        == [(1, "harmless")] * 2
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, ROWS[:3]), documents(spark, [], "item_id")
        ).count()
        == 3
    )
