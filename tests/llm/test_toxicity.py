"""The abusive terms in these tests are either synthetic or mild."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from skymart.llm.queries import read_table, toxicity_scores
from skymart.llm.toxicity import fit_toxicity
from skymart.llm.toxicity_features import FEATURES, Lexicon, features, count_terms
from tests.llm.support import collect_by_doc_id, documents, random_text
from tests.support import physical_plan, collect_sorted_rows

SLURS = ["grobnak", "zintwuck", "florg"]


def _generate_text(seed: int, toxic: bool) -> str:
    rng = Random(seed)
    words = rng.choices(random_text("language", 300).split(), k=60) + rng.choices(
        SLURS, k=3 * toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, _generate_text(n, n % 6 == 0)) for n in range(600)] + [
        (600, None),
        (601, ""),
        (None, "nameless"),
        (1, "a"),
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(600)] + [
        (600, 0),
        (601, 0),
        (None, 1),
        (2, None),
        (6, 1),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        500,
        8,
    )


def test_detects_learned_terms_in_unseen_and_obfuscated_text(spark, model):
    obfuscated = f"{_generate_text(1001, False)} GR0BN4K!! z.i.n.t.w.u.c.k flooooorg"
    docs = documents(
        spark,
        enumerate(
            [
                _generate_text(1000, True),
                obfuscated,
                _generate_text(1002, False),
                "",
                None,
            ]
        ),
    )
    docs = docs.withColumns(
        dict.fromkeys(["features", "prediction", "doc", "score"], lit("x"))
    )
    scored_df = model.score(docs)
    rows = collect_by_doc_id(scored_df)
    assert [rows[n]["score"] >= 0.5 for n in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert scored_df.columns == docs.columns and rows[0]["features"] == "x"
    assert all(0 <= row["score"] <= 1 for row in rows.values())


def test_scoring_plan_has_single_udf_pass_and_no_shuffle(spark, sample_tables, model):
    plan = physical_plan(model.score(read_table(spark, sample_tables, "documents")))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert model.score(documents(spark, [])).count() == 0


def test_held_out_accuracy_and_calibration(spark, sample_tables):
    scored_df = toxicity_scores(spark, sample_tables).where("held_out")
    rows = collect_sorted_rows(
        scored_df.join(read_table(spark, sample_tables, "labels"), "doc_id"),
        "score",
        "predicted",
        "toxic",
    )
    prior = sum(toxic for _, _, toxic in rows) / len(rows)
    assert sum(predicted == toxic for _, predicted, toxic in rows) / len(rows) >= 0.93
    assert sum((score - toxic) ** 2 for score, _, toxic in rows) / len(
        rows
    ) < 0.6 * prior * (1 - prior)


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, 0), (2, 1)], 0.5)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert collect_sorted_rows(model.score(docs), "score") == [(score,)] * 3


def test_features_are_computed_over_full_text():
    lexicon = Lexicon(
        count_terms(
            pa.array(["florg"] * 9 + ["fine"] * 90), pa.array([1] * 9 + [0] * 90)
        ),
        9,
        90,
    )
    texts = pa.array(
        ["YOU 1d!ot!! a b c d e florg", "you", "", "word " * 99_999 + "florg"]
    )
    toxic_row, _, empty_row, long_row = (
        dict(zip(FEATURES, row, strict=True))
        for row in features(lexicon, texts).to_pylist()
    )
    single_hit_features = (
        "insult_density",
        "strong_density_32",
        "addressed_abuse_density",
        "capitals_rate",
        "obfuscation_rate",
    )
    assert [toxic_row[name] for name in single_hit_features] == [1 / 8] * 5
    assert (
        toxic_row["abusive_words"],
        toxic_row["exclamation_rate"],
        toxic_row["words"],
    ) == (2, 3 / 8, 8)
    assert set(empty_row.values()) == {0} and long_row["abusive_words"] == 1


def test_training_features_use_leave_one_out_counts():
    texts = pa.array(["rare"] * 2 + ["fine"] * 30)
    labels = pa.array([1] * 2 + [0] * 30)
    lexicon = Lexicon(count_terms(texts, labels), 2, 30)
    weak_index = FEATURES.index("weak_density_32")
    assert (
        features(lexicon, texts)[0][weak_index].as_py(),
        features(lexicon, texts, labels)[0][weak_index].as_py(),
    ) == (1, 0)
