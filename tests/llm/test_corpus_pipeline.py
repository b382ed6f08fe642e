from __future__ import annotations

from pyspark.sql.functions import length, lit

import corpus_pipeline
from skymart.llm.queries import ENCODING_RANKS
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_text,
)
from tests.llm.test_bpe import library

FOOTER = random_text("footer", 9)
ITEM = random_text("item", 30)


def _tables(spark, folder, rows: list[tuple]) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    docs = docs.withColumns(
        dict.fromkeys(["kept", "n_dropped", "key", "doc", "found"], lit("mine"))
    )
    docs.withColumn("lang", lit(None).cast("string")).write.parquet(
        f"{folder}/documents.parquet"
    )
    documents(spark, [(1, ITEM), (2, None)], "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {
        1: random_text(1, 200),
        2: random_text(2, 30_000),
        None: random_text("nameless", 40),
    }
    rows = [
        *clean_texts.items(),
        (1, clean_texts[1]),
        (3, replace_random_words(clean_texts[1], 0, 2)),
        (4, f"{random_text(4, 50)} {ITEM}"),
    ]
    rows += [(5, None), (6, ""), (7, "too short"), (8, "buy it now " * 40)]
    rows += [(n, f"{random_text(n, 40)}\n{FOOTER}") for n in range(10, 15)]
    result = corpus_pipeline.run(spark, _tables(spark, tmp_path, rows))

    expected = (
        clean_texts
        | {n: random_text(n, 40) for n in range(10, 14)}
        | {14: f"{random_text(14, 40)}\n{FOOTER}"}
    )
    actual = collect_by_doc_id(result)
    assert {
        doc_id: row["text"] for doc_id, row in actual.items()
    } == expected and result.count() == len(expected)
    for row in actual.values():
        assert (
            row["token_ids"] == library(ENCODING_RANKS).encode_ordinary(row["text"])
            and row["round_trips"]
        )
        assert (row["n_chars"], row["n_tokens"]) == (
            len(row["text"]),
            len(row["token_ids"]),
        )
        assert {row[name] for name in ("kept", "n_dropped", "key", "doc", "found")} == {
            "mine"
        }


def test_stages_preserve_schema_of_empty_table(spark, tmp_path):
    folder = _tables(spark, tmp_path, [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filtered, encoded = (
        stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(result.dtypes == docs.dtypes and result.isEmpty() for result in filtered)
        and encoded.isEmpty()
    )
