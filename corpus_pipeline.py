"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes the previous stage's output and the table directory. All but the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size, struct

from skymart.llm.bpe import ByteBpe, encode_documents
from skymart.llm.decontamination import drop_contaminated
from skymart.llm.documents import sanitized_text
from skymart.llm.jaccard_join import drop_near_duplicates
from skymart.llm.line_dedup import dedup_lines
from skymart.llm.quality_rules import drop_low_quality
from skymart.llm.queries import ENCODING_RANKS, read_table
from skymart.llm.tokenizer_files import tokenizer_path
from skymart.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more documents, keeping all rows and updating ``n_chars`` if the text changes."""
    metadata = struct("*").withField("text", lit(""))
    cleaned_df = dedup_lines(
        docs.select("doc_id", "text", metadata.alias("doc")), keep="last"
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", expr("if(n_dropped > 0, length(text), doc.n_chars)")
        )
    return cleaned_df.select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding the IDs reproduces the text)."""
    encoded_df = encode_documents(
        docs, ByteBpe(spark, tokenizer_path(ENCODING_RANKS)), round_trip=True
    )
    round_trips = col("decoded") == sanitized_text().cast("binary")
    return encoded_df.withColumns(
        {"n_tokens": size("token_ids").cast("bigint"), "round_trips": round_trips}
    ).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediates as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
