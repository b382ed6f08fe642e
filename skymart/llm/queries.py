"""Run each operator with production settings on a directory containing one ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length, sha2

from skymart.llm.bpe import ByteBpe, encode_documents
from skymart.llm.chat import rotate_perspectives, with_token_masks
from skymart.llm.decontamination import flag_contamination
from skymart.llm.documents import sanitized_text
from skymart.llm.jaccard_join import jaccard_join
from skymart.llm.line_dedup import dedup_lines
from skymart.llm.pii import replace_pii
from skymart.llm.quality_rules import judge_quality
from skymart.llm.substring_dedup import dedup_substrings
from skymart.llm.token_counts import count_tokens
from skymart.llm.tokenizer_files import tokenizer_path
from skymart.llm.toxicity import fit_toxicity
from skymart.sources.scratch import scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"

SECRET_CONFIG_KEY = "spark.skymart.pii.secret"
# Default secret for generating surrogates in trial runs. It is public, so set your own before releasing any data.
TRIAL_SECRET = "skymart-trial-run"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, source, "documents"),
        shingle_words=3,
        threshold=0.9,
        count_links=False,
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the matching items."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, source, "benchmark")).drop("text")


def texts_without_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = dedup_substrings(read_table(spark, source, "documents"))
    return cleaned.select(
        "doc_id", "has_repeats", "repeated_words", "removed_words", "text"
    )


def document_token_counts(
    spark: SparkSession, source: str, cache_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Count the bytes and tokens in each document. Uses an empty scratch cache if ``cache_dir`` is not given."""
    docs = read_table(spark, source, "documents").withColumn(
        "n_bytes", octet_length(sanitized_text()).cast("bigint")
    )
    token_counts = count_tokens(
        docs,
        tokenizer_path(COUNTING_TOKENIZER),
        cache_dir or scratch_path(spark, "token-counts"),
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity. 20% of ids are ``held_out`` for evaluation and their labels are not used."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    scored = fit_toxicity(
        docs, read_table(spark, source, "labels").where(~held_out)
    ).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) as predicted"),
    )


def common_line_removals(spark: SparkSession, source: str) -> DataFrame:
    """Count the common lines dropped per document and hash the remaining text. The latest document keeps each line."""
    cleaned = dedup_lines(read_table(spark, source, "documents"), keep="last")
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def repetition_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filter."""
    return judge_quality(read_table(spark, source, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("repeat_chars", "longest_repeat"),
    )


def token_round_trips(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and digests of its token ids (32-bit little-endian) and decoded text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    bpe = ByteBpe(spark, tokenizer_path(ENCODING_RANKS))
    return encode_documents(docs, bpe, packed=True, round_trip=True).selectExpr(
        "doc_id",
        "octet_length(token_ids) div 4 as n_tokens",
        "sha2(token_ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def texts_with_surrogates(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each document with surrogates keyed by the session's ``spark.skymart.pii.secret``."""
    pseudonymized = replace_pii(
        read_table(spark, source, "documents"),
        spark.conf.get(SECRET_CONFIG_KEY, TRIAL_SECRET),
    )
    return pseudonymized.select("doc_id", "n_entities", "entities", "text")


def chat_examples(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation from each participant's perspective, as ChatML and as masked tokens."""
    examples = rotate_perspectives(read_table(spark, source, "conversations"))
    return with_token_masks(examples, ByteBpe(spark, tokenizer_path(ENCODING_RANKS)))
