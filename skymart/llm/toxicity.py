"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, pmod, struct, xxhash64

from skymart.llm.batches import apply_text_udf, flat_map_texts
from skymart.llm.documents import materialize_lookup, sanitized_text
from skymart.llm.intermediates import materialize, materialize_with_metrics
from skymart.llm.toxicity_features import MIN_LIFT, Lexicon, features, count_terms

MAX_TRAINING_ROWS = 20_000
MAX_LEXICON_TERMS = 100_000

_CALIBRATION_SHARE = 4
_EXAMPLES_PER_TASK = 50_000


def _feature_vector(lexicon: Lexicon, *label: Column) -> Column:
    return array_to_vector(
        apply_text_udf(
            partial(features, lexicon), "array<double>", sanitized_text(), *label
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by ``fit_toxicity``. Falls back to ``prior`` for every text if no trees were trained."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text as a whole is toxic, in a single scan with no shuffle.

        The score depends only on the text, and null text is treated as empty. Duplicate rows are all scored,
        other columns are preserved, and empty input produces empty output.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.prior))
        featurized = docs.select(
            struct("*").alias("doc"), _feature_vector(self.lexicon).alias("features")
        )
        scored = self.calibration.transform(self.trees.transform(featurized))
        return scored.select(
            col("doc").withField("score", col("score")).alias("doc")
        ).select("doc.*")


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by a hash of ``doc_id``."""
    labels = labels.where("doc_id is not null and toxic is not null")
    id_hash = pmod(xxhash64("doc_id"), lit(1 << 40))
    candidates = labels.where(
        id_hash < min(2 * max_rows / max(labels.count(), 1), 1) * (1 << 40)
    )
    ranked = (
        candidates.groupBy("doc_id")
        .agg(expr("max(int(boolean(toxic))) as label"))
        .orderBy(id_hash, "doc_id")
    )
    labelled = docs.select("doc_id", sanitized_text().alias("text")).join(
        materialize_lookup(ranked.limit(max_rows)), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduplicated.groupBy("text").agg(F.max("label").alias("label"))


def _build_lexicon(sample: DataFrame, n_toxic: int, n_clean: int) -> Lexicon:
    """Build a lexicon of terms that can be significant with or without any one document, most frequent first."""

    def count_batch(
        texts: pa.Array, labels: pa.Array
    ) -> tuple[np.ndarray, list[pa.Array]]:
        counts = count_terms(texts, labels)
        return np.zeros(len(counts), np.int64), [
            column.combine_chunks() for column in counts.columns
        ]

    schema = "length int, term string, toxic bigint, clean bigint"
    counts = flat_map_texts(
        sample, count_batch, schema, lit(0), sanitized_text(), col("label")
    ).groupBy("length", "term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    predictive = counts.where(
        f"toxic > 1 and toxic * {n_clean} >= {MIN_LIFT} * (clean - 1) * {n_toxic}"
    )
    terms = predictive.orderBy(desc("toxic"), "clean", "length", "term").limit(
        MAX_LEXICON_TERMS
    )
    return Lexicon(terms.toArrow(), n_toxic, n_clean)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit the lexicon, boosted trees and calibration model on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are ignored. A document is toxic if any
    label for its ID or text is positive. Texts are deduplicated, and an ID with several texts uses the lexicographic
    maximum. A quarter of the sample is held out for calibration. If either split lacks toxic or clean examples,
    training is skipped and the model predicts the sample's toxic rate (0 for an empty sample) for every text.
    """
    sample = _sample_training_data(docs, labels, max_rows)
    sample, metrics = materialize_with_metrics(
        sample.withColumn("calibrates", xxhash64("text") % _CALIBRATION_SHARE == 0),
        rows=count("*"),
        toxic=expr("count_if(label = 1)"),
        cases=expr("size(collect_set(struct(calibrates, label)))"),
    )
    prior = metrics["toxic"] / max(metrics["rows"], 1)
    if metrics["cases"] < 4:
        return ToxicityModel(prior)

    lexicon = _build_lexicon(
        sample, metrics["toxic"], metrics["rows"] - metrics["toxic"]
    )
    vectors = _feature_vector(lexicon, col("label")).alias("features")
    examples = sample.select(
        xxhash64("text").alias("order"), "calibrates", "label", vectors
    )
    # Boosting runs many short jobs, so use few partitions. It samples split points by position, so sort the rows.
    n_partitions = metrics["rows"] // _EXAMPLES_PER_TASK + 1
    examples = (
        materialize(examples).coalesce(n_partitions).sortWithinPartitions("order")
    )
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=depth,
        stepSize=0.2,
        minInstancesPerNode=3,
        maxBins=64,
        seed=0,
    )
    trees = gbt.fit(examples.where("not calibrates"))
    isotonic = IsotonicRegression(
        featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        prior,
        lexicon,
        trees,
        isotonic.fit(trees.transform(examples.where("calibrates"))),
    )
