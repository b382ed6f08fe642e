"""Logistic regression on pre-aggregated counts.

A *cell* is a combination of feature values with its counts of ``flights`` and ``positives``. Flights in the same
cell have identical features, so training and evaluating on weighted cells is exact, and the cost scales with the
number of combinations rather than the number of flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, coalesce, col, expr, lit

from skymart.operators.numbering import running_total

# Hash buckets per categorical value, giving a collision rate of about 1 in 32.
_SLOTS_PER_VALUE = 32
_MIN_SLOTS = 2**15


def fit_classifier(
    cells: DataFrame,
    n_flights: int,
    cat_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
    prior_std: float = 0.3,
) -> PipelineModel:
    """Fit on cells totalling ``n_flights`` flights. Categorical features are hashed, so unseen values can be scored.

    The L2 penalty is derived from ``prior_std``, the prior standard deviation of the log-odds coefficients. It
    mainly affects rare categories and weakens as the data grows. One featureless pseudo-observation of weight 0.5
    per class keeps the fit finite when the input is empty or has only one class.
    """
    features = [*cat_cols, *numeric_cols]
    stack_expr = "stack(2, 1d, double(positives), 0d, double(flights - positives)) as (label, weight)"
    pseudo_rows = cells.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) as label", "0.5d as weight"
    )
    train_df = (
        cells.selectExpr(*features, stack_expr)
        .where("weight > 0")
        .unionByName(pseudo_rows, allowMissingColumns=True)
    )
    cardinality = sum(
        cells.agg(lit(len(numeric_cols)), *map(approx_count_distinct, cat_cols)).first()
    )
    n_buckets = max(_MIN_SLOTS, 1 << (cardinality * _SLOTS_PER_VALUE).bit_length())
    stages = [
        FeatureHasher(
            inputCols=features,
            categoricalCols=cat_cols,
            outputCol="features",
            numFeatures=n_buckets,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=1 / (prior_std**2 * (n_flights + 1)),
            standardization=False,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_probability(
    cells: DataFrame, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(cells).select(
        *cells.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def with_rate_baseline(
    cells: DataFrame, train_df: DataFrame, keys: Sequence[str], global_rate: float
) -> DataFrame:
    """Add ``baseline``, the mean of the training positive rates for ``keys``. Unseen values use ``global_rate``."""
    for key in keys:
        rates = train_df.groupBy(key).agg(
            expr(f"sum(positives) / sum(flights) as _rate_{key}")
        )
        cells = cells.join(rates, key, "left")
    rate_sum = sum(coalesce(f"_rate_{key}", lit(global_rate)) for key in keys)
    return cells.withColumn("baseline", rate_sum / len(keys)).drop(
        *(f"_rate_{key}" for key in keys)
    )


def evaluate_scores(cells: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC (ties count half), mean score and observed positive rate for each ``scorer``."""
    by_score = cells.unpivot(
        ["flights", "positives"], list(score_cols), "scorer", "score"
    ).groupBy("scorer", "score")
    counts = by_score.agg(
        expr("double(sum(positives)) as hits"),
        expr("double(sum(flights - positives)) as misses"),
    )
    ranked = running_total(
        counts,
        "misses_upto",
        col("misses"),
        ["score"],
        [expr("floor(score * 1e4)")],
        ["scorer"],
    )
    return ranked.groupBy("scorer").agg(
        expr(
            "try_divide(sum(hits * (misses_upto - misses / 2)), sum(hits) * sum(misses)) as area_under_roc"
        ),
        expr("sum(score * (hits + misses)) / sum(hits + misses) as mean_score"),
        expr("sum(hits) / sum(hits + misses) as observed_rate"),
    )
