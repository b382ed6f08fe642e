"""Classifiers that predict the probability of late arrival and cancellation.

Both jobs save their model in ``target`` and reload it for scoring. They also write a ``<name>_quality`` table,
which compares the model with a baseline that uses only historical rates by airline and origin.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    posexplode,
    weekday,
)

from skymart.functions.dates import try_make_date
from skymart.functions.measures import group_count, is_late
from skymart.operators.classification import (
    fit_classifier,
    evaluate_scores,
    with_probability,
    with_rate_baseline,
)
from skymart.operators.grouping import summarize
from skymart.operators.star import StarSchema
from skymart.plans.models import TEST_YEAR
from skymart.schemas import DIM_DATE
from skymart.sources.catalog import Source, Target, open_target
from skymart.sources.scratch import materialize, materialize_with
from skymart.sources.store import Store

log = logging.getLogger(__name__)

SERVICE_KEYS = ["airline_key", "origin_airport_key", "dest_airport_key"]

# Weights for the days preceding a flight, most recent first.
_LAG_DAY_WEIGHTS = (1.0, 0.3, 0.1)
# Pseudo-count of flights used to smooth an airport's recent rates toward the global rates.
_SMOOTHING_FLIGHTS = 30


def _count_cells(
    flights_df: DataFrame, keys: Sequence[str], **outcomes: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Return flight and outcome counts grouped by ``held_out`` and ``keys``, along with the training set totals."""
    counts = {
        "flights": group_count(),
        **{name: group_count(outcome) for name, outcome in outcomes.items()},
    }
    totals = {
        name: expr(f"coalesce(sum(if(held_out, 0, {name})), 0)") for name in counts
    }
    return materialize_with(
        summarize(flights_df, ["held_out", *keys], **counts), **totals
    )


def _train_and_score(
    store: Store,
    name: str,
    df: DataFrame,
    totals: dict,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit and save a classifier on the training rows, and return the test rows with its score as ``model``."""
    train_df = df.where("not held_out")
    model_path = f"{store.root}/_models/{name}-{uuid4().hex}"
    fit_classifier(train_df, totals["flights"], categorical_cols, numeric_cols).save(
        model_path
    )
    scored_df = materialize(
        with_probability(df.where("held_out"), PipelineModel.load(model_path), "model")
    )

    global_rate = totals["positives"] / max(totals["flights"], 1)
    eval_df = with_rate_baseline(
        scored_df, train_df, ["airline_key", "origin_airport_key"], global_rate
    )
    quality_df = store.save(
        f"{name}_quality", evaluate_scores(eval_df, ["model", "baseline"])
    )
    with store.change() as txn:
        txn.mark(f"model/{name}", model_path)
    log.info(
        "Saved the model at %s. On the held-out flights: %s",
        model_path,
        quality_df.collect(),
    )
    return scored_df


def late_arrival_model(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Predict late arrival probability for test flights from schedule features: airline, route, distance, weekday."""
    star = StarSchema.open(spark, source).arrived()
    weekdays_df = star.tables.scan(DIM_DATE).select(
        "date_key", weekday(try_make_date()).alias("weekday")
    )
    flights_df = star.facts.join(weekdays_df, "date_key", "left").withColumns(
        {
            "held_out": col("source_year") >= test_year,
            "late": is_late("arrival_delay"),
            "weekday": expr("coalesce(weekday, -1)"),
            "haul": expr("coalesce(floor(log2(distance)), -1)"),
        }
    )
    feature_cols = [*SERVICE_KEYS, "weekday", "haul"]
    counts_df, totals = _count_cells(flights_df, feature_cols, positives=col("late"))
    scored_df = _train_and_score(
        open_target(spark, target), "late_arrival", counts_df, totals, feature_cols
    )
    predictions_df = scored_df.selectExpr(*feature_cols, "model as probability")
    return (
        flights_df.where("held_out")
        .join(predictions_df, feature_cols)
        .select("flight_id", "late", "probability")
    )


def _recent_disruption(counts_df: DataFrame, totals: dict[str, int]) -> DataFrame:
    """Compute the log ratio of recent to global cancellation and late departure rates per airport and day.

    To prevent data leakage, lag features for training rows are computed from training flights only.
    """
    daily_df = counts_df.selectExpr(
        "*", "explode(array(origin_airport_key, dest_airport_key)) as airport_key"
    )
    daily_df = daily_df.groupBy("held_out", "airport_key", "flight_date").agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    history_df = daily_df.withColumn(
        "held_out", explode(array_distinct(array(lit(True), "held_out")))
    )
    lagged_df = history_df.select(
        "*", posexplode(lit(list(_LAG_DAY_WEIGHTS))).alias("gap", "fade")
    )
    grouped = lagged_df.groupBy(
        "held_out", "airport_key", expr("date_add(flight_date, gap + 1) as flight_date")
    )

    def log_rate_ratio(outcome: str) -> Column:
        global_rate = (totals[outcome] + 0.5) / (totals["flights"] + 1)
        scaled_count = F.sum(col("fade") * col(outcome)) / global_rate
        return F.log(
            (scaled_count + _SMOOTHING_FLIGHTS)
            / (expr("sum(fade * flights)") + _SMOOTHING_FLIGHTS)
        )

    return grouped.agg(
        log_rate_ratio("positives").alias("cancellations"),
        log_rate_ratio("delayed").alias("delays"),
    )


def cancellation_risk_model(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Predict cancellation probability for test flights using only data available by the end of the previous day.

    Bad weather lasts for days, so the features include recent disruption at both airports in addition to the airline
    and route.
    """
    flights_df = (
        StarSchema.open(spark, source)
        .join("flight_date")
        .withColumn("held_out", col("source_year") >= test_year)
    )
    keys = [*SERVICE_KEYS, "flight_date"]
    counts_df, totals = _count_cells(
        flights_df,
        keys,
        positives=col("cancelled_flag"),
        delayed=is_late("departure_delay"),
    )

    disruption_df = materialize(_recent_disruption(counts_df, totals))
    lag_cols = []
    for role in ("origin", "dest"):
        join_keys = ["held_out", f"{role}_airport_key", "flight_date"]
        lag_cols += [f"{role}_cancellations", f"{role}_delays"]
        counts_df = counts_df.join(
            disruption_df.toDF(*join_keys, *lag_cols[-2:]), join_keys, "left"
        )
    counts_df = counts_df.fillna(0.0, lag_cols)

    scored_df = _train_and_score(
        open_target(spark, target),
        "cancellation_risk",
        counts_df,
        totals,
        SERVICE_KEYS,
        lag_cols,
    )
    predictions_df = scored_df.selectExpr(*keys, "model as risk")
    return (
        flights_df.where("held_out")
        .join(predictions_df, keys)
        .select("flight_id", "cancelled_flag", "risk")
    )
