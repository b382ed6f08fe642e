"""Linear models of arrival delay."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    covar_pop,
    expr,
    lit,
    try_divide,
)

from skymart.functions.measures import group_count, group_sum, has_multiple_values
from skymart.operators.star import StarSchema
from skymart.plans.models import TEST_YEAR
from skymart.sources.catalog import Source
from skymart.sources.scratch import materialize, materialize_with
from skymart.sources.tables import create_report_df

# Two features are treated as collinear when less than this fraction of their variance is independent.
_COLLINEAR = 1e-11

FACTORS = {
    "airline": "airline_code",
    "origin": "origin_code",
    "destination": "dest_code",
}

# The normal equations are collected to the driver, with an entry for each route and each airline-airport pair.
MAX_LEVEL_PAIRS = 5_000_000
_TOLERANCE = 1e-14
_MAX_STEPS = 20_000


def arrival_delay_regression(
    spark: SparkSession,
    source: Source,
    test_year: int = TEST_YEAR,
    more_than: int = 100,
) -> DataFrame:
    """Fit an OLS regression of arrival delay on departure delay and distance per airline, and test it on later years.

    All airlines are fitted from their covariances in a single aggregation. If the features are constant or collinear,
    there is no unique solution, and the coefficients and RMSE are null.
    """
    flights_df = StarSchema.open(spark, source).arrived().join("airline_code")
    flights_df = flights_df.selectExpr(
        "airline_code",
        "source_year",
        "departure_delay x",
        "distance z",
        "arrival_delay y",
    )
    flights_df = flights_df.dropna()
    is_test = col("source_year") >= test_year

    means = (avg(name).alias(f"mean_{name}") for name in "xzy")
    covariances = (
        covar_pop(*pair).alias(pair) for pair in ("xx", "zz", "xz", "xy", "zy")
    )
    train_groups = flights_df.where(~is_test).groupBy("airline_code")
    has_variance = (has_multiple_values("x") & has_multiple_values("z")).alias(
        "both_vary"
    )
    moments_df = train_groups.agg(
        count("*").alias("train_rows"), has_variance, *means, *covariances
    )
    determinant = expr(
        f"if(both_vary and xx * zz - xz * xz > {_COLLINEAR} * xx * zz, xx * zz - xz * xz, null)"
    )
    slopes = {
        "per_delay_minute": expr("xy * zz - zy * xz") / determinant,
        "per_mile": expr("zy * xx - xy * xz") / determinant,
    }
    intercept = "mean_y - per_delay_minute * mean_x - per_mile * mean_z as intercept"
    coefficients_df = moments_df.where(col("train_rows") > more_than).withColumns(
        slopes
    )
    coefficients_df = materialize(
        coefficients_df.selectExpr("airline_code", "train_rows", intercept, *slopes)
    )

    test_groups = (
        flights_df.where(is_test)
        .join(coefficients_df, "airline_code")
        .groupBy("airline_code")
    )
    errors_df = test_groups.agg(
        expr("count(*) as test_rows"),
        expr(
            "sqrt(avg(pow(y - intercept - per_delay_minute * x - per_mile * z, 2))) as test_rmse"
        ),
    )
    return coefficients_df.join(errors_df, "airline_code", "left").selectExpr(
        "airline_code",
        "train_rows",
        "coalesce(test_rows, 0) as test_rows",
        "intercept",
        *slopes,
        "test_rmse",
    )


def delay_effects_model(
    spark: SparkSession, source: Source, penalty: float = 100.0
) -> DataFrame:
    """Decompose arrival delay into a global mean plus additive airline, origin and destination effects, in minutes.

    Effects are fitted jointly because group averages would confound an airline with the airports it serves. The
    ridge ``penalty`` acts like that many extra flights with zero effect, shrinking low-volume airports toward zero.
    Spark aggregates the flights into the normal equations, whose size scales with routes rather than flights.
    """
    totals = StarSchema.open(spark, source).arrived()
    totals = totals.summarize(
        [*FACTORS.values()], flights=group_count(), minutes=group_sum("arrival_delay")
    )
    totals = totals.withColumns(
        {name: concat(lit(f"{name}:"), code) for name, code in FACTORS.items()}
    )
    totals, metrics = materialize_with(
        totals, base=try_divide(F.sum("minutes"), F.sum("flights"))
    )
    global_mean = lit(metrics["base"]).cast("double")

    levels = totals.unpivot(
        ["flights", "minutes"], [*FACTORS], "factor", "level"
    ).groupBy("factor", "level")
    excess_delay = (F.sum("minutes") - F.sum("flights") * global_mean).alias("excess")
    levels = materialize(levels.agg(F.sum("flights").alias("flights"), excess_delay))
    stack_args = ", ".join(name for pair in combinations(FACTORS, 2) for name in pair)
    pairs = totals.selectExpr(
        f"stack(3, {stack_args}) as (one, other)", "flights"
    ).groupBy("one", "other")
    pairs, pair_metrics = materialize_with(
        pairs.agg(F.sum("flights").alias("flights")), rows=count("*")
    )
    if pair_metrics["rows"] > MAX_LEVEL_PAIRS:
        raise ValueError(
            f"{pair_metrics['rows']} routes and airline stations are more than the solver takes"
        )
    effects = _solve_effects(levels.toArrow(), pairs.toArrow(), penalty)

    fitted_df = levels.join(
        create_report_df(spark, effects, "level string, effect double"), "level"
    )
    code = expr("substring(level, length(factor) + 2) as code")
    return fitted_df.select(
        "factor", code, "flights", global_mean.alias("base_delay"), "effect"
    )


def _solve_effects(levels: pa.Table, pairs: pa.Table, penalty: float) -> list[dict]:
    """Solve sparse normal equations of any size by preconditioned conjugate gradient. Raise on non-convergence."""
    names = levels["level"].combine_chunks()
    left, right = (
        pc.index_in(pairs[side], names).to_numpy() for side in ("one", "other")
    )
    row_idx = np.r_[left, right]
    col_idx = np.r_[right, left]
    pair_counts = np.tile(pairs["flights"].to_numpy(), 2)
    diagonal = levels["flights"].to_numpy() + penalty
    residual = levels["excess"].to_numpy()

    effects, direction = np.zeros(len(names)), residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(_MAX_STEPS):
        if error <= _TOLERANCE**2 * initial_error:
            return [
                {"level": level, "effect": effect}
                for level, effect in zip(names.to_pylist(), effects.tolist())
            ]
        matvec = diagonal * direction + np.bincount(
            row_idx, pair_counts * direction[col_idx], len(names)
        )
        step_size = error / (direction @ matvec)
        effects, residual = (
            effects + step_size * direction,
            residual - step_size * matvec,
        )
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    raise ArithmeticError(f"The delay effects did not converge in {_MAX_STEPS} steps")
