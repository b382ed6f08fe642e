"""Daily traffic forecasting and anomaly detection for each airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    median,
    percentile,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
)

from skymart.functions.measures import group_count, is_late
from skymart.operators.star import StarSchema
from skymart.sources.catalog import Source
from skymart.sources.scratch import materialize, materialize_with

# Maps each daily count column to the anomaly type it indicates.
ANOMALY_TYPE_BY_METRIC = {
    "flights": "traffic",
    "cancelled": "cancellations",
    "late": "delays",
}
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
# Daily counts more than this many Poisson standard deviations from the rolling median are replaced before fitting.
_OUTLIER_THRESHOLD = 5
# In Poisson standard deviations. The median of seven daily residuals exceeds this by chance about once in 500 weeks.
_LEVEL_SHIFT_THRESHOLD = 1.4
# Exponential decay for an airport's level: the weight of each week relative to the following week.
_DECAY_FACTOR = 0.7


def daily_traffic_forecast(
    spark: SparkSession, source: Source, horizon: int = 14, weeks: int = 4
) -> DataFrame:
    """Forecast each airport's departures for the last ``horizon`` days from all earlier data, alongside the actuals.

    Covers airports active in the last ``weeks`` weeks of history, which also serve as the backtest period. The model
    predicts the median of a Poisson distribution around the expected traffic, which minimizes absolute error.
    ``baseline`` is a seasonal naive forecast that repeats the last week. It is the fallback when the model does not
    beat it in the backtest, or when most days of the last week show a level shift, such as after a schedule change.
    """
    daily_df = StarSchema.open(spark, source).summarize(
        ["origin_code", "flight_date"], flights=group_count()
    )
    daily_df, metrics = materialize_with(
        daily_df, last_day=F.max(unix_date("flight_date"))
    )
    forecast_start = (metrics["last_day"] or 0) - horizon + 1
    daily_df = daily_df.selectExpr(
        "origin_code", "flights", f"unix_date(flight_date) - {forecast_start} as day"
    )

    weeks_df = daily_df.selectExpr("origin_code", "int(floor(day / 7)) as week")
    active_df = (
        weeks_df.where(col("week").between(-weeks, -1)).select("origin_code").distinct()
    )
    recent_df = active_df.withColumn(
        "week", explode(sequence(lit(-weeks), lit((horizon - 1) // 7)))
    )
    spine_df = recent_df.union(weeks_df.join(active_df, "origin_code")).distinct()
    spine_df = spine_df.selectExpr(
        "*", "posexplode(sequence(7 * week, 7 * week + 6)) as (weekday, day)"
    )
    spine_df = materialize(
        _with_cleaned_history(
            spine_df.join(daily_df, ["origin_code", "day"], "left").fillna(
                {"flights": 0}
            )
        )
    )

    model_df = _with_weekly_level(spine_df).join(
        _weekday_seasonality(spine_df.where("day < 0")), ["origin_code", "weekday"]
    )
    by_weekday = "partition by origin_code, weekday"
    model_df = model_df.selectExpr(
        "*",
        "if(level * share < ln(2), 0d, floor(level * share + 1 / 3)) as model",
        f"coalesce(sum(flights) over ({by_weekday} order by week range between 1 preceding and 1 preceding), 0) "
        "as week_before",
        f"sum(if(week = -1, flights, 0)) over ({by_weekday}) as baseline",
    )
    error_reduction = f"sum(if(week between {-weeks} and -1, abs(flights - week_before) - abs(flights - model), 0))"
    bias = "median(if(week = -1, (flights - model) / sqrt(model + 1), null))"
    window = Window.partitionBy("origin_code")
    use_model = (expr(error_reduction).over(window) > 0) & (
        F.abs(expr(bias).over(window)) < _LEVEL_SHIFT_THRESHOLD
    )
    forecast_df = model_df.withColumn(
        "forecast", when(use_model, col("model")).otherwise(col("baseline"))
    )
    return forecast_df.where(col("day").between(0, horizon - 1)).selectExpr(
        "origin_code",
        f"date_from_unix_date(day + {forecast_start}) as flight_date",
        "flights as actual",
        "baseline",
        "forecast",
    )


def _with_cleaned_history(daily_df: DataFrame) -> DataFrame:
    """Add ``past``: flight counts before the forecast period, with outliers replaced by a same-weekday rolling median.

    Otherwise a single airport closure or duplicate load would bias the whole forecast.
    """
    observed = when(col("day") < 0, col("flights"))
    window = (
        Window.partitionBy("origin_code", "weekday").orderBy("week").rowsBetween(-2, 2)
    )
    rolling_median = percentile(observed, 0.5).over(window)
    is_outlier = F.abs(observed - rolling_median) > _OUTLIER_THRESHOLD * sqrt(
        rolling_median + 1
    )
    return daily_df.withColumn(
        "past", when(is_outlier, rolling_median).otherwise(observed)
    )


def _with_weekly_level(daily_df: DataFrame) -> DataFrame:
    """Add ``level``: the exponentially weighted average of the airport's weekly flights over all prior history."""
    airport_window = Window.partitionBy("origin_code")
    history_window = airport_window.orderBy("week").rangeBetween(
        Window.unboundedPreceding, -1
    )
    weighted_sum = F.sum(col("past") * F.pow(_DECAY_FACTOR, -col("week"))).over(
        history_window
    )
    # Weeks without flights have no rows, so the weights are summed as a geometric series.
    start_power = 1 - least("week", lit(0))
    stop_power = 1 - F.min("week").over(airport_window)
    total_weight = (
        F.pow(_DECAY_FACTOR, start_power) - F.pow(_DECAY_FACTOR, stop_power)
    ) / (1 - _DECAY_FACTOR)
    return daily_df.withColumn("level", try_divide(weighted_sum, total_weight))


def _weekday_seasonality(history_df: DataFrame) -> DataFrame:
    """Estimate each weekday's ``share`` of an airport's weekly traffic from its full history.

    Shares are shrunk toward the network median. An airport's own pattern only contributes to the extent that its
    chi-squared statistic against the network exceeds twice the value expected by chance.
    """
    network_df = history_df.groupBy("week", "weekday").agg(F.sum("past").alias("past"))
    network_df = network_df.selectExpr(
        "*", "ceil(sum(past) over (partition by week)) as whole_week"
    ).where("whole_week > 0")
    network_df = network_df.groupBy("weekday").agg(
        expr("percentile(past / whole_week, 0.5, whole_week) as usual"),
        expr("sum(past) as everywhere"),
    )
    airport_df = (
        history_df.groupBy("origin_code", "weekday")
        .agg(F.sum("past").alias("own"))
        .join(network_df, "weekday", "left")
    )
    window = "over (partition by origin_code)"
    pooled_df = airport_df.selectExpr(
        "*",
        f"try_divide(sum(own) {window} * everywhere, sum(everywhere) {window}) as pooled",
    )
    # Seven weekdays give 6 degrees of freedom, so the chi-squared statistic is about 6 by chance.
    credibility = f"greatest(0, 1 - try_divide(2 * 6, sum(try_divide(pow(own - pooled, 2), pooled)) {window}))"
    weights_df = pooled_df.selectExpr(
        "*",
        f"usual * (1 + {credibility} * coalesce(try_divide(own, pooled) - 1, 0)) as weight",
    )
    return weights_df.selectExpr(
        "origin_code", "weekday", f"try_divide(weight, sum(weight) {window}) as share"
    )


def unusual_airport_days(
    spark: SparkSession, source: Source, threshold: float = 4.0
) -> DataFrame:
    """Compute daily anomaly scores per airport, flag those above ``threshold``, and report the main ``cause``.

    The residuals for flights, cancellations and late departures are each scaled by the airport's median absolute
    residual, which is robust to outliers. ``score`` is the Euclidean norm of the three scaled residuals.
    """
    daily_df = StarSchema.open(spark, source).summarize(
        ["origin_code", "flight_date"],
        flights=group_count(),
        cancelled=group_count("cancelled_flag"),
        late=group_count(~col("cancelled_flag") & is_late("departure_delay")),
    )
    z_scores = {}
    for metric, cause in ANOMALY_TYPE_BY_METRIC.items():
        # The Anscombe transform stabilizes the variance at about 1 for both small and large counts.
        abs_residual = expr(
            f"2 * abs(sqrt({metric} + 0.375d) - sqrt(expected_{metric} + 0.375d))"
        )
        robust_stddev = _MAD_SCALE_FACTOR * median(abs_residual).over(
            Window.partitionBy("origin_code")
        )
        z_scores[cause] = abs_residual / greatest(lit(1.0), robust_stddev)
    scored_df = _with_expected_counts(materialize(daily_df)).withColumns(z_scores)

    score = sqrt(sum(F.pow(cause, 2) for cause in z_scores))
    top_contributor = greatest(
        *(expr(f"struct({cause} as gap, '{cause}' as cause)") for cause in z_scores)
    )
    return scored_df.select(
        "origin_code",
        "flight_date",
        *(
            column
            for metric in ANOMALY_TYPE_BY_METRIC
            for column in (metric, f"expected_{metric}")
        ),
        score.alias("score"),
        (score > threshold).alias("unusual"),
        when(score > threshold, top_contributor["cause"]).alias("cause"),
    )


def _with_expected_counts(daily_df: DataFrame) -> DataFrame:
    """Expand each airport to every date with network traffic in its active years, and add the expected counts.

    Expected traffic is the airport's yearly total allocated by the network's daily share, so weekends and sparse source
    data are not flagged, but airport closures are. Expected cancellations and late departures use the airport's own
    long-run rates.
    """
    daily_df = daily_df.withColumn("year", year("flight_date"))
    network_df = daily_df.groupBy("year", "flight_date").agg(
        F.sum("flights").alias("network")
    )
    network_df = network_df.withColumn(
        "day_share", expr("network / sum(network) over (partition by year)")
    )
    yearly_df = daily_df.groupBy("origin_code", "year").agg(
        F.sum("flights").alias("yearly")
    )
    spine_df = yearly_df.join(network_df, "year").join(
        daily_df, ["origin_code", "year", "flight_date"], "left"
    )

    window = Window.partitionBy("origin_code")
    departures = expr("flights - cancelled")
    cancellation_rate = F.sum("cancelled").over(window) / F.sum("flights").over(window)
    late_rate = coalesce(
        try_divide(F.sum("late").over(window), F.sum(departures).over(window)), lit(0.0)
    )
    return spine_df.fillna(0, [*ANOMALY_TYPE_BY_METRIC]).withColumns(
        {
            "expected_flights": expr("yearly * day_share"),
            "expected_cancelled": col("flights") * cancellation_rate,
            "expected_late": departures * late_rate,
        }
    )
