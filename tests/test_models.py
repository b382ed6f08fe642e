"""Test models against exact solutions, or against simple baselines on held-out data."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr

from skymart.plans.models import airport_days, peer_groups, regression, risks
from skymart.plans.sql import FACTS_CTE
from skymart.schemas import FACT_FLIGHT, WAREHOUSE
from skymart.sources.catalog import open_tables
from skymart.sources.tables import DataFrameSource
from tests.support import (
    fact,
    keyed,
    collect_sorted_rows,
    run_sql,
    write_star_schema,
    stored,
)

ARRIVED_FILTER = "not cancelled_flag and arrival_delay is not null"


def query_facts(tables_dir: str, condition: str) -> pd.DataFrame:
    return run_sql(
        tables_dir, f"with {FACTS_CTE} from facts where {condition} order by flight_id"
    ).to_pandas()


def with_transformed_facts(spark, tables_dir: str, transform) -> DataFrameSource:
    table_dfs = {
        table.name: open_tables(spark, tables_dir).scan(table) for table in WAREHOUSE
    }
    return DataFrameSource(
        **{**table_dfs, FACT_FLIGHT.name: transform(table_dfs[FACT_FLIGHT.name])}
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_regression_matches_least_squares_solution(spark, any_tables):
    facts = (
        query_facts(any_tables, ARRIVED_FILTER)
        .dropna(subset=["departure_delay", "distance"])
        .assign(one=1.0)
    )
    features = ["one", "departure_delay", "distance"]
    expected = {}
    for airline, flights in facts.groupby("airline_code"):
        train = flights[flights.source_year < 2023]
        test = flights[flights.source_year >= 2023]
        if len(train) > 100:
            scale = train[features].abs().max().to_numpy()
            coefficients = (
                np.linalg.lstsq(train[features] / scale, train.arrival_delay)[0] / scale
            )
            rmse = (
                (test.arrival_delay - test[features] @ coefficients) ** 2
            ).mean() ** 0.5
            *coefficients, rmse = (
                pytest.approx(value, rel=1e-7) for value in (*coefficients, rmse)
            )
            expected[airline,] = (
                len(train),
                len(test),
                *coefficients,
                rmse if len(test) else None,
            )
    assert keyed(regression.arrival_delay_regression(spark, any_tables), 1) == expected


def test_rank_deficient_regression_returns_null_coefficients(spark, tmp_path):
    distance_fns = {
        1: lambda delay: 500,
        2: lambda delay: 3 * delay + 7,
        3: lambda delay: delay * delay,
    }
    facts = [
        fact(
            airline_key=key,
            departure_delay=x,
            distance=distance_fn(x),
            arrival_delay=2 * x + 1,
            source_year=2022,
        )
        for key, distance_fn in distance_fns.items()
        for x in range(101)
    ]
    source = write_star_schema(
        tmp_path, [*facts, fact(departure_delay=1, arrival_delay=1)]
    )
    repartitioned_source = with_transformed_facts(
        spark, source, lambda df: df.repartition(7, "flight_id")
    )
    assert collect_sorted_rows(
        regression.arrival_delay_regression(spark, repartitioned_source)
    ) == [
        ("A1", 101, 1, None, None, None, None),
        ("A2", 101, 0, None, None, None, None),
        (
            "A3",
            101,
            0,
            pytest.approx(1),
            pytest.approx(2),
            pytest.approx(0, abs=1e-9),
            None,
        ),
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_delay_effects_match_ridge_solution(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    facts = query_facts(tables_dir, ARRIVED_FILTER).dropna(
        subset=list(regression.FACTORS.values())
    )
    design = pd.concat(
        {
            name: pd.get_dummies(facts[column])
            for name, column in regression.FACTORS.items()
        },
        axis=1,
    )
    matrix = design.to_numpy(float)
    base_delay = facts.arrival_delay.mean()
    normal_matrix = matrix.T @ matrix + 100 * np.eye(matrix.shape[1])
    effects = np.linalg.solve(
        normal_matrix, matrix.T @ (facts.arrival_delay - base_delay)
    )
    expected = {
        level: pytest.approx((flight_count, base_delay, effect), rel=1e-8, abs=1e-9)
        for level, flight_count, effect in zip(design.columns, matrix.sum(0), effects)
    }
    assert keyed(regression.delay_effects_model(spark, tables_dir), 2) == expected


def test_constant_delays_have_zero_effects(spark, tmp_path):
    effects_df = regression.delay_effects_model(
        spark, write_star_schema(tmp_path, [fact(arrival_delay=7)] * 3)
    )
    assert (
        collect_sorted_rows(effects_df, "flights", "base_delay", "effect")
        == [(3, 7.0, 0.0)] * 3
    )


@pytest.mark.parametrize(
    ("model", "name", "counted", "outcome", "drift"),
    [
        (
            risks.late_arrival_model,
            "late_arrival",
            ARRIVED_FILTER,
            "arrival_delay >= 15",
            0.05,
        ),
        (
            risks.cancellation_risk_model,
            "cancellation_risk",
            "flight_date is not null",
            "cancelled_flag",
            0.03,
        ),
    ],
)
def test_risk_models_outperform_historical_rate_baseline_on_held_out_year(
    spark, sample_tables, tmp_path, model, name, counted, outcome, drift
):
    facts = query_facts(sample_tables, counted).eval(f"outcome = {outcome}")
    train = facts[facts.source_year < 2023]
    test = facts[facts.source_year >= 2023].reset_index()
    base_rate = train.outcome.mean()
    keys = ("airline_key", "origin_airport_key")
    baseline = sum(
        test[key].map(train.groupby(key).outcome.mean()).fillna(base_rate)
        for key in keys
    )

    ids, labels, scores = map(
        pd.Series, zip(*collect_sorted_rows(model(spark, sample_tables, str(tmp_path))))
    )
    assert ids.equals(test.flight_id) and labels.equals(test.outcome)
    assert scores.between(0, 1).all() and abs(scores.mean() - base_rate) < drift
    auc_by_scorer = {
        "baseline": area_under_roc(baseline, labels),
        "model": area_under_roc(scores, labels),
    }
    assert auc_by_scorer["model"] > auc_by_scorer["baseline"]
    reported_auc = collect_sorted_rows(
        stored(spark, tmp_path, f"{name}_quality"), "scorer", "area_under_roc"
    )
    assert dict(reported_auc) == pytest.approx(auc_by_scorer)


@pytest.mark.parametrize(
    "model", [risks.late_arrival_model, risks.cancellation_risk_model]
)
def test_risk_models_score_flights_without_training_data(spark, tmp_path, model):
    source = write_star_schema(
        tmp_path,
        [fact(arrival_delay=20, distance=distance) for distance in (None, 0, -5, 100)],
    )
    assert [
        score for _, _, score in collect_sorted_rows(model(spark, source))
    ] == pytest.approx([0.5] * 4)


def test_late_arrival_model_handles_missing_dimension_rows_and_invalid_dates(
    spark, awkward_tables
):
    scores = keyed(risks.late_arrival_model(spark, awkward_tables), 1)
    assert [flight_id for (flight_id,) in scores] == list(
        query_facts(
            awkward_tables, f"{ARRIVED_FILTER} and source_year >= 2023"
        ).flight_id
    )
    assert all(0 <= probability <= 1 for _, probability in scores.values())


def test_cancellation_risk_has_no_same_day_or_future_label_leakage(
    spark, awkward_tables
):
    flipped_label = expr(
        "cancelled_flag != (source_year >= 2023 and date_key >= 20230103)"
    )
    modified_source = with_transformed_facts(
        spark, awkward_tables, lambda df: df.withColumn("cancelled_flag", flipped_label)
    )
    before, after = (
        keyed(risks.cancellation_risk_model(spark, source), 1)
        for source in (awkward_tables, modified_source)
    )
    scored_flights = query_facts(
        awkward_tables, "source_year >= 2023 and flight_date is not null"
    )
    score_changed = scored_flights.flight_id.map(
        lambda flight_id: abs(before[flight_id,][1] - after[flight_id,][1]) > 1e-9
    )
    assert scored_flights.flight_date[score_changed].min() == date(2023, 1, 4)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_clusters_converge_with_inertia_no_worse_than_size_quartiles(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    statement = f"""
        with {FACTS_CTE} select origin_code, count(*), avg(100 * cancelled_flag::int), avg(departure_delay), avg(distance)
        from facts where origin_code is not null group by all having count(*) > 50"""
    clusters_df = peer_groups.airport_profile_clusters(spark, tables_dir)
    expected = {
        code: pytest.approx(profile)
        for code, profile in keyed(run_sql(tables_dir, statement), 1).items()
    }
    assert keyed(clusters_df.drop("cluster"), 1) == expected

    by_size = clusters_df.toPandas().sort_values(["flights", "airport_code"])
    points = by_size.iloc[:, 1:5].assign(flights=np.log(by_size.flights)).to_numpy()
    points, labels = (points - points.mean(0)) / points.std(
        0
    ), by_size.cluster.to_numpy() - 1
    centroids = np.array([points[labels == cluster].mean(0) for cluster in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).all()
    assert squared_distances.min(1).sum() <= sum(
        ((quartile - quartile.mean(0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )


@pytest.mark.parametrize("delays", [[5] * 5, [5] * 7 + [9, 30], [1, 9, 1, 9, None]])
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path, delays):
    facts = [
        fact(origin, departure_delay=delay)
        for origin, delay in enumerate(delays)
        for _ in range(51)
    ]
    clusters_df = peer_groups.airport_profile_clusters(
        spark, write_star_schema(tmp_path, facts)
    )
    cluster_delays = set(collect_sorted_rows(clusters_df, "cluster", "mean_delay"))
    assert sorted(cluster for cluster, _ in cluster_delays) == list(
        range(1, len(set(delays) - {None}) + 1)
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_tables):
    facts = query_facts(
        sample_tables, "origin_code is not null and flight_date is not null"
    )
    daily_counts = facts.groupby(["origin_code", "flight_date"]).size().to_dict()
    horizon_start = facts.flight_date.max() - timedelta(13)
    active_airports = {
        code
        for code, day in daily_counts
        if horizon_start - timedelta(28) <= day < horizon_start
    }
    expected = {
        (code, horizon_start + timedelta(days_ahead)): tuple(
            daily_counts.get((code, horizon_start + timedelta(offset)), 0)
            for offset in (days_ahead, days_ahead % 7 - 7)
        )
        for code in active_airports
        for days_ahead in range(14)
    }
    results = keyed(airport_days.daily_traffic_forecast(spark, sample_tables), 2)
    assert {key: values[:2] for key, values in results.items()} == expected
    actual, baseline, forecast = np.array(list(results.values())).T
    assert (
        forecast.min() >= 0
        and abs(forecast - actual).sum() < abs(baseline - actual).sum()
    )


def test_forecast_has_no_leakage_from_horizon_data(spark, sample_tables):
    date_filter = "date_key not between 20230318 and 20230330"
    filtered_source = with_transformed_facts(
        spark, sample_tables, lambda df: df.where(date_filter)
    )
    columns = ("origin_code", "flight_date", "forecast")
    before, after = (
        collect_sorted_rows(airport_days.daily_traffic_forecast(spark, s), *columns)
        for s in (sample_tables, filtered_source)
    )
    assert before == after


def test_forecast_is_robust_to_single_outlier_day(spark, sample_tables):
    copies = explode(expr("sequence(1, if(date_key = 20230301, 100, 1))"))
    outlier_source = with_transformed_facts(
        spark, sample_tables, lambda df: df.withColumn("copy", copies)
    )
    forecast_df = airport_days.daily_traffic_forecast(spark, outlier_source)
    error, baseline_error = forecast_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(baseline - actual))"
    ).first()
    assert error < baseline_error


def test_forecast_is_exact_for_fixed_weekly_schedule(spark, tmp_path):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(56)]
    facts = [
        fact(origin, date_key=int(f"{day:%Y%m%d}"))
        for day in days
        for origin in range(1, 8)
        for _ in range(20 if day.isoweekday() == origin else 4)
    ]
    results = collect_sorted_rows(
        airport_days.daily_traffic_forecast(spark, write_star_schema(tmp_path, facts)),
        "actual",
        "forecast",
    )
    assert len(results) == 7 * 14 and all(
        actual == forecast for actual, forecast in results
    )


def test_flags_injected_anomalies_with_cause_and_ignores_weekly_seasonality(
    spark, tmp_path
):
    rng, facts = Random(0), []
    for day in range(1, 29):
        for origin in range(1, 13):
            flight_count = (
                0
                if (origin, day) == (3, 20)
                else rng.randint(37, 43) // (2 if day % 7 == 0 else 1)
            )
            for _ in range(flight_count):
                cancelled = rng.random() < (0.6 if (origin, day) == (1, 10) else 0.02)
                delay = 60 * (
                    rng.random() < (0.9 if (origin, day) == (2, 15) else 0.15)
                )
                facts.append(
                    fact(
                        origin,
                        date_key=20230100 + day,
                        cancelled_flag=cancelled,
                        departure_delay=delay,
                    )
                )
    scored_days_df = airport_days.unusual_airport_days(
        spark, write_star_schema(tmp_path, facts)
    )
    assert collect_sorted_rows(
        scored_days_df.where("unusual"), "origin_code", "flight_date", "cause"
    ) == [
        ("P01", date(2023, 1, 10), "cancellations"),
        ("P02", date(2023, 1, 15), "delays"),
        ("P03", date(2023, 1, 20), "traffic"),
    ]


def test_anomaly_scores_are_finite_for_edge_case_data(spark, awkward_tables):
    scores = [
        score
        for (score,) in collect_sorted_rows(
            airport_days.unusual_airport_days(spark, awkward_tables), "score"
        )
    ]
    assert scores and np.isfinite(scores).all()


@pytest.mark.parametrize(
    "query",
    [
        regression.delay_effects_model,
        risks.cancellation_risk_model,
        peer_groups.airport_profile_clusters,
        airport_days.daily_traffic_forecast,
        airport_days.unusual_airport_days,
    ],
)
def test_empty_fact_table_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_delay_effects_are_exact_for_thousands_of_airports(spark, tmp_path):
    rng = Random(0)
    facts = [
        fact(
            n % 2300,
            rng.choice([1, n * 7 % 2300]),
            airline_key=n % 9,
            arrival_delay=rng.randint(-20, 90) + n % 9,
        )
        for n in range(20_000)
    ]
    results = keyed(
        regression.delay_effects_model(spark, write_star_schema(tmp_path, facts)), 2
    )
    # At the unique minimum, each factor level's residuals sum to the ridge penalty times its effect.
    gradients = {level: -100 * effect for level, (_, _, effect) in results.items()}
    for row in facts:
        codes = (
            f"A{row['airline_key']}",
            f"P{row['origin_airport_key']:02}",
            f"P{row['dest_airport_key']:02}",
        )
        levels = list(zip(regression.FACTORS, codes))
        for level in levels:
            gradients[level] += (
                row["arrival_delay"]
                - results[level][1]
                - sum(results[key][2] for key in levels)
            )
    assert len(results) > 4096 and max(map(abs, gradients.values())) < 1e-8


def test_delay_effects_model_raises_on_non_convergence(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(regression, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        regression.delay_effects_model(spark, sample_tables)


@pytest.mark.parametrize("noise", [0, 6])
def test_forecast_is_no_worse_than_seasonal_naive_after_level_shift(
    spark, tmp_path, noise
):
    # (daily flights before the shift, daily flights after, days from the shift to the forecast horizon)
    level_shifts = [
        (50, 80, 14),
        (80, 50, 14),
        (50, 80, 7),
        (80, 30, 5),
        (20, 21, 21),
        (40, 40, 0),
        (0, 60, 10),
    ]
    rng, start_date = Random(0), date(2023, 1, 1)
    facts = [
        fact(origin, date_key=int(f"{start_date + timedelta(day):%Y%m%d}"))
        for origin, (before, after, days_to_horizon) in enumerate(level_shifts)
        for day in range(84)
        for _ in range(
            (before if day < 70 - days_to_horizon else after)
            + rng.randint(-noise, noise)
        )
    ]
    forecast_df = airport_days.daily_traffic_forecast(
        spark, write_star_schema(tmp_path, facts)
    )
    error, baseline_error = forecast_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(baseline - actual))"
    ).first()
    assert error <= baseline_error


def test_forecast_uses_history_older_than_four_weeks(spark, sample_tables):
    recent_source = with_transformed_facts(
        spark, sample_tables, lambda df: df.where("date_key >= 20230210")
    )
    full_results, recent_results = (
        collect_sorted_rows(airport_days.daily_traffic_forecast(spark, source))
        for source in (sample_tables, recent_source)
    )
    assert [row[:4] for row in full_results] == [
        row[:4] for row in recent_results
    ] and full_results != recent_results
