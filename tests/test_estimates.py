"""Sketch and sample estimates must stay within their stated error bounds of the exact result."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from skymart.plans.estimates import samples, sketches
from skymart.plans.sql import FACTS_CTE
from skymart.plans.staging.sql import FEED_CTES
from skymart.schemas import FACT_FLIGHT
from skymart.sources.catalog import scan_table
from skymart.sources.tables import DataFrameSource
from tests.support import keyed, collect_sorted_rows, run_sql, stored


def test_quantile_rank_error_is_within_one_percent(spark, any_tables):
    sql = f"""
        with {FACTS_CTE} select airline_code, source_year, list(arrival_delay order by arrival_delay) from facts
        where not cancelled_flag and arrival_delay is not null and airline_code is not null
        group by airline_code, rollup (source_year)"""
    exact = keyed(run_sql(any_tables, sql), 2)
    approx = keyed(sketches.approx_delay_quantiles(spark, any_tables), 2)
    assert approx.keys() == exact.keys()
    for group, (n_flights, *estimates) in approx.items():
        (delays,) = exact[group]
        assert n_flights == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert delays[0] <= estimate <= delays[-1]
            assert bisect_left(delays, estimate) <= (quantile + 0.01) * n_flights + 1
            assert bisect_right(delays, estimate) >= (quantile - 0.01) * n_flights - 1


def test_distinct_aircraft_counts_are_within_five_percent(spark, any_tables):
    sql = """
        select origin_airport, source_year, count(*), count(distinct tail_number) from staged_flights
        where origin_airport is not null and tail_number is not null group by origin_airport, rollup (source_year)"""
    exact = keyed(run_sql(any_tables, sql), 2)
    expected = {
        group: (n_flights, pytest.approx(n_aircraft, rel=0.05))
        for group, (n_flights, n_aircraft) in exact.items()
    }
    assert keyed(sketches.approx_distinct_aircraft(spark, any_tables), 2) == expected


def test_high_cardinality_sketch_stays_small_and_deduplicates_across_years(
    spark, tmp_path
):
    flights_df = spark.range(400_000).selectExpr(
        "'HUB' as origin_airport",
        "int(id div 200000) as source_year",
        "string(id % 300000) as tail_number",
    )
    approx_df = sketches.approx_distinct_aircraft(
        spark, DataFrameSource(staged_flights=flights_df), str(tmp_path)
    )
    assert [row[-1] for row in collect_sorted_rows(approx_df)] == pytest.approx(
        [300_000, 200_000, 200_000], rel=0.05
    )
    assert (
        stored(spark, tmp_path, "aircraft_sketches")
        .agg(F.max(length("sketch")))
        .first()[0]
        < 20_000
    )


def assert_heavy_routes(approx: dict, exact: dict, total: int) -> None:
    assert {
        route for route, n_flights in exact.items() if n_flights >= total / 500
    } <= approx.keys()
    for route, (estimate, reported_total) in approx.items():
        assert (
            exact[route] >= total / 1000 >= abs(estimate - exact[route])
            and reported_total == total
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_routes(spark, any_tables):
    sql = f"with {FEED_CTES} select origin_airport, destination_airport, count(*) from flights group by all"
    exact = {
        route: n_flights
        for route, (n_flights,) in keyed(run_sql(any_tables, sql), 2).items()
        if all(route)
    }
    assert_heavy_routes(
        keyed(sketches.approx_busiest_routes(spark, any_tables), 2),
        exact,
        sum(exact.values()),
    )


def test_finds_heavy_hitters_when_route_count_exceeds_sketch_capacity(spark):
    origin_expr = "case when id % 500 = 0 then 'EDGE' when id % 1250 = 1 then 'LIGHT' else string(id) end as origin_airport"
    feed = DataFrameSource(
        feed_flights=spark.range(250_000).selectExpr(
            origin_expr, "'X' as destination_airport"
        )
    )
    approx = keyed(sketches.approx_busiest_routes(spark, feed), 2)
    assert_heavy_routes(approx, {("EDGE", "X"): 500, ("LIGHT", "X"): 200}, 250_000)


def test_stratified_samples_have_exact_size_and_late_rate_within_tolerance(
    spark, any_tables
):
    sql = """
        select airline_key, source_year, count(*), avg(if(not cancelled_flag and arrival_delay >= 15, 100, 0))
        from fact_flight group by all"""
    expected = {}
    for stratum, (n_flights, rate) in keyed(run_sql(any_tables, sql), 2).items():
        size = min(n_flights, max(100, math.ceil(n_flights / 10)))
        expected[stratum] = (
            n_flights,
            size,
            pytest.approx(rate, abs=1e-9 if size == n_flights else 250 / size**0.5),
        )
    assert keyed(samples.sampled_late_rates(spark, any_tables), 2) == expected


def test_sample_has_full_weighted_fact_rows_and_is_independent_of_partitioning(
    spark, awkward_tables, tmp_path
):
    facts_df = scan_table(spark, awkward_tables, FACT_FLIGHT)
    samples.sampled_late_rates(spark, awkward_tables, str(tmp_path / "one"))
    samples.sampled_late_rates(
        spark,
        DataFrameSource(fact_flight=facts_df.repartition(5)),
        str(tmp_path / "other"),
    )
    sample_df, repartitioned_sample_df = (
        stored(spark, tmp_path / name, "fact_sample") for name in ("one", "other")
    )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        repartitioned_sample_df
    )
    assert sample_df.select(*facts_df.columns).exceptAll(facts_df).isEmpty()
    assert sample_df.agg(F.sum("weight")).first()[0] == pytest.approx(facts_df.count())
