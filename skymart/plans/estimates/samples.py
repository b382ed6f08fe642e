"""A persisted stratified sample of the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, expr, greatest, least, lit

from skymart.functions.measures import group_count, group_flag_rate, is_late
from skymart.operators.grouping import summarize
from skymart.operators.sampling import stratified_sample
from skymart.schemas import FACT_FLIGHT
from skymart.sources.catalog import Source, Target, open_target, scan_table


def sampled_late_rates(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    one_in_n: int = 10,
    min_rows: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Save a sample stratified by airline and year as ``fact_sample``, and estimate late arrival rates from it.

    The sampling fraction is ``1 / one_in_n``, but small strata keep at least ``min_rows`` rows where available, so
    each sampled row has a ``weight``: the number of fact rows it represents.
    """

    def get_sample_size(row_count: Column) -> Column:
        return least(row_count, greatest(lit(min_rows), ceil(row_count / one_in_n)))

    strata = ["airline_key", "source_year"]
    sample_df = stratified_sample(
        scan_table(spark, source, FACT_FLIGHT),
        strata,
        "flight_id",
        get_sample_size,
        seed,
    )
    weighted_df = sample_df.withColumn(
        "weight", expr("stratum_rows / sample_size")
    ).drop("sample_size")
    saved_df = open_target(spark, target).save("fact_sample", weighted_df)

    flagged_df = saved_df.withColumn(
        "late", ~col("cancelled_flag") & is_late("arrival_delay")
    )
    group_cols = [*strata, col("stratum_rows").alias("flights")]
    return summarize(
        flagged_df,
        group_cols,
        sample_size=group_count(),
        late_rate=group_flag_rate("late"),
    )
