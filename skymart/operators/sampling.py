"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from skymart.sources.scratch import materialize

_ROWS_PER_SLICE = 1_000_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``size_fn(n)`` rows from each stratum of n rows, adding ``stratum_rows`` and ``sample_size``.

    The rows with the lowest hash of their unique ``key`` are selected, so the sample is deterministic. To avoid
    sorting whole strata, a histogram of the hashes locates the bucket that contains the cutoff. Earlier buckets are
    selected with a filter, and only the cutoff bucket is ranked.
    """
    bucket_bits = max(6, (df.count() // _ROWS_PER_SLICE).bit_length())
    hashed = df.withColumn("_lot", xxhash64(lit(seed), key))
    hashed = hashed.withColumn("_slice", shiftright("_lot", 64 - bucket_bits))

    stratum_window = Window.partitionBy(*strata)
    histogram = hashed.groupBy(*strata, "_slice").agg(count("*").alias("_rows"))
    histogram = histogram.withColumns(
        {
            "stratum_rows": F.sum("_rows").over(stratum_window),
            "_upto": F.sum("_rows").over(stratum_window.orderBy("_slice")),
        }
    )
    cutoffs = histogram.withColumn("sample_size", size_fn(col("stratum_rows")))
    cutoffs = cutoffs.withColumn(
        "_places", expr("sample_size - (_upto - _rows)")
    ).where("_places between 1 and _rows")
    cutoffs = materialize(
        cutoffs.selectExpr(
            *strata, "stratum_rows", "sample_size", "_slice as _cut", "_places"
        )
    )

    with_cutoffs = hashed.join(cutoffs, list(strata))
    ranked = with_cutoffs.where("_slice = _cut").withColumn(
        "_place", row_number().over(stratum_window.orderBy("_lot", key))
    )
    sample = with_cutoffs.where("_slice < _cut").unionByName(
        ranked.where("_place <= _places").drop("_place")
    )
    return sample.select(*df.columns, "stratum_rows", "sample_size")
