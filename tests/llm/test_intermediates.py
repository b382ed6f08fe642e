from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skymart.llm.intermediates import materialize_with_metrics


def test_small_result_writes_few_files_when_aqe_coalescing_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 100)
    materialized, metrics = materialize_with_metrics(
        session.range(1000).groupBy(col("id") % 500).count(), rows=F.sum("count")
    )
    assert len(materialized.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert (materialized.count(), metrics["rows"]) == (500, 1000)
