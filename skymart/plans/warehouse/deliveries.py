"""End-to-end load of CSV deliveries into the warehouse, with row count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from skymart.plans.staging.loader import Delivery, create_staging, stage_feeds
from skymart.plans.warehouse.etl import run_etl
from skymart.session import map_concurrently
from skymart.sources.catalog import Target


@dataclass(frozen=True)
class Reconciliation:
    """A delivery's flight row counts by outcome. ``status`` is its load status, or ``refused`` if it was not staged."""

    source_year: int
    status: str
    rows_read: int = 0
    rows_left_out: int = 0
    rows_rejected: int = 0
    facts_skipped: int = 0
    facts_inserted: int = 0

    @property
    def unaccounted(self) -> int:
        return (
            self.rows_read
            - self.rows_left_out
            - self.rows_rejected
            - self.facts_skipped
            - self.facts_inserted
        )


def load_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    staging: Target,
    warehouse: Target,
) -> list[Reconciliation]:
    """Stage the deliveries concurrently, then load the successfully staged ones into the warehouse in the given order.

    Each delivery overwrites the existing data for its year, so the load is safe to rerun. Raises if the rows read
    for a year do not equal the rows loaded plus those excluded, rejected or skipped.
    """
    staging = create_staging(spark, staging)
    results = map_concurrently(
        spark,
        lambda delivery: stage_feeds(spark, delivery, staging, replace=True),
        deliveries,
    )
    years = [result.source_year for result in results if result.status == "staged"]
    loads_by_year = dict(
        zip(
            years,
            run_etl(spark, staging, warehouse, years, replace=True, clear_missing=True),
        )
    )

    reconciliations = []
    for result in results:
        year, counts = result.source_year, result.counts
        if load := loads_by_year.get(year):
            staging_counts = (
                counts.rows_read,
                counts.rows_left_out,
                counts.rows_rejected,
            )
            reconciliations.append(
                Reconciliation(
                    year,
                    load.status,
                    *staging_counts,
                    load.facts_skipped,
                    load.facts_inserted,
                )
            )
        else:
            reconciliations.append(Reconciliation(year, result.status))
    if mismatches := [
        reconciliation
        for reconciliation in reconciliations
        if reconciliation.unaccounted
    ]:
        raise RuntimeError(f"Rows are unaccounted for: {mismatches}")
    return reconciliations
