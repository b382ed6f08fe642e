"""Data quality audits of the stored warehouse. They report issues without modifying any data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from skymart.functions.dates import try_make_date
from skymart.functions.measures import group_count, group_sum
from skymart.operators.checks import union_with_label
from skymart.operators.facts import project_fact, resolve_surrogate_keys
from skymart.operators.grouping import summarize
from skymart.operators.numbering import id_blocks, running_total
from skymart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    FACT_FLIGHT,
    STAGED_FLIGHTS,
)
from skymart.sources.catalog import Source, open_tables, scan_table
from skymart.sources.scratch import materialize

FACT_VALUE_COLUMNS = [column for column in FACT_FLIGHT.columns if column != "flight_id"]
# Predicates that match internally inconsistent fact rows.
FACT_CHECKS = {
    "same_airport": "origin_airport_key = dest_airport_key",
    "cancelled_but_arrived": "cancelled_flag and arrival_delay is not null",
    "reason_not_cancelled": "not cancelled_flag and cancel_reason is not null",
    "nonpositive_distance": "distance <= 0",
}
# Foreign keys as (audit name, fact column, dimension).
FOREIGN_KEYS = (
    ("date", "date_key", DIM_DATE),
    ("airline", "airline_key", DIM_AIRLINE),
    ("origin", "origin_airport_key", DIM_AIRPORT),
    ("dest", "dest_airport_key", DIM_AIRPORT),
)


def _summarize_violations(
    df: DataFrame, weight: Column, violations: dict[str, Column]
) -> DataFrame:
    """Return one row per check. ``weight`` and ``violations`` give each input row's checked and failed row counts."""
    count_exprs = {"rows_checked": weight, **violations}
    totals = df.agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in count_exprs.items()
        )
    )
    results = totals.unpivot(
        "rows_checked", list(violations), "check_name", "violations"
    )
    return results.select("check_name", "rows_checked", "violations")


def warehouse_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Run thirteen checks for orphaned foreign keys, unused dimension members, invalid dates and inconsistent facts.

    The fact table is scanned once and pre-aggregated by key combination, which is sufficient for every check.
    """
    tables = open_tables(spark, source)
    grouped = tables.scan(FACT_FLIGHT).groupBy(
        "source_year", *(key for _, key, _ in FOREIGN_KEYS)
    )
    check_aggs = (
        F.expr(f"count_if({condition}) as {name}")
        for name, condition in FACT_CHECKS.items()
    )
    key_counts = materialize(grouped.agg(count("*").alias("facts"), *check_aggs))

    fact_count = col("facts")
    joined = key_counts
    violations = {name: col(name) for name in FACT_CHECKS}
    for name, key, dimension in FOREIGN_KEYS:
        extra_cols = ["year"] if dimension == DIM_DATE else []
        members = tables.scan(dimension).selectExpr(
            f"{dimension.columns[0]} as {key}", f"true as has_{name}", *extra_cols
        )
        joined = joined.join(members, key, "left")
        violations[f"orphan_{name}"] = when(isnull(f"has_{name}"), fact_count)
    violations["year_mismatch"] = when(F.expr("year != source_year"), fact_count)
    results = [_summarize_violations(joined, fact_count, violations)]

    for name, dimension in (
        ("date", DIM_DATE),
        ("airline", DIM_AIRLINE),
        ("airport", DIM_AIRPORT),
    ):
        dim_key = dimension.columns[0]
        foreign_keys = array(
            *(
                key
                for _, key, referenced_dim in FOREIGN_KEYS
                if referenced_dim == dimension
            )
        )
        used = key_counts.select(
            explode(foreign_keys).alias(dim_key), lit(True).alias("used")
        ).distinct()
        violations = {f"unused_{name}": when(isnull("used"), 1)}
        if dimension == DIM_DATE:
            violations["impossible_date"] = when(try_make_date().isNull(), 1)
        results.append(
            _summarize_violations(
                tables.scan(dimension).join(used, dim_key, "left"), lit(1), violations
            )
        )
    return reduce(DataFrame.unionByName, results)


def repeated_fact_batches(
    spark: SparkSession, source: Source, min_length: int = 3
) -> DataFrame:
    """Find runs of consecutive facts that duplicate earlier ones, which indicate a batch was loaded twice.

    Isolated duplicates are legitimate, so only runs of at least ``min_length`` rows are returned, each with the id of
    the original of its first fact. Candidates are selected by hash, and only those are compared on all value columns.
    Duplicates are never collected or joined pairwise, however many there are of one fact.
    """
    facts = scan_table(spark, source, FACT_FLIGHT)
    hashed = facts.select(
        "flight_id", *FACT_VALUE_COLUMNS, xxhash64(*FACT_VALUE_COLUMNS).alias("hash")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().where("count > 1").select("hash")
    )
    candidates = materialize(hashed.join(duplicate_hashes, "hash", "left_semi"))

    content = struct(*FACT_VALUE_COLUMNS).alias("content")
    originals = candidates.groupBy(*FACT_VALUE_COLUMNS).agg(
        F.min("flight_id").alias("original_id")
    )
    duplicates = candidates.select("flight_id", content).join(
        materialize(originals.select(content, "original_id")), "content"
    )
    duplicates = duplicates.where("flight_id != original_id").drop("content")
    flagged = materialize(
        facts.select("flight_id").join(duplicates, "flight_id", "left")
    )

    # Gaps and islands: consecutive duplicates share the same running count of first occurrences.
    is_first = isnull("original_id").cast("int")
    with_run_ids = running_total(
        flagged, "stretch", is_first, ["flight_id"], id_blocks("flight_id")
    )
    runs = with_run_ids.where("original_id is not null").groupBy("stretch")
    runs = runs.agg(
        F.min("flight_id").alias("first_flight_id"),
        F.max("flight_id").alias("last_flight_id"),
        count("*").alias("facts"),
        min_by("original_id", "flight_id").alias("first_original_id"),
    )
    return runs.where(col("facts") >= min_length).drop("stretch")


def reconcile_staging_with_warehouse(
    spark: SparkSession, source: Source, warehouse: Source | None = None
) -> DataFrame:
    """Compare the facts expected from staging with the stored facts on all value columns, per source year and date.

    ``missing`` facts are expected but not stored, and ``surplus`` facts are stored but not expected; after a clean
    load both are 0. Comparing row counts alone would miss a delivery that was corrected after it was loaded.
    ``warehouse`` defaults to ``source``.
    """
    staging = open_tables(spark, source)
    warehouse_tables = open_tables(spark, warehouse) if warehouse else staging
    sides = {
        "expected": project_fact(
            resolve_surrogate_keys(staging.scan(STAGED_FLIGHTS), warehouse_tables)
        ),
        "stored": warehouse_tables.scan(FACT_FLIGHT),
    }
    unioned = union_with_label(
        "side",
        {side: facts.select(*FACT_VALUE_COLUMNS) for side, facts in sides.items()},
    )
    row_counts = summarize(
        unioned,
        FACT_VALUE_COLUMNS,
        **{side: group_count(col("side") == side) for side in sides},
    )
    return summarize(
        row_counts,
        ["source_year", "date_key"],
        expected=group_sum("expected"),
        stored=group_sum("stored"),
        missing=group_sum(F.expr("greatest(expected - stored, 0)")),
        surplus=group_sum(F.expr("greatest(stored - expected, 0)")),
    )
