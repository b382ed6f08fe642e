"""Data repair jobs for a loaded warehouse.

Each job works on a copy in ``target``. To repair the warehouse in place, pass it as both source and target. Repairs
are idempotent and are committed together with their audit log.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from skymart.operators.quantiles import histogram_quantiles
from skymart.plans.warehouse.dimensions import AIRPORT_ATTRIBUTES
from skymart.schemas import (
    DIM_AIRPORT,
    FACT_FLIGHT,
    FACT_FOREIGN_KEYS,
    WAREHOUSE,
    Table,
)
from skymart.session import run_concurrently
from skymart.sources.catalog import Source, Target, open_tables, open_working_copy
from skymart.sources.scratch import broadcast_if_small, materialize

AIRPORT_MERGES = Table(
    "airport_merges",
    "retired_key bigint, retired_code string, survivor_key bigint, survivor_code string",
)
DISTANCE_FAULTS = Table(
    "distance_faults",
    "flight_id bigint, fault string, old_distance int, new_distance int, repaired boolean",
)

# Rekeyed facts are flagged in the fact files to avoid a join on all ids. Other readers do not see the flag.
_FACTS_WITH_REKEY_FLAG = replace(
    FACT_FLIGHT, schema=f"{FACT_FLIGHT.schema}, rekeyed boolean"
)
_CODE_COLUMN_BY_KEY = {
    "origin_airport_key": "origin_code",
    "dest_airport_key": "dest_code",
}
_MARKET_KEYS = ["low_key", "high_key"]


def find_duplicate_airports(airports: DataFrame) -> DataFrame:
    """Map each duplicate airport to the lowest-keyed one with the same name, city and state. Nulls never match."""
    members = airports.select(
        *AIRPORT_ATTRIBUTES, struct("airport_key", "iata_code").alias("member")
    )
    survivors = members.groupBy(*AIRPORT_ATTRIBUTES).agg(
        F.min("member").alias("survivor")
    )
    duplicates = members.join(survivors, list(AIRPORT_ATTRIBUTES)).where(
        "member.airport_key != survivor.airport_key"
    )
    return duplicates.select("member.*", "survivor.*").toDF(*AIRPORT_MERGES.columns)


def _rekey_facts(facts: DataFrame, merges: DataFrame) -> DataFrame:
    rekeyed = facts.withColumn("rekeyed", lit(False))
    for key_col in _CODE_COLUMN_BY_KEY:
        rekeyed = rekeyed.join(
            merges.selectExpr(f"retired_key as {key_col}", "survivor_key"),
            key_col,
            "left",
        )
        updates = {
            key_col: coalesce("survivor_key", key_col),
            "rekeyed": expr("rekeyed or survivor_key is not null"),
        }
        rekeyed = rekeyed.withColumns(updates).drop("survivor_key")
    return rekeyed.sortWithinPartitions("source_year", *FACT_FOREIGN_KEYS)


def merge_duplicate_airports(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Deduplicate airports stored under several codes, and return each fact's final airport keys and codes.

    Airports are duplicates if name, city and state match exactly. The lowest key survives, and facts that reference
    the retired keys are rekeyed to it. Merges are logged in ``airport_merges``. A later load that uses a retired code
    inserts it again.
    """
    warehouse = open_working_copy(spark, open_tables(spark, source), WAREHOUSE, target)
    airports = warehouse.scan(DIM_AIRPORT)
    merges = materialize(find_duplicate_airports(airports))
    if merges.isEmpty():
        facts = warehouse.scan(FACT_FLIGHT).withColumn("rekeyed", lit(False))
    else:
        with warehouse.change() as txn:
            txn.append(AIRPORT_MERGES, merges)
            txn.clear(FACT_FLIGHT)
            txn.append(
                _FACTS_WITH_REKEY_FLAG,
                _rekey_facts(warehouse.scan(FACT_FLIGHT), merges),
            )
            txn.replace(
                DIM_AIRPORT,
                airports.join(merges, expr("airport_key = retired_key"), "left_anti"),
            )
        facts = warehouse.scan(_FACTS_WITH_REKEY_FLAG)

    airport_codes = warehouse.scan(DIM_AIRPORT).select("airport_key", "iata_code")
    for key_col, code_col in _CODE_COLUMN_BY_KEY.items():
        facts = facts.join(airport_codes.toDF(key_col, code_col), key_col, "left")
    return facts.select(
        "flight_id", *_CODE_COLUMN_BY_KEY, *_CODE_COLUMN_BY_KEY.values(), "rekeyed"
    )


def _with_market_keys(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        dict(
            zip(
                _MARKET_KEYS,
                (least(*_CODE_COLUMN_BY_KEY), greatest(*_CODE_COLUMN_BY_KEY)),
            )
        )
    )


def compute_median_distances(facts: DataFrame, min_flights: int) -> DataFrame:
    """Compute the lower median of the positive distances for each pair of distinct airports, ignoring direction."""
    valid_facts = _with_market_keys(facts).where("distance > 0 and low_key != high_key")
    histogram = valid_facts.groupBy(*_MARKET_KEYS, "distance").count()
    medians = histogram_quantiles(
        histogram, _MARKET_KEYS, "distance", "count", usual=50
    )
    return medians.where(col("count") >= min_flights).drop("count")


def repair_fact_distances(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    tolerance_percent: int = 10,
    min_flights: int = 3,
) -> DataFrame:
    """Replace missing, nonpositive and implausible distances with the airport pair's median, and return the faults.

    A distance is implausible if it deviates from the median by more than ``tolerance_percent``. Airport pairs with
    fewer than ``min_flights`` positive distances have no median, so their faults are reported but not repaired.
    ``distance_faults`` keeps the repairs of earlier runs as well as the faults of this one.
    """
    warehouse = open_working_copy(spark, open_tables(spark, source), WAREHOUSE, target)
    warehouse.create(DISTANCE_FAULTS)
    facts = warehouse.scan(FACT_FLIGHT)
    joined = _with_market_keys(facts).join(
        broadcast_if_small(compute_median_distances(facts, min_flights)),
        _MARKET_KEYS,
        "left",
    )

    distance = col("distance")
    median = col("usual").cast("bigint")
    fault = when(distance.isNull(), "missing").when(distance <= 0, "nonpositive")
    fault = fault.when(
        F.abs(distance - median) * 100 > median * tolerance_percent, "implausible"
    )
    flagged = joined.withColumns(
        {"fault": fault, "repaired": fault.isNotNull() & median.isNotNull()}
    )
    flagged = flagged.selectExpr(
        "*", "distance as old_distance", "if(repaired, usual, distance) as new_distance"
    )

    with warehouse.change() as txn:
        _, faults = run_concurrently(
            spark,
            lambda: txn.replace(
                FACT_FLIGHT, flagged.withColumn("distance", col("new_distance"))
            ),
            lambda: materialize(
                DISTANCE_FAULTS.shape(flagged.where("fault is not null"))
            ),
        )
        txn.replace(
            DISTANCE_FAULTS,
            warehouse.scan(DISTANCE_FAULTS).where("repaired").union(faults),
        )
    return faults
