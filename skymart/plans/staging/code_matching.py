"""Match numeric or otherwise unknown airport codes in a flight feed to known airports.

An airport has a characteristic mix of airlines and route distances, regardless of its code. Flights are first
aggregated to those counts, so the comparison scales with the route network rather than the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from skymart.functions.cells import INT, is_missing_or_matches, null_if_missing, to_int
from skymart.operators.grouping import aggregate_lookup
from skymart.schemas import FEED_AIRPORTS, FEED_FLIGHTS, Table
from skymart.sources.catalog import Source, Target, open_tables, open_target
from skymart.sources.scratch import materialize

AIRPORT_MATCHES = Table(
    "airport_matches",
    "source_year int, code string, movements bigint, matched_code string, similarity double",
)
MATCHED_FEED = Table(
    "matched_feed_flights",
    f"{FEED_FLIGHTS.schema}, origin_match string, origin_similarity double, "
    "destination_match string, destination_similarity double",
    "source_year",
)

# Treat similarities within this tolerance as tied, so floating-point error never decides a match.
TIE_TOLERANCE = 1e-9

_AIRPORT_KEYS = ["source_year", "code"]
_SERVICE_KEYS = ["source_year", "airline", "distance"]


def build_service_profiles(flights: DataFrame) -> DataFrame:
    """Count each airport code's ``movements`` by airline and integer distance, ignoring rows missing either."""
    airline, origin, destination = (
        null_if_missing(col(name))
        for name in ("airline", "origin_airport", "destination_airport")
    )
    distance = when(
        is_missing_or_matches(col("distance"), INT), to_int(col("distance"))
    )
    route_counts = flights.groupBy(
        "source_year", "airline", "distance", "origin_airport", "destination_airport"
    ).count()
    route_counts = route_counts.withColumns(
        {"airline": airline, "distance": distance}
    ).where("airline is not null and distance > 0")
    endpoints = route_counts.withColumn(
        "code", explode(array_compact(array(origin, destination)))
    )
    return endpoints.groupBy(*_SERVICE_KEYS, "code").agg(
        F.sum("count").alias("movements")
    )


def find_most_similar_airports(profiles: DataFrame, airports: DataFrame) -> DataFrame:
    """Match each code missing from its year's ``airports`` to the known code with the highest cosine similarity.

    Profiles are joined on year, airline and distance, so only codes that share a service are compared.
    """
    known_codes = aggregate_lookup(
        airports, ["source_year", "iata_code"], lit(True)
    ).toDF(*_AIRPORT_KEYS, "known")
    agg_exprs = F.sum("movements").alias("total"), expr(
        "sqrt(sum(pow(movements, 2))) as norm"
    )
    code_stats = materialize(
        profiles.groupBy(*_AIRPORT_KEYS)
        .agg(*agg_exprs)
        .join(known_codes, _AIRPORT_KEYS, "left")
    )

    normalized = profiles.join(code_stats, _AIRPORT_KEYS).withColumn(
        "weight", expr("movements / norm")
    )
    candidates = normalized.where("known").selectExpr(
        *_SERVICE_KEYS, "code as candidate", "weight as candidate_weight"
    )
    pairs = normalized.where("known is null").join(candidates, _SERVICE_KEYS)
    scores = pairs.groupBy(*_AIRPORT_KEYS, "candidate").agg(
        expr("least(sum(weight * candidate_weight), 1) as cosine")
    )
    with_max_score = scores.withColumn(
        "similarity", F.max("cosine").over(Window.partitionBy(*_AIRPORT_KEYS))
    )
    best_matches = with_max_score.where(
        col("similarity") - col("cosine") <= TIE_TOLERANCE
    ).groupBy(*_AIRPORT_KEYS)
    best_matches = best_matches.agg(
        F.min("candidate").alias("matched_code"),
        F.max("similarity").alias("similarity"),
    )

    unknown_codes = code_stats.where("known is null").selectExpr(
        *_AIRPORT_KEYS, "total as movements"
    )
    return unknown_codes.join(best_matches, _AIRPORT_KEYS, "left").fillna(
        0.0, ["similarity"]
    )


def match_unknown_airports(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Suggest a known airport for each unknown code, based on the airlines and distances of its flights.

    The loader rejects flights with unknown codes. Writes ``airport_matches`` and ``matched_feed_flights`` (the
    original feed plus the suggested matches) to ``target``. A code that shares no service with a known airport has
    a null match and a similarity of 0. Ties are broken by the lowest code.
    """
    feeds = open_tables(spark, source)
    store = open_target(spark, target)
    flights = feeds.scan(FEED_FLIGHTS)
    matches = materialize(
        find_most_similar_airports(
            materialize(build_service_profiles(flights)), feeds.scan(FEED_AIRPORTS)
        )
    )
    for role in ("origin", "destination"):
        role_matches = matches.drop("movements").toDF(
            "source_year", f"{role}_airport", f"{role}_match", f"{role}_similarity"
        )
        flights = flights.join(role_matches, ["source_year", f"{role}_airport"], "left")
    with store.change() as txn:
        txn.replace(AIRPORT_MATCHES, matches)
        txn.replace(MATCHED_FEED, flights)
    return store.scan(AIRPORT_MATCHES)
