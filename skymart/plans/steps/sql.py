"""DuckDB SQL equivalents of the individual pipeline steps."""

from skymart.plans.sql import FACTS_CTE, TIME_MS, integer_mean
from skymart.plans.staging.sql import (
    FEED_CTES,
    FLIGHT_COLUMNS,
    IS_BLANK,
    ROW_POSITIONS,
    WELL_FORMED_TIME,
    STAGE_LOOKUP_FEEDS,
)
from skymart.plans.warehouse import sql as warehouse
from skymart.plans.warehouse.sql import KEYED_CTE, REJECT_FLAGS, ALL_KEYS_RESOLVED

_STAGING_TABLES = ("staged_flights", "staged_airlines", "staged_airports")
_WAREHOUSE_TABLES = ("dim_date", "dim_airline", "dim_airport", "fact_flight")


def _row_counts_query(*tables: str, by: str = "", **queries: str) -> str:
    sources = {
        **{table: table for table in tables},
        **{name: f"({query})" for name, query in queries.items()},
    }
    grouping = (f"{by}, ", f"group by {by}") if by else ("", "")
    return " union all ".join(
        f"select '{name}' as table_name, {grouping[0]}count(*) as row_count from {source} {grouping[1]}"
        for name, source in sources.items()
    )


FLIGHT_CELLS = f"select {FLIGHT_COLUMNS} from feed_flights"
ROWS_WITHIN_LIMIT = f"{ROW_POSITIONS} qualify row_position < 1450000"
ROWS_OUTSIDE_RANGE = (
    f"{ROW_POSITIONS} qualify row_position not between 218995 and 219005"
)
TYPED_CELLS = f"with {FEED_CTES} select row_id, source_year, {FLIGHT_COLUMNS} from typed where misfits = ''"
ROWS_WITH_KNOWN_CODES = f"""
with {FEED_CTES} from feed_flights semi join (from flights where known) using (source_year, row_id)
"""
STAGING_TIMES = f"""
with {FEED_CTES}
select source_year, row_id, feed_flights.departure_time, typed.departure_time as staged_time
from feed_flights join typed using (source_year, row_id)
"""
FILLED_TIMES = f"""
select source_year, row_id, departure_time, if({IS_BLANK}, null, departure_time) as filled_text from feed_flights
"""
SHAPED_TIMES = f"select source_year, row_id, departure_time, {WELL_FORMED_TIME} as shaped_text from feed_flights"

DATE_KEYS = f"with {KEYED_CTE} select source_year, flight_id, date_key from keyed"
CANCELLED_FLAGS = "select source_year, flight_id, cancelled is true as cancelled_flag from staged_flights"
CANCELLATION_TALLIES = "select source_year, flight_id, if(cancelled, 1, 0) as cancellations from staged_flights"
WAREHOUSE_TIMES = (
    f"select source_year, flight_id, {TIME_MS} as time_ms from staged_flights"
)
DOUBLE_BOOKED_AIRCRAFT = """
with details as (select * exclude (flight_id) from staged_flights)
select tail_number, year, month, day, departure_time, if(count(distinct details) > 1, 'conflict', 'repeat') as kind,
    count(*) as row_count, count(distinct details) as variants
from details where tail_number || year || month || day || departure_time is not null group by all having count(*) > 1
"""
STAGED_DATES = warehouse.STAGED_DATES
UNSEEN_DATES = warehouse.UNSEEN_DATES
STAGED_AIRLINE_MEMBERS = """
select iata_code, source_year as added_by_year, airline,
    (select count(*) from staged_flights f where f.airline = m.iata_code) as mentions
from staged_airlines m qualify source_year = min(source_year) over (partition by iata_code)
"""
_AIRPORT_REFERENCE_COUNT = """(select count(*) from staged_flights where origin_airport = m.iata_code)
    + (select count(*) from staged_flights where destination_airport = m.iata_code) as mentions"""
STAGED_AIRPORT_MEMBERS = f"""
select iata_code, source_year as added_by_year, airport, city, state, {_AIRPORT_REFERENCE_COUNT}
from staged_airports m qualify source_year = min(source_year) over (partition by iata_code)
"""
NEXT_AIRPORT_KEYS = f"""
select iata_code, added_by_year, airport, city, state, airport_key, {_AIRPORT_REFERENCE_COUNT}
from ({warehouse.LOAD_DIM_AIRPORT}) m where added_by_year is not null
"""
RESOLVED_KEYS = f"""
with {KEYED_CTE}
select source_year, flight_id, date_key, airline_key, origin_airport_key, dest_airport_key from keyed where {ALL_KEYS_RESOLVED}
"""
UNRESOLVED_FLIGHTS = f"""
with {KEYED_CTE} select flight_id, source_year, {FLIGHT_COLUMNS}, {REJECT_FLAGS} from keyed where not {ALL_KEYS_RESOLVED}
"""
PROJECTED_FACTS = warehouse.LOAD_FACTS
NEXT_FLIGHT_IDS = f"""
select source_year, staged_id,
    (select coalesce(max(flight_id), 0) from fact_flight) + row_number() over (order by source_year, staged_id)
        as flight_id
from ({warehouse.LOAD_FACTS})
"""
STAGING_COUNTS = _row_counts_query(
    *_STAGING_TABLES,
    by="source_year",
    resolved_flights=RESOLVED_KEYS,
    skipped_flights=UNRESOLVED_FLIGHTS,
)

FACTS_WITH_AIRLINE_AND_DATE = """
select flight_id, airline, year, month, day
from fact_flight join dim_airline using (airline_key) join dim_date using (date_key)
"""
FACTS_WITH_ROUTE = f"""
with {FACTS_CTE}
select flight_id, origin, origin_state, destination, dest_state
from facts where origin_code is not null and dest_code is not null
"""
FACTS_BY_AIRPORT_ROLE = f"""
with {FACTS_CTE}
select flight_id, origin as airport_name, origin_state as state, 'Origin' as airport_role, departure_delay as delay
from facts where origin_code is not null
union all
select flight_id, destination, dest_state, 'Destination', arrival_delay from facts where dest_code is not null
"""
_PER_AIRLINE = "select source_year, airline, {} from staged_flights group by all"
STAGED_FLIGHT_COUNTS = _PER_AIRLINE.format("count(*) as flights")
STAGED_DISTANCES = _PER_AIRLINE.format("sum(distance)::bigint as total_distance")
STAGED_DELAYS = _PER_AIRLINE.format(
    f"{integer_mean('arrival_delay')} as avg_arrival_delay, {integer_mean('departure_delay')} as avg_departure_delay"
)
STAGED_CANCELLATION_RATES = _PER_AIRLINE.format(
    "avg(if(cancelled, 100, 0)) as cancellation_rate"
)
STAGED_BUSY_ROUTES = """
select origin_airport, destination_airport, count(*) as flights from staged_flights group by all having flights > 50
"""
STAGED_ORIGINS_BY_SIZE = (
    "select origin_airport, count(*) as flights from staged_flights group by all"
)
STAGED_MONTHS = (
    "select year, month, airline, count(*) as flights from staged_flights group by all"
)

ALL_STAGED_FLIGHTS = APPENDED_FLIGHTS = "select * from staged_flights"
UNITED_YEARS = "select * from staged_flights"
FLIGHTS_OF_YEARS = (
    "select * from staged_flights where source_year in (2015, 2022, 2023)"
)
CHECKED_TABLE_SIZES = _row_counts_query(
    "feed_flights", "feed_airlines", "feed_airports", *_STAGING_TABLES, "fact_flight"
)
ADOPTED_STAGING = _row_counts_query(*_STAGING_TABLES, by="source_year")
ADOPTED_WAREHOUSE = PUBLISHED_STAR_SIZES = _row_counts_query(*_WAREHOUSE_TABLES)
SIZES_AROUND_RESET = f"select table_name, row_count as rows_before, 0::bigint as rows_after from ({ADOPTED_WAREHOUSE})"
STORED_LOOKUPS = f"""
select 'staged_' || feed as table_name, source_year, rows_stored as row_count from ({STAGE_LOOKUP_FEEDS})
where rows_stored > 0
union all
select 'covered_flights', source_year, count(*) from (
    with {FEED_CTES} from flights where known and source_year not in (select source_year from lookups where bad)
) group by source_year
"""
FACTS_IN_KEY_ORDER = "select * from fact_flight"
LOADED_DIMENSION_SIZES = _row_counts_query(
    dim_date=warehouse.LOAD_DIM_DATE,
    dim_airline=warehouse.LOAD_DIM_AIRLINE,
    dim_airport=warehouse.LOAD_DIM_AIRPORT,
)
LOAD_LOG = (
    f"with {warehouse.build_load_ctes([2015, 2022, 2023], stored=True)} from report"
)
