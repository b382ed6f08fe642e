"""The warehouse loads and audits in plain DuckDB SQL."""

from skymart.plans.sql import (
    VALID_TIME_PATTERN,
    DATE_KEY,
    FACTS_CTE,
    FRACTIONAL_SECONDS_PATTERN,
    CALENDAR_DATE,
    TIME_MS,
    USABLE_DATE,
    integer_mean,
)
from skymart.plans.staging.sql import FEED_CTES


def build_load_ctes(years: list[int], stored: bool) -> str:
    """Build CTEs that model a load of ``years``, giving the step at which each dimension member and fact is inserted.

    The load starts from the existing warehouse if ``stored`` is true, and from an empty one otherwise.
    """

    def build_first_seen_cte(
        name: str, staged_key: str, staged_table: str, dim_table: str, dim_key: str
    ) -> str:
        return f"""{name} as (
            select code, min(step) as step from (
                select {staged_key} as code, step from {staged_table} join steps using (source_year)
                union all select {dim_key}, 0 from {dim_table} where {stored}
            ) group by code
        )"""

    return f"""steps as (select unnest({years}) as source_year, unnest(range(1, {len(years) + 1}))::int as step),
    dated as (select *, {DATE_KEY} as date_key from staged_flights where {USABLE_DATE}),
    {build_first_seen_cte("dates", "date_key", "dated", "dim_date", "date_key")},
    {build_first_seen_cte("airlines", "iata_code", "staged_airlines", "dim_airline", "iata_code")},
    {build_first_seen_cte("airports", "iata_code", "staged_airports", "dim_airport", "iata_code")},
    loaded as (
        select f.*, s.step from dated f join steps s using (source_year)
        join airlines a on a.code = f.airline and a.step <= s.step
        join airports o on o.code = f.origin_airport and o.step <= s.step
        join airports d on d.code = f.destination_airport and d.step <= s.step
    ), report as (
        select step, source_year,
            if(source_year in (select source_year from staged_flights union select source_year from staged_airlines
                union select source_year from staged_airports), 'loaded', 'missing') as status,
            (select count(*) from staged_flights f where f.source_year = s.source_year) as flights_read,
            (select count(*) from dates m where m.step = s.step) as new_dates,
            (select count(*) from airlines m where m.step = s.step) as new_airlines,
            (select count(*) from airports m where m.step = s.step) as new_airports,
            (select count(*) from loaded f where f.step = s.step) as facts_inserted,
            (select count(*) from staged_flights f anti join loaded using (source_year, flight_id)
                where f.source_year = s.source_year) as facts_skipped,
            (select count(*) from loaded f where f.step <= s.step)
                + (select count(*) from fact_flight where {stored}) as total_facts
        from steps s
    )"""


_FACT_VALUES = f"""distance, arrival_delay, departure_delay, cancelled is true as cancelled_flag,
    {TIME_MS} as departure_time, cancellation_reason as cancel_reason"""

LOAD_WAREHOUSE = f"""
with {build_load_ctes([2015, 2022, 2023], stored=True)}
select (select coalesce(max(flight_id), 0) from fact_flight) + row_number() over (order by step, flight_id)
        as flight_id,
    source_year, date_key, airline as airline_code, origin_airport as origin_code, destination_airport as dest_code,
    {_FACT_VALUES}
from loaded
"""

REBUILD_WAREHOUSE = f"""
with {build_load_ctes([2015, 2022, 2023], stored=False)}
select * exclude (step, status), sum(new_airlines) over (order by step)::bigint as max_airline_key,
    sum(new_airports) over (order by step)::bigint as max_airport_key
from report
"""

LOAD_LISTED_YEARS = f"with {build_load_ctes([2023, 2019, 2015], stored=True)} select * exclude (new_dates) from report"

RESUME_WAREHOUSE_LOAD = f"""
with {build_load_ctes([2015, 2022, 2023], stored=False)}
select source_year, date_key, airline as airline_code, count(*) as flights, count(*) as distinct_ids,
    count(*) filter (cancelled) as cancelled, sum(distance)::bigint as total_distance
from loaded group by all
"""

REPLACE_SOURCE_YEAR = f"""
with {build_load_ctes([2022], stored=True)}
select source_year, date_key, count(*) as flights, count(*) filter (cancelled_flag) as cancelled,
    sum(distance)::bigint as total_distance
from (
    select source_year, date_key, cancelled_flag, distance from fact_flight where source_year != 2022
    union all select source_year, date_key, cancelled, distance from loaded
) group by all
"""

STAGED_DATES = f"""
select {DATE_KEY} as date_key, year, month, day, min(source_year) as added_by_year
from staged_flights where {USABLE_DATE} group by all
"""

UNSEEN_DATES = f"select * from ({STAGED_DATES}) anti join dim_date using (date_key)"

LOAD_DIM_DATE = f"select date_key, year, month, day, null::int as added_by_year from dim_date union all {UNSEEN_DATES}"


def _load_dimension_query(dimension: str, attributes: str) -> str:
    return f"""
    select iata_code, {dimension}_key, {attributes}, null::int as added_by_year from dim_{dimension}
    union all
    select iata_code,
        (select coalesce(max({dimension}_key), 0) from dim_{dimension}) + row_number() over (order by source_year, iata_code),
        {attributes}, source_year
    from (from staged_{dimension}s qualify source_year = min(source_year) over (partition by iata_code))
    anti join dim_{dimension} using (iata_code)
    """


LOAD_DIM_AIRLINE = _load_dimension_query("airline", "airline")
LOAD_DIM_AIRPORT = _load_dimension_query("airport", "airport, city, state")

UPSERT_DIM_AIRPORT = """
with offers as (from staged_airports qualify source_year = max(source_year) over (partition by iata_code)),
merged as (
    select iata_code, airport_key, o.airport, o.city, o.state, nullif(concat_ws(',',
        case when o.airport is distinct from s.airport then 'airport' end,
        case when o.city is distinct from s.city then 'city' end,
        case when o.state is distinct from s.state then 'state' end), '') as changed_columns
    from dim_airport s join offers o using (iata_code)
    union all
    select iata_code, airport_key, airport, city, state, null from dim_airport anti join offers using (iata_code)
)
select iata_code, airport_key, airport, city, state, if(changed_columns is null, 'unchanged', 'updated') as outcome,
    changed_columns
from merged
union all
select iata_code,
    (select coalesce(max(airport_key), 0) from dim_airport) + row_number() over (order by source_year, iata_code),
    airport, city, state, 'inserted', null
from offers anti join dim_airport using (iata_code)
"""

AIRPORT_HISTORY = """
with changes as (
    from staged_airports
    qualify [airport, city, state] is distinct from lag([airport, city, state])
        over (partition by iata_code order by source_year)
)
select iata_code, row_number() over years::int as version_no, airport, city, state, source_year as from_year,
    lead(source_year) over years as until_year
from changes window years as (partition by iata_code order by source_year)
"""

# Staged flights with their foreign keys to the existing dimensions. Unresolved keys are null.
KEYED_CTE = f"""keyed as (
    select f.*, case when {USABLE_DATE} then {DATE_KEY} end as date_key,
        (select min(airline_key) from dim_airline where iata_code = f.airline) as airline_key,
        (select min(airport_key) from dim_airport where iata_code = f.origin_airport) as origin_airport_key,
        (select min(airport_key) from dim_airport where iata_code = f.destination_airport) as dest_airport_key
    from staged_flights f
)"""
ALL_KEYS_RESOLVED = (
    "(date_key + airline_key + origin_airport_key + dest_airport_key is not null)"
)
REJECT_FLAGS = """date_key is null as bad_date, airline_key is null as unknown_airline,
    origin_airport_key is null as unknown_origin, dest_airport_key is null as unknown_dest"""

LOAD_FACTS = f"""
with {KEYED_CTE}
select source_year, flight_id as staged_id, date_key, airline_key, origin_airport_key, dest_airport_key, {_FACT_VALUES}
from keyed where {ALL_KEYS_RESOLVED}
"""

FACT_KEY_REJECTS = f"""
with {KEYED_CTE}
select source_year, flight_id, airline, origin_airport, destination_airport, {REJECT_FLAGS}
from keyed where not {ALL_KEYS_RESOLVED}
"""

# Whether a staged flight's keys resolve once the dimensions contain the codes of every staged year.
RESOLVABLE_AFTER_REPLAY = f"""coalesce({USABLE_DATE}
    and airline in (select iata_code from dim_airline union select iata_code from staged_airlines)
    and origin_airport in (select iata_code from dim_airport union select iata_code from staged_airports)
    and destination_airport in (select iata_code from dim_airport union select iata_code from staged_airports),
    false)"""

REPLAY_SKIPPED_FACTS = f"""
with {KEYED_CTE}
select source_year, airline, count(*) filter (at_once) as loaded_first,
    count(*) filter (eventually and not at_once) as recovered, count(*) filter (not eventually) as still_skipped
from (select *, {ALL_KEYS_RESOLVED} as at_once, {RESOLVABLE_AFTER_REPLAY} as eventually from keyed) group by all
"""

REFRESH_MONTHLY_SUMMARY = f"""
with {FACTS_CTE}, everything as (
    select airline_code, year, month, cancelled_flag, arrival_delay, false as is_new
    from facts where airline_code is not null and year is not null
    union all
    select f.airline, year, month, cancelled, arrival_delay, true from staged_flights f
    join staged_airlines a on a.source_year = f.source_year and a.iata_code = f.airline
    join staged_airports o on o.source_year = f.source_year and o.iata_code = f.origin_airport
    join staged_airports d on d.source_year = f.source_year and d.iata_code = f.destination_airport
    where {USABLE_DATE}
)
select airline_code, year, month, count(*) as flights, count(*) filter (is_new) as new_flights,
    count(*) filter (cancelled_flag) as cancelled, {integer_mean("arrival_delay")} as avg_arrival_delay
from everything group by all
"""

_CHECKS = {
    "orphan_date": ("facts", "year is null"),
    "orphan_airline": ("facts", "airline_code is null"),
    "orphan_origin": ("facts", "origin_code is null"),
    "orphan_dest": ("facts", "dest_code is null"),
    "year_mismatch": ("facts", "year != source_year"),
    "same_airport": ("facts", "origin_airport_key = dest_airport_key"),
    "cancelled_but_arrived": ("facts", "cancelled_flag and arrival_delay is not null"),
    "reason_not_cancelled": (
        "facts",
        "not cancelled_flag and cancel_reason is not null",
    ),
    "nonpositive_distance": ("facts", "distance <= 0"),
    "unused_date": ("dim_date", "date_key not in (select date_key from facts)"),
    "unused_airline": (
        "dim_airline",
        "airline_key not in (select airline_key from facts)",
    ),
    "unused_airport": (
        "dim_airport",
        "airport_key not in (select unnest([origin_airport_key, dest_airport_key]) from facts)",
    ),
    "impossible_date": ("dim_date", f"({CALENDAR_DATE}) is null"),
}
WAREHOUSE_INTEGRITY_AUDIT = f"with {FACTS_CTE} " + " union all ".join(
    f"select '{name}' as check_name, count(*) as rows_checked, count(*) filter ({predicate}) as violations from {table}"
    for name, (table, predicate) in _CHECKS.items()
)

REPEATED_FACT_BATCHES = """
with traced as (
    select flight_id, row_number() over (order by flight_id) as place,
        min(flight_id) over (partition by date_key, airline_key, origin_airport_key, dest_airport_key, distance,
            arrival_delay, departure_delay, cancelled_flag, departure_time, cancel_reason, source_year) as original_id
    from fact_flight
), repeats as (
    select *, place - row_number() over (order by flight_id) as run from traced where original_id < flight_id
)
select min(flight_id) as first_flight_id, max(flight_id) as last_flight_id, count(*) as facts,
    arg_min(original_id, flight_id) as first_original_id
from repeats group by run having count(*) >= 3
"""

RECONCILE_STAGING_WITH_WAREHOUSE = f"""
with wanted as (select * exclude (source_year, staged_id), source_year from ({LOAD_FACTS})),
held as (select * exclude (flight_id) from fact_flight)
select source_year, date_key, count(*) filter (side = 1) as expected, count(*) filter (side = 2) as stored,
    count(*) filter (side = 3) as missing, count(*) filter (side = 4) as surplus
from (
    select 1 as side, * from wanted
    union all select 2, * from held
    union all select 3, * from (from wanted except all from held)
    union all select 4, * from (from held except all from wanted)
) group by all
"""

_CONTROL_TOTALS = """min(flight_id) as first_flight_id, max(flight_id) as last_flight_id,
    sum(distance)::bigint as total_distance"""

LAYOUT_FACT_TABLE = f"""
select source_year, date_key, airline_key, count(*) as flights, {_CONTROL_TOTALS}, 0::bigint as out_of_order
from fact_flight group by source_year, date_key, airline_key
"""

DATABASE_PUBLISH_FACTS = f"""
select date_key, cancel_reason, count(*) as flights, count(*) filter (cancelled_flag) as cancelled, {_CONTROL_TOTALS},
    sum(arrival_delay)::bigint as total_arrival_delay
from fact_flight group by all
"""


def _guarded_load_ctes(step: int, year: int) -> str:
    """Build the CTEs for one year's load step: its new codes, the codes stored after it, and its report row."""

    def code_exists_sql(feed: str, code_col: str) -> str:
        return (
            f"{code_col} in (select iata_code from stored{step} where feed = '{feed}')"
        )

    return f"""new{step} as materialized (
        select feed, iata_code, count(distinct [name, city, state]) > 1 as conflict
        from lookups anti join stored{step - 1} using (feed, iata_code)
        where source_year = {year} and iata_code is not null group by all
    ), added{step} as (select feed, iata_code from new{step} where not exists (from new{step} where conflict)),
    stored{step} as materialized (from stored{step - 1} union all from added{step}),
    report{step} as (
        select {year} as source_year, if(exists (from new{step} where conflict), 'failed', 'loaded') as status,
            (select count(*) from new{step} where conflict) as conflicting_codes,
            (select count(*) from added{step} where feed = 'airlines') as new_airlines,
            (select count(*) from added{step} where feed = 'airports') as new_airports,
            count(*) as flights_read, count(*) filter (inserted) as facts_inserted,
            count(*) filter (untimed) as invalid_times,
            coalesce(array_to_string(min(flight_id, 10) filter (untimed), ','), '') as sample_ids
        from (
            select flight_id, regexp_full_match(departure_time, '{VALID_TIME_PATTERN}{FRACTIONAL_SECONDS_PATTERN}') is not true as untimed,
                not exists (from new{step} where conflict) and {USABLE_DATE} and {code_exists_sql("airlines", "airline")}
                and {code_exists_sql("airports", "origin_airport")} and {code_exists_sql("airports", "destination_airport")} as inserted
            from staged_flights where source_year = {year}
        )
    )"""


GUARDED_WAREHOUSE_LOAD = f"""
with {FEED_CTES}, stored0 as (select feed, iata_code from lookups where false),
{", ".join(_guarded_load_ctes(step, year) for step, year in enumerate((2024, 2023, 2022, 2021, 2015), 1))}
{" union all ".join(f"from report{step}" for step in range(1, 6))}
"""

MERGE_DUPLICATE_AIRPORTS = """
with survivors as (
    select m.airport_key, coalesce(min(s.airport_key), m.airport_key) as final_key,
        coalesce(arg_min(s.iata_code, s.airport_key), m.iata_code) as code
    from dim_airport m left join dim_airport s using (airport, city, state) group by m.airport_key, m.iata_code
)
select flight_id, coalesce(o.final_key, f.origin_airport_key) as origin_airport_key,
    coalesce(d.final_key, f.dest_airport_key) as dest_airport_key, o.code as origin_code, d.code as dest_code,
    (o.final_key != o.airport_key or d.final_key != d.airport_key) is true as rekeyed
from fact_flight f
left join survivors o on o.airport_key = f.origin_airport_key
left join survivors d on d.airport_key = f.dest_airport_key
"""

REPAIR_FACT_DISTANCES = """
with facts as (select *, list_sort([origin_airport_key, dest_airport_key]) as market from fact_flight),
markets as (
    select market, list(distance order by distance)[(count(*) + 1) // 2] as usual
    from facts where distance > 0 and market[1] != market[2] group by market having count(*) >= 3
)
select flight_id,
    case when distance is null then 'missing' when distance <= 0 then 'nonpositive'
        when abs(distance::bigint - usual) * 10 > usual then 'implausible' end as fault,
    distance as old_distance, coalesce(usual, distance) as new_distance, usual is not null as repaired
from facts left join markets using (market) where fault is not null
"""
