"""DuckDB reference queries for the expected output of each streaming job once all rows have been processed."""

from skymart.plans.sql import DATE_KEY, DEPARTURES_CTE, FACTS_CTE, integer_mean
from skymart.plans.staging.sql import FEED_CTES, FLIGHT_COLUMNS
from skymart.plans.warehouse.sql import RESOLVABLE_AFTER_REPLAY

STREAM_STAGE_FLIGHTS = f"""
with {FEED_CTES}
select source_year, row_id,
    case when not known then 'unknown_code' when misfits != '' then 'bad_value' else 'staged' end as outcome,
    case when known and misfits = '' then departure_time end as departure_time
from typed
"""

STREAM_FACT_LOAD = f"""
select {DATE_KEY} as date_key, origin_airport as origin_code, count(*) as flights,
    count(*) filter (cancelled) as cancelled, sum(departure_delay)::bigint as total_departure_delay,
    1::bigint as date_members
from staged_flights where {RESOLVABLE_AFTER_REPLAY} group by 1, 2
"""

STREAM_DROP_RESENT_FLIGHTS = f"""
with checked as (
    select *, tail_number is null or departure_time is null
        or row_number() over (partition by source_year, {FLIGHT_COLUMNS}) = 1 as passes
    from staged_flights
)
select source_year, airline, origin_airport, count(*) as received, count(*) filter (passes) as passed,
    (sum(distance) filter (passes))::bigint as passed_distance
from checked group by all
"""

STREAM_AIRLINE_MONTHLY_REPORT = f"""
with {FACTS_CTE}
select airline, year, month, count(*) as total_flights, {integer_mean("arrival_delay")} as avg_arrival_delay,
    {integer_mean("departure_delay")} as avg_departure_delay,
    case when count(*) > 100 then 100.0::double * count(*) filter (cancelled_flag) / count(*) end as cancellation_rate
from facts where airline_code is not null and year is not null group by all
"""

STREAM_HOURLY_DEPARTURES = f"""
with {DEPARTURES_CTE}
select origin_airport, flight_date, hour(moment)::int as departure_hour, count(*) as departures,
    count(*) filter (departure_delay >= 15) as late_departures, max(departure_delay) as max_delay
from departures where origin_airport is not null group by all
"""

STREAM_CANCELLATION_ALERTS = f"""
with {FACTS_CTE}, windows as (
    select dest_state, window_start, count(*) as flights, count(*) filter (cancelled_flag) as cancelled
    from (select *, flight_date - unnest([0, 1, 2]) as window_start from facts)
    where dest_code is not null and flight_date is not null group by all
)
select *, 100.0::double * cancelled / flights as cancellation_rate
from windows where cancelled >= 2 and cancelled * 20 >= flights
"""

STREAM_AIRCRAFT_STATUS = f"""
with {DEPARTURES_CTE}
select tail_number, flight_date as last_date, departure_time[:8] as last_time, airline,
    destination_airport as last_airport, arrival_delay as last_arrival_delay,
    count(*) over (partition by tail_number) as flights
from departures where tail_number is not null
qualify row_number() over (partition by tail_number order by moment desc, source_year desc, flight_id desc) = 1
"""

STREAM_AIRCRAFT_DUTY_PERIODS = f"""
with {DEPARTURES_CTE}, gaps as (
    select *, date_diff('second', lag(moment) over (partition by tail_number order by moment), moment) as gap
    from departures where tail_number is not null
), numbered as (
    select *, count(*) filter (gap > 21600) over (partition by tail_number order by moment) as period from gaps
)
select tail_number, min(flight_date) as start_date, strftime(min(moment), '%H:%M:%S') as start_time,
    date_diff('second', min(moment), max(moment)) as span_seconds, count(*) as flights,
    sum(distance)::bigint as total_distance
from numbered group by tail_number, period
"""
