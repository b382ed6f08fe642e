"""DuckDB SQL equivalents of the reports."""

from skymart.plans.sql import FACTS_CTE, DEPARTURE_TIMESTAMP, integer_mean

_CANCELLATION_RATE = (
    "100.0::double * count(*) filter (cancelled_flag) / count(*) as cancellation_rate"
)
_CANCELLED_COUNT = "count(*) filter (cancelled_flag)"
_HAS_ROUTE = "origin_code is not null and dest_code is not null"
_HAS_AIRLINE_AND_DATE = "airline_code is not null and year is not null"
_ARRIVED = "not cancelled_flag and arrival_delay is not null"

ROUTE_DELAYS = f"""
with {FACTS_CTE}
select origin, origin_state, destination, dest_state as destination_state, count(*) as flights,
    {integer_mean("arrival_delay")} as avg_arrival_delay
from facts where {_HAS_ROUTE} group by all having count(*) > 50
"""

ROUTE_AVG_DELAY = f"select * exclude (flights) from ({ROUTE_DELAYS})"

AIRPORT_ROLE_DELAY = f"""
with visits as (
    select origin_airport_key as airport_key, 'Origin' as airport_role, departure_delay as delay from fact_flight
    union all
    select dest_airport_key, 'Destination', arrival_delay from fact_flight
)
select airport as airport_name, state, airport_role, {integer_mean("delay")} as avg_delay, count(*) as num_flights
from visits join dim_airport using (airport_key) group by all having count(*) > 50
"""

ROUTE_TOTAL_DISTANCE = f"""
with {FACTS_CTE}
select origin, destination, sum(distance)::bigint as total_distance from facts where {_HAS_ROUTE} group by all
"""

ROUTE_CANCELLATION_RATE = f"""
with {FACTS_CTE}
select origin, destination, {_CANCELLATION_RATE} from facts where {_HAS_ROUTE} group by all having count(*) > 50
"""

AIRLINE_MONTHLY_DELAY = f"""
with {FACTS_CTE}
select airline, year, month, {integer_mean("arrival_delay")} as avg_arrival_delay,
    {integer_mean("departure_delay")} as avg_departure_delay
from facts where {_HAS_AIRLINE_AND_DATE} group by all
"""

AIRLINE_MONTHLY_FLIGHTS = f"""
with {FACTS_CTE}
select airline, year, month, count(*) as total_flights from facts where {_HAS_AIRLINE_AND_DATE} group by all
"""

AIRLINE_MONTHLY_CANCELLATION_RATE = f"""
with {FACTS_CTE}
select airline, year, month, {_CANCELLATION_RATE} from facts where {_HAS_AIRLINE_AND_DATE} group by all having count(*) > 100
"""

DEST_STATE_CANCELLATION_RATE = f"""
with {FACTS_CTE}
select dest_state, {_CANCELLATION_RATE} from facts where dest_code is not null group by all having count(*) > 50
"""

DAY_OF_MONTH_CANCELLATIONS = f"""
with {FACTS_CTE}
select day, {_CANCELLED_COUNT} as daily_cancellations from facts where day is not null group by all
"""

_STANDARD_REPORT_QUERIES = {
    "route_avg_delay": ROUTE_AVG_DELAY,
    "airport_role_delay": AIRPORT_ROLE_DELAY,
    "route_total_distance": ROUTE_TOTAL_DISTANCE,
    "route_cancellation_rate": ROUTE_CANCELLATION_RATE,
    "airline_monthly_delay": AIRLINE_MONTHLY_DELAY,
    "airline_monthly_flights": AIRLINE_MONTHLY_FLIGHTS,
    "airline_monthly_cancellation_rate": AIRLINE_MONTHLY_CANCELLATION_RATE,
    "dest_state_cancellation_rate": DEST_STATE_CANCELLATION_RATE,
    "day_of_month_cancellations": DAY_OF_MONTH_CANCELLATIONS,
}
PUBLISH_REPORTS = " union all ".join(
    f"select '{name}' as report, count(*) as row_count from ({query})"
    for name, query in _STANDARD_REPORT_QUERIES.items()
)

AIRLINE_ON_TIME_RANKING = f"""
with {FACTS_CTE}, months as (
    select year, month, airline_code, count(*) as flights,
        count(*) filter (not cancelled_flag and arrival_delay < 15) as on_time,
        count(*) filter (not cancelled_flag and arrival_delay >= 15) as late,
        count(*) filter (not cancelled_flag and arrival_delay is null) as unreported,
        {_CANCELLED_COUNT} as cancelled
    from facts where {_HAS_AIRLINE_AND_DATE} group by all
)
select *, 100.0::double * on_time / flights as on_time_rate,
    (select count(*) + 1 from months other
     where other.year = m.year and other.month = m.month
        and other.on_time * m.flights > m.on_time * other.flights)::int as month_rank
from months m
"""

CANCELLATION_REASON_MIX = f"""
with {FACTS_CTE}, reasons as (
    select airline_code, year,
        coalesce(nullif(translate(trim(cancel_reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            ''), 'unknown') as reason,
        count(*) as cancellations
    from facts where cancelled_flag and {_HAS_AIRLINE_AND_DATE} group by all
)
select *, 100.0::double * cancellations / sum(cancellations) over (partition by airline_code, year) as share
from reasons
"""

WORST_ROUTES_PER_AIRLINE = f"""
with {FACTS_CTE}, routes as (
    select airline_code, year, origin_code, dest_code, count(*) as delayed_flights,
        sum(arrival_delay)::bigint as delay_minutes
    from facts where not cancelled_flag and arrival_delay > 0 and {_HAS_ROUTE} and {_HAS_AIRLINE_AND_DATE} group by all
)
select airline_code, year,
    row_number() over (partition by airline_code, year order by delay_minutes desc, origin_code, dest_code)::int
        as place,
    origin_code, dest_code, delayed_flights, delay_minutes,
    100.0::double * delay_minutes / sum(delay_minutes) over (partition by airline_code, year) as share
from routes qualify place <= 5
"""

YEAR_OVER_YEAR_TRAFFIC = f"""
with {FACTS_CTE}, months as (
    select airline_code, year, month, count(*) as flights, avg(arrival_delay) as mean_arrival_delay
    from facts where {_HAS_AIRLINE_AND_DATE} group by all
)
select m.*, p.flights as prior_flights, p.mean_arrival_delay as prior_mean_arrival_delay,
    100.0::double * (m.flights - p.flights) / p.flights as flights_change
from months m left join months p on p.airline_code = m.airline_code and p.month = m.month and p.year = m.year - 1
"""

AIRLINE_DELAY_VS_RIVALS = f"""
with {FACTS_CTE}, arrivals as (select * from facts where {_ARRIVED} and {_HAS_AIRLINE_AND_DATE}),
compared as (
    select own.flight_id, own.airline_code, year, own.arrival_delay, avg(rival.arrival_delay) as benchmark
    from arrivals own join arrivals rival using (origin_airport_key, dest_airport_key, year, month)
    where rival.airline_code != own.airline_code group by all
)
select airline_code, year, count(*) as compared_flights, count(*) filter (arrival_delay < benchmark) as better_flights,
    avg(arrival_delay) as own_mean_delay, avg(benchmark) as rival_mean_delay
from compared group by all
"""

DEPARTURE_HOUR_PROFILE = f"""
with {FACTS_CTE}
select origin_code, isodow(flight_date)::int as weekday, hour({DEPARTURE_TIMESTAMP})::int as departure_hour, count(*) as departures,
    count(*) filter (departure_delay >= 15) as late_departures, avg(departure_delay) as mean_departure_delay
from facts where not cancelled_flag and timed and origin_code is not null and flight_date is not null group by all
"""

ROLLING_AIRPORT_DELAY = f"""
with {FACTS_CTE}
select distinct origin_code, flight_date, count(*) over (partition by origin_code, flight_date) as flights,
    count(*) over week as week_flights, {_CANCELLED_COUNT} over week as week_cancelled,
    avg(departure_delay) over week as week_mean_delay
from facts where origin_code is not null and flight_date is not null
window week as (partition by origin_code order by flight_date range interval 6 days preceding)
"""

AIRPORT_DISRUPTION_SPELLS = f"""
with {FACTS_CTE}, bad_days as (
    select origin_code, flight_date, count(*) as flights,
        count(*) filter (cancelled_flag or departure_delay >= 15) as disrupted, {_CANCELLED_COUNT} as cancelled
    from facts where origin_code is not null and flight_date is not null
    group by all having flights >= 5 and 3 * disrupted >= flights
), starts as (
    select origin_code, flight_date as start_date from bad_days b
    where not exists (from bad_days a where a.origin_code = b.origin_code and a.flight_date = b.flight_date - 1)
)
select b.origin_code, start_date, max(flight_date) as end_date, count(*)::int as days, sum(flights)::bigint as flights,
    sum(disrupted)::bigint as disrupted, sum(cancelled)::bigint as cancelled
from bad_days b asof join starts s on s.origin_code = b.origin_code and b.flight_date >= s.start_date group by all
"""

ROUTE_DELAY_PERCENTILES = f"""
with {FACTS_CTE}, routes as (
    select origin_code, dest_code, count(*) as n, list(arrival_delay order by arrival_delay) as delays
    from facts where {_ARRIVED} and {_HAS_ROUTE} group by all having n > 50
)
select origin_code, dest_code, n as flights, delays[(n * 50 + 99) // 100] as p50, delays[(n * 90 + 99) // 100] as p90,
    delays[(n * 99 + 99) // 100] as p99, delays[n] as max_delay
from routes
"""

ROUTE_MARKET_CONCENTRATION = f"""
with {FACTS_CTE}, carriers as (
    select year, least(origin_code, dest_code) as airport_a, greatest(origin_code, dest_code) as airport_b,
        airline_code, count(*) as n
    from facts
    where not cancelled_flag and origin_airport_key != dest_airport_key and {_HAS_ROUTE} and {_HAS_AIRLINE_AND_DATE}
    group by all
), shares as (
    select *, 100.0::double * n / sum(n) over (partition by year, airport_a, airport_b) as share from carriers
)
select year, airport_a, airport_b, sum(n)::bigint as flights, count(*)::int as airlines,
    first(airline_code order by n desc, airline_code) as leader_code, max(share) as leader_share,
    sum(share * share) as concentration
from shares group by all
"""

ROUTE_NETWORK_CHANGES = f"""
with {FACTS_CTE}
select airline_code, origin_code, dest_code, count(*) filter (source_year = 2022) as flights_before,
    count(*) filter (source_year = 2023) as flights_after,
    case when min(source_year) = 2023 then 'opened' when max(source_year) = 2022 then 'closed' else 'kept' end as status
from facts where not cancelled_flag and source_year in (2022, 2023) and airline_code is not null and {_HAS_ROUTE}
group by all
"""

DELAY_CUBE = f"""
with {FACTS_CTE}
select grouping(airline_code, origin_state, year)::int as grouping_level, airline_code, origin_state, year,
    count(*) as flights, {_CANCELLED_COUNT} as cancelled, sum(distance)::bigint as total_distance,
    {integer_mean("arrival_delay")} as avg_arrival_delay
from facts where origin_code is not null and {_HAS_AIRLINE_AND_DATE}
group by cube (airline_code, origin_state, year) having count(*) > 0
"""

AIRPORT_TRAFFIC_ROLLUP = """
with visits as (
    select origin_airport_key as airport_key, true as departs from fact_flight where not cancelled_flag
    union all
    select dest_airport_key, false from fact_flight where not cancelled_flag
), levels as (
    select [state, city, iata_code][:depth] as path, count(*) filter (departs) as departures,
        count(*) filter (not departs) as arrivals, count(*) as traffic
    from (select *, unnest([0, 1, 2, 3]) as depth from visits join dim_airport using (airport_key)) group by all
)
select len(l.path)::int as depth, l.path[1] as state, l.path[2] as city, l.path[3] as airport_code, l.departures,
    l.arrivals, case when len(l.path) > 0 then 100.0::double * l.traffic / parent.traffic end as parent_share
from levels l join levels parent on parent.path is not distinct from array_pop_back(l.path)
"""

FLIGHT_DETAIL_EXPORT = f"""
with {FACTS_CTE}
select flight_id, year, month, day, airline_code, airline, origin_code, origin, origin_city, origin_state, dest_code,
    destination, dest_city, dest_state, distance, arrival_delay, departure_delay, cancelled_flag, departure_time,
    cancel_reason
from facts where {_HAS_ROUTE} and {_HAS_AIRLINE_AND_DATE}
"""

DELAY_OUTLIERS = f"""
with arrivals as (select * from fact_flight where {_ARRIVED}), routes as (
    select origin_airport_key, dest_airport_key,
        list(arrival_delay order by arrival_delay)[(count(*) + 3) // 4]::bigint as q1,
        list(arrival_delay order by arrival_delay)[(3 * count(*) + 3) // 4]::bigint as q3
    from arrivals group by all having count(*) > 50
)
select flight_id, origin_airport_key, dest_airport_key, arrival_delay, q1::int as q1, q3::int as q3,
    if(arrival_delay > q3, 'high', 'low') as side
from arrivals join routes r using (origin_airport_key, dest_airport_key)
where arrival_delay not between r.q1 - 3 * (r.q3 - r.q1) and r.q3 + 3 * (r.q3 - r.q1)
"""

DEPARTURE_CONGESTION = f"""
with {FACTS_CTE}
select flight_id, origin_airport_key, count(*) over recent as recent_departures,
    avg(departure_delay) over recent as recent_mean_delay
from facts where not cancelled_flag and timed and flight_date is not null
window recent as (
    partition by origin_airport_key order by epoch({DEPARTURE_TIMESTAMP})::bigint range between 1800 preceding and 1 preceding
)
"""

CANCELLED_NEXT_SERVICE = f"""
with {FACTS_CTE}
select c.flight_id, c.flight_date, n.flight_id as next_flight_id, (n.flight_date - c.flight_date)::int as wait_days
from (select * from facts where cancelled_flag and flight_date is not null) c
left join (select * from facts where not cancelled_flag) n
    on n.airline_key = c.airline_key and n.origin_airport_key = c.origin_airport_key
    and n.dest_airport_key = c.dest_airport_key and n.flight_date between c.flight_date + 1 and c.flight_date + 7
qualify row_number() over (partition by c.flight_id order by n.flight_date, n.flight_id) = 1
"""
