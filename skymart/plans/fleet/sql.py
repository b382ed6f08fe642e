"""DuckDB reference SQL for the fleet queries."""

from skymart.plans.sql import DEPARTURES_CTE

_LEGS_CTE = f"""{DEPARTURES_CTE}, legs as (
    select *, row_number() over (partition by tail_number order by moment) as leg_no from (
        from departures where tail_number is not null
        qualify row_number() over (partition by tail_number, moment order by source_year, flight_id) = 1
    )
)"""

AIRCRAFT_ROTATIONS = f"""
with {_LEGS_CTE}
select l.tail_number, l.leg_no, l.source_year, l.flight_id, l.origin_airport,
    p.destination_airport as previous_destination, date_diff('second', p.moment, l.moment) as gap_seconds,
    l.origin_airport = p.destination_airport as connected
from legs l left join legs p on p.tail_number = l.tail_number and p.leg_no = l.leg_no - 1
"""

AIRCRAFT_UTILIZATION = f"""
with {_LEGS_CTE}
select tail_number, year, month, count(*) as legs, count(distinct flight_date)::int as active_days,
    max(day_legs) as busiest_day_legs,
    len(list_distinct(list(origin_airport) || list(destination_airport))) as airports,
    sum(distance)::bigint as total_distance
from (select *, count(*) over (partition by tail_number, flight_date) as day_legs from legs) group by all
"""

DELAY_PROPAGATION = f"""
with {_LEGS_CTE}, turns as (
    select l.airline, p.arrival_delay as inbound, l.departure_delay as outbound
    from legs l join legs p on p.tail_number = l.tail_number and p.leg_no = l.leg_no - 1
        and p.flight_date = l.flight_date and p.destination_airport = l.origin_airport
)
select airline, count(*) as turns, count(*) filter (inbound >= 15) as late_inbound,
    count(*) filter (inbound >= 15 and outbound >= 15) as passed_on,
    case when min(inbound) < max(inbound) and min(outbound) < max(outbound) then corr(inbound, outbound) end
        as correlation
from turns where airline is not null and inbound is not null and outbound is not null group by all
"""

DELAY_CHAINS = f"""
with {_LEGS_CTE}, late as (
    select *, leg_no - row_number() over (partition by tail_number order by moment) as run
    from legs where arrival_delay >= 15
)
select tail_number, flight_date, min(departure_time[:8]) as start_time,
    first(origin_airport order by moment) as root_airport, count(*) as legs,
    sum(arrival_delay)::bigint as delay_minutes, max(arrival_delay) as worst_delay
from late group by tail_number, flight_date, run having count(*) >= 2
"""
