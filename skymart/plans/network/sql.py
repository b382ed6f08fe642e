"""DuckDB SQL equivalents of the network queries that can be expressed as recursive CTEs."""

from skymart.plans.sql import FACTS_CTE, DEPARTURE_TIMESTAMP

_JOURNEYS_CTE = f"{FACTS_CTE}, journeys as (select * from facts where not cancelled_flag and origin_code != dest_code)"

AIRLINE_NETWORK_COMPONENTS = f"""
with recursive {_JOURNEYS_CTE}, links as (
    select distinct airline_code, unnest([origin_code, dest_code]) as here, unnest([dest_code, origin_code]) as there
    from journeys where airline_code is not null
), linked as (
    select airline_code, here as airport_code, here as other from links
    union
    select r.airline_code, airport_code, there
    from linked r join links l on l.airline_code = r.airline_code and l.here = r.other
)
select airline_code, airport_code, min(other) as component, count(*) as component_size from linked group by all
"""

AIRPORT_SHORTEST_PATHS = f"""
with recursive {_JOURNEYS_CTE}, routes as (
    select origin_code, dest_code, min(distance)::bigint as miles from journeys where distance > 0 group by all
), paths (origin_code, dest_code, fewest_legs, shortest_distance) using key (origin_code, dest_code) as (
    select origin_code, dest_code, 1, miles from routes
    union all
    select p.origin_code, r.dest_code, least(min(p.fewest_legs) + 1, min(best.fewest_legs)),
        min(p.shortest_distance + r.miles)
    from paths p join routes r on r.origin_code = p.dest_code and r.dest_code != p.origin_code
    left join recurring.paths best on best.origin_code = p.origin_code and best.dest_code = r.dest_code
    where best.origin_code is null or p.shortest_distance + r.miles < best.shortest_distance
    group by p.origin_code, r.dest_code
)
select * from paths
"""

EARLIEST_REACH_FROM_HUB = f"""
with recursive {_JOURNEYS_CTE}, timetable as (
    select source_year, origin_code, dest_code, {DEPARTURE_TIMESTAMP} as moment from journeys where timed and flight_date is not null
), hubs as (
    select source_year, origin_code as hub_code from timetable group by source_year, origin_code
    qualify row_number() over (partition by source_year order by count(*) desc, origin_code) = 1
), reached (source_year, airport_code, moment) using key (source_year, airport_code) as (
    select source_year, dest_code, min(moment) from timetable join hubs using (source_year)
    where origin_code = hub_code group by all
    union all
    select t.source_year, t.dest_code, min(t.moment)
    from reached r join timetable t
        on t.source_year = r.source_year and t.origin_code = r.airport_code and t.moment >= r.moment + interval 3 hours
    left join recurring.reached best on best.source_year = t.source_year and best.airport_code = t.dest_code
    where best.moment is null or t.moment < best.moment group by t.source_year, t.dest_code
)
select source_year, airport_code, hub_code, moment::date as reach_date, strftime(moment, '%H:%M:%S') as reach_time
from reached join hubs using (source_year) where airport_code != hub_code
"""
