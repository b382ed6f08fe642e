"""SQL fragments shared by the plain DuckDB versions of the queries. ``*_CTE`` constants go in ``WITH`` clauses."""

CALENDAR_DATE = (
    "case when year between 1 and 9999 then try(make_date(year, month, day)) end"
)
USABLE_DATE = "coalesce(year between 0 and 9999 and month between 0 and 99 and day between 0 and 99, false)"
DATE_KEY = "year::bigint * 10000 + month::bigint * 100 + day"

VALID_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIME_FORMAT_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
FRACTIONAL_SECONDS_PATTERN = r"(\.[0-9]{1,7})?"
TIME_MS = f"""case when regexp_full_match(departure_time, '{VALID_TIME_PATTERN}{FRACTIONAL_SECONDS_PATTERN}')
    then departure_time[:8] || '.' || (departure_time[10:] || '000')[:3] end"""
DEPARTURE_TIMESTAMP = "(flight_date + try_cast(departure_time[:8] as time))"


def integer_mean(column: str) -> str:
    return f"(sum({column}) // count({column}))::int"


# All facts with their dimension attributes. A code or the year is null if and only if its dimension row is missing.
FACTS_CTE = rf"""facts as (
    select f.*, year, month, day, {CALENDAR_DATE} as flight_date,
        a.iata_code as airline_code, a.airline,
        o.iata_code as origin_code, o.airport as origin, o.city as origin_city, o.state as origin_state,
        d.iata_code as dest_code, d.airport as destination, d.city as dest_city, d.state as dest_state,
        regexp_full_match(departure_time, '{VALID_TIME_PATTERN}\.[0-9]{{3}}') as timed
    from fact_flight f
    left join dim_date t on t.date_key = f.date_key
    left join dim_airline a on a.airline_key = f.airline_key
    left join dim_airport o on o.airport_key = f.origin_airport_key
    left join dim_airport d on d.airport_key = f.dest_airport_key
)"""

DEPARTURES_CTE = f"""departures as (
    select *, {DEPARTURE_TIMESTAMP} as moment
    from (select *, {CALENDAR_DATE} as flight_date from staged_flights)
    where cancelled is not true and flight_date is not null and regexp_full_match(departure_time, '{VALID_TIME_PATTERN}{FRACTIONAL_SECONDS_PATTERN}')
)"""
