"""DuckDB SQL equivalents of the staging jobs and feed audits."""

from skymart.plans.sql import (
    VALID_TIME_PATTERN,
    TIME_FORMAT_PATTERN,
    FRACTIONAL_SECONDS_PATTERN,
    TIME_MS,
)
from skymart.schemas import (
    FLIGHT,
    STAGED_AIRLINES,
    STAGED_AIRPORTS,
    STAGED_FLIGHTS,
    Table,
)

_NUMERIC_COLUMNS = (
    "year",
    "month",
    "day",
    "distance",
    "arrival_delay",
    "departure_delay",
)
_MAX_LENGTHS = {
    "airline": 10,
    "tail_number": 20,
    "origin_airport": 10,
    "destination_airport": 10,
    "cancellation_reason": 50,
}
FLIGHT_COLUMNS = ", ".join(FLIGHT.columns)


def _null_if_missing(column: str) -> str:
    return f"case when {column} not in ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') then {column} end"


def _normalize_nulls(*columns: str) -> str:
    return ", ".join(f"{_null_if_missing(column)} as {column}" for column in columns)


def _is_number(column: str) -> str:
    return rf"regexp_full_match({column}, '[+-]?[0-9]+(\.[0-9]+)?')"


def _parse_int(column: str) -> str:
    return f"case when {_is_number(column)} then try_cast(split_part({column}, '.', 1) as int) end"


def _cast_column(column: str) -> str:
    if column in _NUMERIC_COLUMNS:
        return _parse_int(column)
    if column in _MAX_LENGTHS:
        return f"case when length({column}) <= {_MAX_LENGTHS[column]} then {column} end"
    if column == "cancelled":
        return f"case lower(cancelled) when 'true' then true when 'false' then false else {_parse_int(column)} != 0 end"
    return f"case when regexp_full_match({column}, '{VALID_TIME_PATTERN}') then {column} end"


def _exists_in_lookup(lookup_table: str, code_column: str) -> str:
    return f"exists (from {lookup_table} l where l.source_year = f.source_year and l.iata_code = f.{code_column})"


_INVALID_COLUMNS = ", ".join(
    f"case when f.{column} is not null and ({_cast_column(column)}) is null then '{column}' end"
    for column in FLIGHT.columns
    if column != "departure_time"
)

# Shared CTEs that normalize nulls in all three feeds, cast and validate flights, and flag invalid lookup rows.
FEED_CTES = f"""airlines as (select source_year, {_normalize_nulls("iata_code", "airline")} from feed_airlines),
airports as (select source_year, {_normalize_nulls("iata_code", "airport", "city", "state")} from feed_airports),
flights as (
    select *, {_exists_in_lookup("airlines", "airline")} and {_exists_in_lookup("airports", "origin_airport")}
        and {_exists_in_lookup("airports", "destination_airport")} as known
    from (select source_year, row_id, {_normalize_nulls(*FLIGHT.columns)} from feed_flights) f
), typed as (
    select source_year, row_id, known, concat_ws(',', {_INVALID_COLUMNS}) as misfits,
        {", ".join(f"{_cast_column(column)} as {column}" for column in FLIGHT.columns)}
    from flights f
), lookups as (
    select *, coalesce(iata_code is null or count(*) over (partition by feed, source_year, iata_code) > 1
        or length(iata_code) > 10 or length(name) > 100 or length(city) > 50 or length(state) > 50, false) as bad
    from (
        select 'airports' as feed, source_year, iata_code, airport as name, city, state from airports
        union all
        select 'airlines', source_year, iata_code, airline, null, null from airlines
    )
), staged as (
    select * from typed where known and misfits = '' and source_year not in (select source_year from lookups where bad)
)"""

STAGE_LOOKUP_FEEDS = f"""
with {FEED_CTES}, counted as (
    select source_year, feed, count(bad) as rows_read, count(*) filter (bad) as bad_rows
    from (select distinct source_year, unnest(['airlines', 'airports']) as feed from lookups)
    left join lookups using (source_year, feed) group by all
), checked as (
    select *,
        case when feed = 'airports' and source_year in (select source_year from lookups where feed = 'airlines' and bad)
            then 'skipped' when bad_rows > 0 then 'failed' else 'loaded' end as status
    from counted
)
select *, if(status = 'loaded', rows_read, 0) as rows_stored from checked
"""

LOOKUP_KEY_VIOLATIONS = f"""
with {FEED_CTES}, codes as (
    select feed, source_year, iata_code, count(*) as row_count, count(distinct [name, city, state]) as variants
    from lookups group by all
)
select feed, source_year, iata_code,
    case when iata_code is null then 'missing' when variants > 1 then 'conflict' else 'repeat' end as kind,
    row_count, variants
from codes where iata_code is null or row_count > 1
"""

_HEADERS = [column.upper() for column in FLIGHT.columns]
_CSV_FIELD_PATTERN = '"([^"]|"")*"|[^",]*'
_CSV_LINES_CTE = f"""lines as (
    select *, line_no = min(line_no) over (partition by file_name) as is_header,
        case when line != '' and regexp_full_match(line || ',', '(({_CSV_FIELD_PATTERN}),)+') then [
            if(cell[1] = '"', replace(cell[2:-3], '""', '"'), cell[:-2])
            for cell in regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),')
        ] end as cells
    from flight_csv_lines
), headers as (
    select file_name, coalesce(cells, []) as names,
        [name for name in {_HEADERS} if not list_contains(coalesce(cells, []), name)] as missing
    from lines where is_header
)"""

CHECK_CSV_HEADERS = f"""
with {_CSV_LINES_CTE}
select file_name, missing = [] as accepted, coalesce(array_to_string(missing, ','), '') as missing_columns,
    (len(names) - {len(_HEADERS)} + len(missing))::int as extra_columns,
    (select count(*) from lines l where l.file_name = h.file_name and not is_header and line != '') as data_lines
from headers h
"""

PARSE_FLIGHT_CSV = f"""
with {_CSV_LINES_CTE}, bound as (
    select file_name, line_no,
        {", ".join(f"cells[list_position(names, '{name}')] as {name.lower()}" for name in _HEADERS)}
    from lines join headers using (file_name) where not is_header and missing = [] and len(cells) <= len(names)
)
select file_name, line_no, {_normalize_nulls(*FLIGHT.columns)} from bound
"""

ROW_POSITIONS = """
select source_year, row_id, row_number() over (partition by source_year order by row_id) - 1 as row_position
from feed_flights
"""

FEED_ROW_WINDOW = f"{ROW_POSITIONS} qualify row_position < 1450000 and row_position not between 218995 and 219005"

_CELLS_CTE = f"cells as (from flights unpivot include nulls (cell for column_name in ({FLIGHT_COLUMNS})))"

FLIGHT_TYPE_REJECTS = f"""
with {FEED_CTES}, {_CELLS_CTE}
select source_year, row_id, column_name, cell as raw_value,
    case when column_name = 'cancelled' then 'not_a_flag' when column_name not in {_NUMERIC_COLUMNS} then 'too_long'
        when {_is_number("cell")} then 'out_of_range' else 'not_a_number' end as reason
from cells join typed using (source_year, row_id) where list_contains(string_split(misfits, ','), column_name)
"""

FEED_UNKNOWN_CODES = f"""
with {FEED_CTES}, used as (
    select source_year, role, code, if(role = 'airline', 'airlines', 'airports') as feed, count(*) as flights,
        min(row_id) as first_row_id
    from (
        select source_year, row_id, unnest(['airline', 'origin', 'destination']) as role,
            unnest([airline, origin_airport, destination_airport]) as code
        from flights
    ) group by all
)
select source_year, role, code, flights, first_row_id,
    (select min(iata_code) from lookups l where l.feed = u.feed and l.source_year = u.source_year
        and l.iata_code = translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) as likely_code
from used u
where not exists (from lookups l where l.feed = u.feed and l.source_year = u.source_year and l.iata_code = u.code)
"""

FEED_COLUMN_PROFILE = f"""
with {FEED_CTES}, {_CELLS_CTE}, commonest as (
    select source_year, column_name, cell as top_value, count(*) as top_count from cells where cell is not null
    group by 1, 2, 3
    qualify row_number() over (partition by source_year, column_name order by top_count desc, top_value) = 1
), profile as (
    select source_year, column_name, count(*) as row_count, count(*) - count(cell) as missing_cells,
        count(distinct cell) as distinct_values, min(length(cell))::int as min_length,
        max(length(cell))::int as max_length
    from cells group by all
)
select * from profile left join commonest using (source_year, column_name)
"""

INVALID_TIME_SUMMARY = f"""
with {FEED_CTES}
select source_year, row_number() over (partition by source_year order by min(row_id))::int as sample_no, departure_time,
    count(*) as occurrences, sum(count(*)) over (partition by source_year)::bigint as invalid_total
from flights where known and regexp_full_match(departure_time, '{TIME_FORMAT_PATTERN}') is not true
group by source_year, departure_time qualify sample_no <= 10
"""

INVALID_TIME_SAMPLE = f"""
select source_year, row_position, flight_id, departure_time, count(*) over (partition by source_year) as invalid_total
from (select *, row_number() over (partition by source_year order by flight_id) - 1 as row_position from staged_flights)
where regexp_full_match(departure_time, '{TIME_FORMAT_PATTERN}{FRACTIONAL_SECONDS_PATTERN}') is not true
qualify row_number() over (partition by source_year order by row_position) <= 10
"""

IS_BLANK = "coalesce(lower(trim(departure_time, e' \\t\\n\\r\\f' || chr(11))) in ('', 'null'), true)"
WELL_FORMED_TIME = f"case when regexp_full_match(departure_time, '{TIME_FORMAT_PATTERN}{FRACTIONAL_SECONDS_PATTERN}') then departure_time end"

NORMALIZE_DEPARTURE_TIMES = f"""
select source_year, row_id,
    case when {IS_BLANK} then 'missing' when shaped_text is null then 'malformed'
        when shaped_text[:2] > '23' or shaped_text[4:5] > '59' or shaped_text[7:8] > '59' then 'out_of_range'
        else 'valid' end as verdict,
    shaped_text, {TIME_MS} as time_ms
from (select *, {WELL_FORMED_TIME} as shaped_text from feed_flights)
"""

EXTRACT_ROW_LIMIT = " union all ".join(
    f"""select '{table}' as table_name, source_year, count(*) as rows_available, least(count(*), 1000) as rows_extracted
    from {table} group by source_year"""
    for table in ("staged_flights", "staged_airlines", "staged_airports")
)

_HAS_INVALID_VALUE = " or ".join(
    f"(f.{column} is not null and ({_cast_column(column)}) is null)"
    for column in (*_NUMERIC_COLUMNS, "cancelled", "tail_number", "cancellation_reason")
)
_HAS_STAGED_CODES = f"""{_exists_in_lookup("staged_airlines", "airline")} and {_exists_in_lookup("staged_airports", "origin_airport")}
    and {_exists_in_lookup("staged_airports", "destination_airport")}"""

STAGE_RAW_FILES = f"""
with {_CSV_LINES_CTE}, bound as (
    select file_name, line_no, try_cast(regexp_extract(file_name, '^([0-9]+)/', 1) as int) as source_year,
        missing != [] as refused, (len(cells) <= len(names)) is not true as malformed,
        {", ".join(f"cells[list_position(names, '{name}')] as {name.lower()}" for name in _HEADERS)}
    from lines join headers using (file_name) where not is_header and line != ''
), judged as (
    select *, case when refused then 'refused_file' when malformed then 'malformed'
        when not ({_HAS_STAGED_CODES}) then 'unknown_code' when {_HAS_INVALID_VALUE} then 'bad_value' else 'staged' end as outcome
    from (select * replace ({_normalize_nulls(*FLIGHT.columns)}) from bound) f
)
select file_name, line_no, outcome,
    if(outcome = 'staged' and not regexp_full_match(departure_time, '{VALID_TIME_PATTERN}'), departure_time, null) as nulled_time
from judged
"""


def _publish_metrics_query(
    name: str,
    table: Table,
    publish_condition: str = "true",
    distance_expr: str = "null",
) -> str:
    null_count_expr = " + ".join(f"({column} is null)::int" for column in table.columns)
    string_columns = ", ".join(
        column for column, data_type in table.types.items() if data_type == "string"
    )
    return f"""select source_year, '{name}' as table_name, {publish_condition} as sent, {null_count_expr} as null_count,
        length(concat({string_columns})) as size, {distance_expr} as distance from {table.name} f"""


DATABASE_PUBLISH_STAGING = f"""
with offered as (
    {_publish_metrics_query("airline", STAGED_AIRLINES)} union all {_publish_metrics_query("airport", STAGED_AIRPORTS)}
    union all {_publish_metrics_query("flight", STAGED_FLIGHTS, _HAS_STAGED_CODES, "distance")}
)
select source_year, table_name, count(sent) as rows_offered, count(*) filter (sent) as rows_stored,
    coalesce(sum(null_count) filter (sent), 0)::bigint as null_cells,
    coalesce(sum(size) filter (sent), 0)::bigint as text_length, (sum(distance) filter (sent))::bigint as total_distance
from (select distinct source_year, unnest(['airline', 'airport', 'flight']) as table_name from offered)
left join offered using (source_year, table_name) group by all
"""

MATCH_UNKNOWN_AIRPORTS = f"""
with {FEED_CTES}, ends as (
    select source_year, airline, {_parse_int("distance")} as miles, unnest([origin_airport, destination_airport]) as code
    from flights
), profiles as (
    select *, {_exists_in_lookup("airports", "code")} as known, sqrt(sum(n * n) over (partition by source_year, code)) as norm
    from (select *, count(*) as n from ends where airline is not null and miles > 0 and code is not null group by all) f
), cosines as (
    select source_year, u.code, k.code as candidate, sum(u.n * k.n) / min(u.norm * k.norm) as cosine
    from profiles u join profiles k using (source_year, airline, miles) where k.known and not u.known group by all
), best as (from cosines qualify cosine >= max(cosine) over (partition by source_year, code) - 1e-9)
select source_year, code, movements, min(candidate) as matched_code, coalesce(max(cosine), 0) as similarity
from (select source_year, code, sum(n)::bigint as movements from profiles where not known group by all)
left join best using (source_year, code) group by all
"""
