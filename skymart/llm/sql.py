"""DuckDB reference implementations, used in tests, of the queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
_LINES = "string_split(coalesce(text, ''), chr(10))"

NEAR_DUPLICATE_LINK_COUNTS = f"""
with recursive
split as (select doc_id, {_WORDS.format(_LOWER.format("text"))} as words from documents),
words as (select doc_id, len(words) as n, unnest(words) as word, generate_subscripts(words, 1) as place from split),
runs as (
    select doc_id, concat_ws(' ', word, lead(word) over ahead, lead(word, 2) over ahead) as shingle
    from words window ahead as (partition by doc_id order by place) qualify place <= greatest(n - 2, 1)),
shingles as (select distinct doc_id, shingle from runs),
sizes as (select doc_id, count(*) as n from shingles group by all),
common as (
    select a.doc_id as one, b.doc_id as other, count(*) as shared
    from shingles a join shingles b using (shingle) where a.doc_id != b.doc_id group by all),
links as (
    select one, other from common join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared >= 90 * (a.n + b.n - shared)),
reached(doc_id, target) as (
    select doc_id, doc_id from documents
    union select doc_id, other from reached join links on one = target)
select doc_id, coalesce(n, 0) as n_shingles, component_id, coalesce(n_links, 0) as n_links
from (select doc_id, min(target) as component_id from reached group by all)
left join sizes using (doc_id)
left join (select one as doc_id, count(*) as n_links from links group by all) using (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = (
    f"select doc_id, n_shingles, component_id from ({NEAR_DUPLICATE_LINK_COUNTS})"
)

COMMON_LINE_REMOVALS = f"""
with lines as (select doc_id, unnest({_LINES}) as line, generate_subscripts({_LINES}, 1) as place from documents),
keyed as (select *, {_LOWER.format(_STRIPPED_LINE)} as line_key from lines),
common as (
    select line_key, max(doc_id) as keeper from keyed where length(line_key) >= 40
    group by all having count(distinct doc_id) >= 5),
judged as (select *, coalesce(doc_id != keeper, false) as dropped from keyed left join common using (line_key))
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by place) filter (not dropped), '')) as kept_sha256
from judged group by doc_id
"""

REPETITION_VERDICTS = rf"""
with split as (
    select doc_id, {_WORDS.format("text")} as words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) as n_symbols,
        list_filter({_LINES}, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
runs as (
    select doc_id, place, string_agg(word, ' ') over five as run from words
    window five as (partition by doc_id order by place rows between current row and 4 following)
    qualify count(*) over five = 5),
twins as (
    select doc_id, a.place, b.place - a.place as distance
    from runs a join runs b using (doc_id, run) where a.place != b.place),
covered as (
    select doc_id, count(*) as n, sum(length(word)) as chars
    from words semi join (select doc_id, unnest(range(place, place + 5)) as place from twins) using (doc_id, place)
    group by all),
chains as (
    select doc_id, distance, place - row_number() over (partition by doc_id, distance order by place) as chain
    from twins),
longest as (
    select doc_id, max(size) as size
    from (select doc_id, count(*) + 4 as size from chains group by doc_id, distance, chain) group by all),
measured as (
    select doc_id, len(words) as n_words, coalesce(length(array_to_string(words, '')), 0) as word_chars, n_symbols,
        len(lines) - len(list_distinct(lines)) as n_dup_lines, coalesce(n, 0) as n_repeat_words,
        coalesce(chars, 0)::bigint as repeat_chars, coalesce(size, 0) as longest_repeat
    from split left join covered using (doc_id) left join longest using (doc_id))
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed,
    not base_failed and 100 * repeat_chars <= 20 * word_chars and longest_repeat <= 100 as kept,
    repeat_chars, longest_repeat
from measured
"""
