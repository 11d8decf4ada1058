"""Shared SQL fragments for the DuckDB reference queries.

The reference queries share no code with the Spark jobs and favour clarity over performance, so
tests can cross-check the two. Functions named ``*_ctes`` return CTEs for a WITH clause.
"""

MEASURES = ("population", "confirmed", "deaths", "confirmed_daily", "deaths_daily")
STATE_FIELDS = ("date", "state", *MEASURES)
NAME_FIELDS = ("county", "state", "combined_name")
COUNTY_FIELDS = (
    "uid",
    "country_code",
    "fips",
    *NAME_FIELDS,
    "population",
    "date",
    *MEASURES[1:],
)

STATE_COLUMNS = ", ".join(STATE_FIELDS)
COUNTY_COLUMNS = ", ".join(COUNTY_FIELDS)
PRECEDENCE_ORDER = """confirmed DESC NULLS LAST, confirmed_daily DESC NULLS LAST, deaths DESC NULLS LAST,
    deaths_daily DESC NULLS LAST, population DESC NULLS LAST, state DESC NULLS LAST"""


def total(expression: str) -> str:
    """Build a BIGINT sum that treats nulls as 0."""
    return f"CAST(coalesce(sum({expression}), 0) AS BIGINT)"


def whole(text: str) -> str:
    """Build an expression that parses ``text`` as an integer, or yields null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,18}}([.]0+)?') "
        f"THEN TRY_CAST(split_part({text}, '.', 1) AS BIGINT) END"
    )


def day(text: str) -> str:
    """Build an expression that parses the ISO date prefix of ``text``."""
    return (
        f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {text} >= '0001' THEN TRY_CAST(left({text}, 10) AS DATE) END"
    )


def index(cases: str, divisor: str) -> str:
    """Build an expression for cases per 1,000 units of ``divisor``."""
    return f"CAST({cases} AS DOUBLE) * 1000 / nullif({divisor}, 0)"


def cast_fields_sql(fields: tuple[str, ...]) -> str:
    """Build a select list that casts the ``<field>_text`` columns to their target types."""
    converters = {"date": day, **dict.fromkeys(NAME_FIELDS, str)}
    return ", ".join(
        f"{converters.get(name, whole)(f'{name}_text')} AS {name}" for name in fields
    )


def json_objects_sql(text: str) -> str:
    """Build an expression that parses a JSON array of objects; any other input yields null."""
    return f"""CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'ARRAY'
        AND len(list_filter(json_type({text}, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_extract({text}, '$[*]') END END"""


MEASURE_SUMS = ", ".join(f"{total(name)} AS {name}" for name in MEASURES)
DAILY_SUMS = ", ".join(f"{total(name)} AS {name}" for name in MEASURES[3:])
NON_INTEGER_CHECKS = {
    name: f"(coalesce({name}_text, '') <> '' AND {whole(f'{name}_text')} IS NULL)"
    for name in MEASURES
}
HAS_INVALID_MEASURE = f"({' OR '.join(NON_INTEGER_CHECKS.values())})"
_INVALID_MEASURE_CASES = ", ".join(
    f"CASE WHEN {NON_INTEGER_CHECKS[name]} THEN '{name}' END"
    for name in sorted(MEASURES)
)
INVALID_MEASURE_NAMES = (
    f"list_filter([{_INVALID_MEASURE_CASES}], lambda name: name IS NOT NULL)"
)
VALID_FOR_ROLLUP = (
    f"NOT {HAS_INVALID_MEASURE} AND state_text <> '' AND {day('date_text')} IS NOT NULL"
)
NAMED_CELLS = ", ".join(
    f"cells[{n}] AS {name}_text" for n, name in enumerate(STATE_FIELDS, 1)
)
AREAS = "(SELECT DISTINCT state, area FROM state_geo)"

DEDUPLICATED_REPORTS_CTES = f"""
reports AS (
    SELECT * FROM county_daily WHERE uid IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid, date ORDER BY {PRECEDENCE_ORDER}) = 1
)"""

MESSAGE_CTES = f"""
decoded AS MATERIALIZED (
    SELECT *, TRY(decode(from_base64(regexp_replace(data, '\\s', '', 'g')))) AS payload
    FROM messages
), parsed AS MATERIALIZED (
    SELECT *, {json_objects_sql("payload")} AS objects FROM decoded
), opened AS (
    SELECT *, {day("(objects[1] ->> 'date')")} AS batch_date FROM parsed
), deliveries AS (
    SELECT message_id, publish_time, batch_date, objects,
           coalesce(version, 0) AS version, coalesce(chunk, 0) AS chunk
    FROM opened WHERE batch_date IS NOT NULL
), usable AS (
    SELECT DISTINCT ON (message_id) * FROM deliveries
), chunks AS (
    SELECT * FROM usable QUALIFY row_number() OVER (
        PARTITION BY batch_date, version, chunk ORDER BY publish_time DESC, message_id DESC) = 1
), current_chunks AS (
    SELECT * FROM chunks QUALIFY version = max(version) OVER (PARTITION BY batch_date)
)"""

RESPONSE_CTES = f"""
polls AS MATERIALIZED (
    SELECT *, {json_objects_sql("body")} AS objects FROM feed_responses
), first_answers AS (
    SELECT * FROM polls WHERE len(objects) > 0
    QUALIFY row_number() OVER (PARTITION BY feed_date, state ORDER BY requested_at, response_id) = 1
)"""


def json_records(source: str) -> str:
    """Build a subquery that explodes ``objects`` into rows with a position and text fields."""
    text_columns = ", ".join(
        f"(item ->> '{name}') AS {name}_text" for name in COUNTY_FIELDS
    )
    return f"""(SELECT *, {text_columns} FROM (
        SELECT * EXCLUDE (objects), unnest(objects) AS item,
               CAST(generate_subscripts(objects, 1) AS INTEGER) AS position FROM {source}))"""


def csv_lines(source: str, fields: tuple[str, ...]) -> str:
    """Build a subquery that parses CSV ``content`` into line numbers, cells and text fields."""

    def split_line_sql(line: str) -> str:
        return f"""list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"')
                                     ELSE cell END, ''))"""

    text_columns = ", ".join(
        f"cells[list_position(header, '{name}')] AS {name}_text" for name in fields
    )
    return f"""(SELECT *, len(cells) = len(header) AS complete, {text_columns} FROM (
        SELECT *, {split_line_sql("line")} AS cells FROM (
            SELECT * EXCLUDE (lines), {split_line_sql("lines[1]")} AS header, unnest(lines) AS line,
                   CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS line_no
            FROM (SELECT * EXCLUDE (content), list_filter(
                      regexp_split_to_array(content, '\\r?\\n'), lambda line: line <> '') AS lines
                  FROM {source}))
        WHERE line_no > 0))"""


STAGED_CTES = f"""
checked_lines AS (
    SELECT *, CASE WHEN NOT complete THEN 'field_count'
                   WHEN {day("date_text")} IS DISTINCT FROM batch_date THEN 'wrong_date'
                   WHEN {HAS_INVALID_MEASURE} THEN 'bad_number' ELSE 'ok' END AS status
    FROM {csv_lines("staged_files", STATE_FIELDS)}
), staged AS (
    SELECT file_id, line_no, batch_date, version, {cast_fields_sql(STATE_FIELDS)}
    FROM checked_lines WHERE status = 'ok'
), newest_staged AS (
    SELECT {STATE_COLUMNS} FROM staged s
    WHERE version = (SELECT max(version) FROM staged_files f WHERE f.batch_date = s.batch_date)
)"""


def rollup(source: str) -> str:
    """Build a query that sums the measures by date and state."""
    return f"""SELECT date, state, {MEASURE_SUMS} FROM {source}
        WHERE date IS NOT NULL AND state IS NOT NULL GROUP BY date, state"""


def numbered_dates(source: str) -> str:
    """Build a subquery that assigns each reporting date a 1-based row number, ``n``."""
    return f"""(SELECT date, row_number() OVER (ORDER BY date) AS n
        FROM (SELECT DISTINCT date FROM {source} WHERE date IS NOT NULL))"""


def windows(source: str, window_size: int = 14) -> str:
    """Build a subquery that emits each row once per window containing it, keyed by end ``date``."""
    return f"""(SELECT last.date, last.n, last.n - own.n AS age, s.* EXCLUDE (date)
        FROM {source} s JOIN {numbered_dates(source)} own USING (date)
        JOIN {numbered_dates(source)} last ON last.n BETWEEN own.n AND own.n + {window_size - 1})"""


def window_figures(source: str, key: str) -> str:
    """Build a subquery for each key's window totals and maximum population."""
    return f"""(SELECT date, n, {key}, {DAILY_SUMS}, max(population) AS population,
                       min(age) = 0 AS reported
        FROM {windows(source)} WHERE {key} IS NOT NULL GROUP BY date, n, {key})"""


def recent_history(run_date: object) -> str:
    """Build a query for the history rows on the 13 latest dates before the run date."""
    return f"""SELECT {STATE_COLUMNS} FROM state_daily WHERE date IN (
        SELECT DISTINCT date FROM state_daily WHERE date < DATE '{run_date}'
        ORDER BY date DESC LIMIT 13)"""


def single_window(batch: str, run_date: object) -> str:
    """Build a subquery for the rows in the run date's window, with ``date`` set to the run date."""
    return f"""(SELECT * REPLACE (DATE '{run_date}' AS date) FROM ({recent_history(run_date)}
        UNION ALL SELECT {STATE_COLUMNS} FROM {batch} WHERE date = DATE '{run_date}'))"""


def indices(window_rows: str) -> str:
    """Build a query for the index table from rows keyed by window end date."""
    return f"""SELECT state, confirmed_daily, deaths_daily, date, population, area,
           {index("confirmed_daily", "population")} AS active_idx,
           {index("confirmed_daily", "area")} AS density_idx
    FROM (SELECT date, state, {DAILY_SUMS} FROM {window_rows} GROUP BY date, state)
    JOIN (SELECT DISTINCT date, state, population FROM {window_rows}) USING (date, state)
    LEFT JOIN {AREAS} USING (state)"""
