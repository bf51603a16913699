"""DuckDB reference queries used to test ``flightlens.queries.cleaning``."""

from collections.abc import Iterable

from flightlens.columns import DELAY_COLUMNS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def text(column: str) -> str:
    """Return SQL that replaces missing-value tokens in a string column with null."""
    null_tokens = (
        "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '#N/A', '<NA>'"
    )
    return f"(CASE WHEN {column} NOT IN ({null_tokens}) THEN {column} END)"


def parse_number_sql(column: str) -> str:
    """Return SQL that parses a string column as a finite decimal number, or null if invalid."""
    return rf"""(CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END)"""


def day(column: str) -> str:
    """Return SQL that parses a string column as a date, or null if invalid."""
    date_part = f"split_part({column}, ' ', 1)"
    return rf"""(CASE WHEN contains({date_part}, '0000') THEN NULL
        WHEN regexp_full_match({date_part}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({date_part}, '%Y-%m-%d')
        WHEN regexp_full_match({date_part}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({date_part}, '%m/%d/%Y') END)::DATE"""


def _small_int_sql(column: str) -> str:
    return (
        f"coalesce(TRY_CAST(trunc({parse_number_sql(column)}) AS TINYINT), 0)::TINYINT"
    )


def _clean_flights_sql(source: str, extra_cols: str) -> str:
    return f"""
    WITH kept AS (
        SELECT {day("r.flight_date")} AS flight_date, origin, dest, {text("r.airline")} AS airline,
               {_DEP_HOUR} AS dep_hour, {extra_cols}
        FROM {source} r WHERE {_CLEANING_OUTCOME} = 'kept'
    )
    SELECT *, month(flight_date)::TINYINT AS month, isodow(flight_date)::TINYINT AS day_of_week,
           (arr_delay_minutes > 15)::TINYINT AS delayed,
           (CASE WHEN airline IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY airline NULLS LAST) - 1 END)::INT
               AS airline_code
    FROM kept"""


_DEP_TIME = f"(CASE WHEN {parse_number_sql('crs_dep_time')} BETWEEN 0 AND 2400 THEN {parse_number_sql('crs_dep_time')} END)"
_DEP_HOUR = f"floor({_DEP_TIME} / 100)::TINYINT"
_DELAY_TEMPLATE = f"coalesce({parse_number_sql('r.@')}, 0) AS @"
_CLEANING_OUTCOME = f"""(CASE
    WHEN {expand_template(text("r.@") + " IS NULL", ["flight_date", "origin", "dest", "arr_delay_minutes"], " OR ")}
        THEN 'missing_critical'
    WHEN {_small_int_sql("cancelled")} <> 0 OR {_small_int_sql("diverted")} <> 0 THEN 'cancelled_or_diverted'
    WHEN {day("r.flight_date")} IS NULL THEN 'bad_date'
    ELSE 'kept' END)"""

# Cleaned flights, including the extra columns that only some queries need.
FLIGHTS = _clean_flights_sql(
    "flights_raw",
    f"""flight_id, loaded_at, {text("r.tail_number")} AS tail_number, {_DEP_TIME} AS departs,
    {expand_template(_small_int_sql("r.@") + " AS @", ["quarter", "day_of_month"])}, {expand_template(_DELAY_TEMPLATE, DELAY_COLUMNS)}""",
)

CLEAN_FLIGHTS = f"""
SELECT flight_id, flight_date, origin, dest, airline, airline_code, quarter, month, day_of_month, day_of_week,
       dep_hour, {expand_template("@", DELAY_COLUMNS)}, delayed
FROM ({FLIGHTS})"""

PARSE_FLIGHT_RECORDS = f"""
SELECT flight_id, {day("r.flight_date")} AS flight_date,
       {expand_template(text("r.@") + " AS @", ["origin", "dest", "airline"])},
       {expand_template(_small_int_sql("r.@") + " AS @", ["quarter", "month", "day_of_month", "day_of_week"])},
       {_DEP_HOUR} AS dep_hour, {expand_template(_small_int_sql("r.@") + " AS @", ["cancelled", "diverted"])},
       {expand_template(_DELAY_TEMPLATE, DELAY_COLUMNS)}
FROM flights_raw r"""

CLEANING_AUDIT = f"""
SELECT count(*) AS rows_read,
       {expand_template("count(*) FILTER (fate = '@') AS @", ["missing_critical", "cancelled_or_diverted", "bad_date"])},
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'kept' AND {parse_number_sql("arr_delay_minutes")} IS NULL) AS arrival_delay_zeroed,
       count(*) FILTER (fate = 'kept' AND {text("airline")} IS NULL) AS airline_missing,
       count(*) FILTER (fate = 'kept' AND {_DEP_HOUR} IS NULL) AS dep_hour_missing
FROM (SELECT *, {_CLEANING_OUTCOME} AS fate FROM flights_raw r)"""

_EXTRACT_FIELDS = """
lines AS (
    SELECT file_path, line_text, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header
    FROM extract_lines WHERE ends_with(file_path, '.csv') AND trim(line_text, ' ') <> ''
),
split AS (
    SELECT file_path, is_header,
           [CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
            FOR field IN regexp_extract_all(
                ',' || CASE WHEN is_header THEN ltrim(line_text, chr(65279)) ELSE line_text END,
                ',("([^"]|"")*"|[^,]*)')] AS fields
    FROM lines
),
headers AS (SELECT file_path, fields AS names FROM split WHERE is_header),
records AS (SELECT file_path, fields FROM split WHERE NOT is_header)"""

_FIELD_TEMPLATE = text("fields[list_position(names, '@')]")

MERGE_FLIGHT_EXTRACTS = f"""
WITH {_EXTRACT_FIELDS}
SELECT * FROM (
    SELECT {expand_template(_FIELD_TEMPLATE, ["FlightDate", "IATA_Code_Operating_Airline", "Origin", "Dest", "OriginCityName"])},
           {expand_template(_FIELD_TEMPLATE, ["CRSDepTime", "ArrDelayMinutes", "Cancelled", "Diverted", "Remarks"])}
    FROM records JOIN headers USING (file_path)
) t(flight_date, airline, origin, dest, origin_city_name, crs_dep_time, arr_delay_minutes, cancelled,
    diverted, remarks)"""

EXTRACT_SCHEMA_AUDIT = f"""
WITH {_EXTRACT_FIELDS}
SELECT file_path, len(names)::INT AS header_columns, count(fields) AS records,
       count(*) FILTER (len(fields) < len(names)) AS short_records,
       count(*) FILTER (len(fields) > len(names)) AS long_records,
       coalesce(array_to_string([name FOR name IN ['FlightDate', 'Origin', 'Dest', 'ArrDelayMinutes']
                                 IF NOT list_contains(names, name)], ','), '') AS missing_required
FROM headers LEFT JOIN records USING (file_path) GROUP BY file_path, names"""

_EXTRACTS_WITH_STATUS = f"""(
    WITH {_EXTRACT_FIELDS},
    status AS (
        SELECT bool_or(list_contains(names, 'Cancelled')) AND bool_or(list_contains(names, 'Diverted'))
        FROM headers
    )
    SELECT * REPLACE ({expand_template("CASE WHEN (FROM status) THEN @ END AS @", ["cancelled", "diverted"])})
    FROM ({MERGE_FLIGHT_EXTRACTS}))"""

CLEAN_FROM_EXTRACTS = f"""
SELECT flight_date, origin, dest, airline, airline_code, month, day_of_week, dep_hour, arr_delay_minutes,
       delayed
FROM ({_clean_flights_sql(_EXTRACTS_WITH_STATUS, expand_template(_DELAY_TEMPLATE, ["arr_delay_minutes"]))})"""
