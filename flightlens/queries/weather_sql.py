"""DuckDB reference SQL used by the tests to validate ``flightlens.queries.weather``."""

from flightlens.columns import WEATHER_MEASURES, WEATHER_COLUMNS
from flightlens.queries.cleaning_sql import (
    FLIGHTS,
    day,
    expand_template,
    parse_number_sql,
    text,
)
from flightlens.queries.exploration_sql import DELAY_AGGREGATES


def _normalize_weather_sql(condition: str) -> str:
    return f"""
    SELECT origin, weather_date, {expand_template(parse_number_sql("feed.@") + " AS @", WEATHER_MEASURES)}
    FROM (
        SELECT *, {text("station")} AS origin, {day("time")} AS weather_date,
               wsp AS wspd, wd AS wdir, gust AS wpgt
        FROM weather_feed WHERE {condition}
    ) feed
    WHERE origin IS NOT NULL AND weather_date IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY origin, weather_date)"""


def _join_weather_sql(weather_query: str) -> str:
    return f"""
    WITH w AS ({weather_query})
    SELECT flight_id, flight_date, f.origin, dest, month, delayed,
           {expand_template("o.@", WEATHER_MEASURES)}, {expand_template("d.@ AS dest_@", WEATHER_MEASURES)}
    FROM ({FLIGHTS}) f
    LEFT JOIN w o ON o.origin = f.origin AND o.weather_date = flight_date
    LEFT JOIN w d ON d.origin = dest AND d.weather_date = flight_date"""


def _impute_weather_sql(joined_query: str, group_keys: str) -> str:
    def impute_sql(partition_keys: str) -> str:
        return expand_template(
            f"coalesce(@, median(@) OVER (PARTITION BY {partition_keys})) AS @",
            WEATHER_COLUMNS,
        )

    return f"SELECT * REPLACE ({impute_sql(group_keys)}) FROM (SELECT * REPLACE ({impute_sql(group_keys + ', month')}) FROM ({joined_query}))"


def _unpivot_sql(source_query: str, value_column: str) -> str:
    columns = expand_template("@", WEATHER_COLUMNS)
    return f"""(SELECT flight_id, column_name, {value_column}
        FROM ({source_query}) UNPIVOT INCLUDE NULLS ({value_column} FOR column_name IN ({columns})))"""


_FINITE_MEASURES = expand_template(
    "CASE WHEN isfinite(d.@) THEN d.@ END AS @", WEATHER_MEASURES
)

NEAREST_STATION = f"""
SELECT code, station_id,
       2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - a.lon) / 2) ^ 2))) AS distance_km
FROM airports a JOIN stations s ON {expand_template("abs(@.lat) <= 90 AND abs(@.lon) <= 180", ["a", "s"], " AND ")}
WHERE NOT isnan(a.lat + a.lon + s.lat + s.lon)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY round(distance_km, 9), station_id) = 1"""

LATEST_STATION_DAYS = f"""
SELECT station_id, time AS weather_date, obs_id, count(*) OVER station_day AS versions, {_FINITE_MEASURES}
FROM station_daily d WHERE station_id IS NOT NULL AND time IS NOT NULL
WINDOW station_day AS (PARTITION BY station_id, time)
QUALIFY obs_id = max(obs_id) OVER station_day"""

BUILD_AIRPORT_WEATHER = f"""
SELECT code AS origin, obs_id, station_id, time AS weather_date, {_FINITE_MEASURES}
FROM ({NEAREST_STATION}) JOIN station_daily d USING (station_id) WHERE year(time) = 2020"""

_ARCHIVE_WEATHER = f"""
FROM ({BUILD_AIRPORT_WEATHER}) QUALIFY obs_id = max(obs_id) OVER (PARTITION BY origin, weather_date)"""

NORMALIZE_WEATHER = _normalize_weather_sql("true")
JOIN_FLIGHT_WEATHER = _join_weather_sql(NORMALIZE_WEATHER)
ENRICH_WITH_WEATHER = _impute_weather_sql(JOIN_FLIGHT_WEATHER, "true")
ENRICH_PARTITIONED = _impute_weather_sql(JOIN_FLIGHT_WEATHER, "origin")
ENRICH_FROM_STATION_ARCHIVE = _impute_weather_sql(
    _join_weather_sql(_ARCHIVE_WEATHER), "true"
)

REFRESH_REVISED_WEATHER = f"""
SELECT flight_id, b.flight_date, b.origin, b.dest,
       {expand_template("a.@ IS DISTINCT FROM b.@", WEATHER_MEASURES, " OR ")} AS origin_changed,
       {expand_template("a.dest_@ IS DISTINCT FROM b.dest_@", WEATHER_MEASURES, " OR ")} AS dest_changed,
       {expand_template("b.@", WEATHER_COLUMNS)}
FROM ({_join_weather_sql(_normalize_weather_sql("loaded_at < TIMESTAMP '2020-11-01'"))}) a
JOIN ({JOIN_FLIGHT_WEATHER}) b USING (flight_id)
WHERE origin_changed OR dest_changed"""

_COLUMN_NAMES = f"(SELECT unnest({list(WEATHER_COLUMNS)}) AS column_name)"

WEATHER_COLUMN_COVERAGE = f"""
SELECT column_name, count(flight_id) AS flights, count(reading) AS measured,
       coalesce(measured / nullif(flights, 0), 0) AS measured_share, measured > 0 AS kept
FROM {_COLUMN_NAMES} LEFT JOIN {_unpivot_sql(JOIN_FLIGHT_WEATHER, "reading")} USING (column_name) GROUP BY column_name"""

ORIGIN_WEATHER_COVERAGE = f"""
WITH w AS ({NORMALIZE_WEATHER})
SELECT f.origin, count(*) AS flights, count(o.origin) AS origin_matched, count(d.origin) AS dest_matched,
       count(o.origin || d.origin) AS both_matched, count(DISTINCT flight_date) AS flight_days,
       count(DISTINCT flight_date) FILTER (o.origin IS NULL) AS days_without_weather
FROM ({FLIGHTS}) f
LEFT JOIN w o ON o.origin = f.origin AND o.weather_date = flight_date
LEFT JOIN w d ON d.origin = dest AND d.weather_date = flight_date
GROUP BY f.origin"""

IMPUTATION_MODE_COMPARISON = f"""
WITH holes AS (
    FROM {_unpivot_sql(JOIN_FLIGHT_WEATHER, "reading")}
    JOIN {_unpivot_sql(ENRICH_WITH_WEATHER, "table_wide")} USING (flight_id, column_name)
    JOIN {_unpivot_sql(ENRICH_PARTITIONED, "per_origin")} USING (flight_id, column_name)
    WHERE reading IS NULL
)
SELECT column_name, count(flight_id) AS gaps, count(table_wide) AS filled_table_wide,
       count(per_origin) AS filled_per_origin, avg(abs(table_wide - per_origin)) AS mean_abs_difference
FROM {_COLUMN_NAMES} LEFT JOIN holes USING (column_name) GROUP BY column_name"""

_CONDITION_TEMPLATE = "CASE WHEN @snow > 0 THEN 'snow' WHEN @prcp > 0 THEN 'wet' WHEN @prcp <= 0 THEN 'dry' ELSE 'unknown' END"

DELAY_RATE_BY_WEATHER = f"""
SELECT {expand_template(_CONDITION_TEMPLATE, [""])} AS origin_condition, {expand_template(_CONDITION_TEMPLATE, ["dest_"])} AS dest_condition,
       {DELAY_AGGREGATES}, avg(arr_delay_minutes) AS mean_arr_delay
FROM ({JOIN_FLIGHT_WEATHER}) JOIN (SELECT flight_id, arr_delay_minutes FROM ({FLIGHTS})) USING (flight_id)
GROUP BY ALL"""
