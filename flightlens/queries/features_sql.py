"""DuckDB reference SQL used by the tests to validate ``flightlens.queries.features``."""

from flightlens.columns import ALL_FEATURES, BASELINE_FEATURES, WEATHER_COLUMNS
from flightlens.queries.cleaning_sql import (
    FLIGHTS,
    day,
    expand_template,
    parse_number_sql,
    text,
)
from flightlens.queries.sampling_sql import SPLIT
from flightlens.queries.weather_sql import ENRICH_WITH_WEATHER, JOIN_FLIGHT_WEATHER

_SPLIT_FLIGHTS = f"SELECT *, {SPLIT} AS split FROM ({FLIGHTS})"
_TRAIN_FILTER = "FILTER (split = 'train')"
_TRAIN_MEDIAN_TEMPLATE = f"median(t.@::DOUBLE) {_TRAIN_FILTER} OVER ()"
_IMPUTE_TEMPLATE = f"CASE WHEN {_TRAIN_MEDIAN_TEMPLATE} IS NOT NULL THEN coalesce(t.@, {_TRAIN_MEDIAN_TEMPLATE}) END AS @"


def _target_encoding_sql(
    output_column: str, select_exprs: str, partition_keys: str
) -> str:
    return f"""
    SELECT flight_id, {select_exprs}, split, count(*) {_TRAIN_FILTER} OVER same_key AS train_flights,
           coalesce(avg(delayed) {_TRAIN_FILTER} OVER same_key, avg(delayed) {_TRAIN_FILTER} OVER ()) AS {output_column}
    FROM ({_SPLIT_FLIGHTS}) WINDOW same_key AS (PARTITION BY {partition_keys})"""


CATEGORY_DICTIONARIES = f"""
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
       count(*) AS flights
FROM ({FLIGHTS}) UNPIVOT (category FOR column_name IN (airline, origin, dest)) GROUP BY column_name, category"""

TIMETABLE_FEATURES = f"""
SELECT flight_id, airline_code, {expand_template("(dense_rank() OVER (ORDER BY @) - 1)::INT AS @_code", ["origin", "dest"])},
       month, day_of_week, dep_hour, (day_of_week > 5)::TINYINT AS is_weekend,
       count(*) OVER (PARTITION BY origin || '_' || dest) AS route_freq, delayed
FROM ({FLIGHTS})"""

_CODE_LOOKUP_TEMPLATE = (
    "coalesce((SELECT code FROM codes WHERE column_name = '@' AND category = p.@), -1)"
)

PLANNED_FLIGHT_FEATURES = f"""
WITH codes AS ({CATEGORY_DICTIONARIES}),
plans AS (
    SELECT DISTINCT plan_id, {day("flight_date")} AS day, {parse_number_sql("crs_dep_time")} AS departs,
           {expand_template(text("p.@") + " AS @", ["airline", "origin", "dest"])}
    FROM planned_flights p
),
routes AS (SELECT origin || '_' || dest AS route, count(*) AS flights FROM ({FLIGHTS}) GROUP BY ALL)
SELECT plan_id, CASE WHEN airline IS NULL THEN 0 ELSE {expand_template(_CODE_LOOKUP_TEMPLATE, ["airline"])} END AS airline_code,
       {expand_template(_CODE_LOOKUP_TEMPLATE + " AS @_code", ["origin", "dest"])},
       month(day)::TINYINT AS month, isodow(day)::TINYINT AS day_of_week,
       CASE WHEN departs BETWEEN 0 AND 2400 THEN floor(departs / 100)::TINYINT END AS dep_hour,
       (isodow(day) > 5)::TINYINT AS is_weekend, coalesce(flights, 0) AS route_freq
FROM plans p LEFT JOIN routes ON route = origin || '_' || dest
WHERE day IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL"""

ORIGIN_DAY_VOLUME = f"""
WITH f AS ({_SPLIT_FLIGHTS}),
days AS (SELECT origin, flight_date, count(*) AS volume FROM f WHERE split = 'train' GROUP BY ALL),
counted AS (FROM f LEFT JOIN days USING (origin, flight_date))
SELECT flight_id, flight_date, origin, split,
       coalesce(volume, (SELECT median(volume::DOUBLE) {_TRAIN_FILTER} FROM counted)) AS origin_day_volume
FROM counted"""

TE_ORIGIN_MONTH = _target_encoding_sql(
    "te_origin_month", "origin, month", "origin, month"
)
TE_ROUTE = _target_encoding_sql(
    "te_route", "origin || '_' || dest AS route", "origin, dest"
)

IMPUTE_TRAIN_MEDIAN = f"""
SELECT flight_id, split, {expand_template(_IMPUTE_TEMPLATE, ["dep_hour", *WEATHER_COLUMNS])}
FROM (
    FROM ({JOIN_FLIGHT_WEATHER}) JOIN (SELECT flight_id, split, dep_hour FROM ({_SPLIT_FLIGHTS})) USING (flight_id)
) t"""

WEATHER_FEATURES = f"""
SELECT flight_id, split, {expand_template(_IMPUTE_TEMPLATE, ALL_FEATURES)}, delayed
FROM (
    FROM ({TIMETABLE_FEATURES})
    JOIN (SELECT flight_id, {expand_template("@", WEATHER_COLUMNS)} FROM ({ENRICH_WITH_WEATHER})) USING (flight_id)
    JOIN (SELECT flight_id, split, origin_day_volume FROM ({ORIGIN_DAY_VOLUME})) USING (flight_id)
    JOIN (SELECT flight_id, te_origin_month FROM ({TE_ORIGIN_MONTH})) USING (flight_id)
    JOIN (SELECT flight_id, te_route FROM ({TE_ROUTE})) USING (flight_id)
) t"""

_SCALE_TEMPLATE = f"""(s.@ - avg(s.@) {_TRAIN_FILTER} OVER ())
    / CASE WHEN min(s.@) {_TRAIN_FILTER} OVER () = max(s.@) {_TRAIN_FILTER} OVER () THEN 1
           ELSE stddev_pop(s.@) {_TRAIN_FILTER} OVER () END AS @"""

STANDARDIZE_FEATURES = f"""
SELECT flight_id, split, {expand_template(_SCALE_TEMPLATE, BASELINE_FEATURES)}, delayed,
       CASE WHEN split = 'train'
            THEN count(*) OVER (PARTITION BY split) / (2 * count(*) OVER (PARTITION BY split, delayed)) END AS weight
FROM (
    SELECT flight_id, split, delayed, {expand_template(_IMPUTE_TEMPLATE, BASELINE_FEATURES)}
    FROM (FROM ({TIMETABLE_FEATURES}) JOIN (SELECT flight_id, split FROM ({_SPLIT_FLIGHTS})) USING (flight_id)) t
) s"""

FEATURE_LABEL_CORRELATION = f"""
SELECT feature, {expand_template("max(correlation) FILTER (split = '@') AS @_correlation", ["train", "test"])}
FROM (
    SELECT feature, split,
           CASE WHEN min(x) < max(x) AND min(delayed) < max(delayed) THEN corr(x, delayed) END AS correlation
    FROM ({WEATHER_FEATURES}) UNPIVOT (x FOR feature IN ({expand_template('"@"', ALL_FEATURES)})) GROUP BY feature, split
) GROUP BY feature"""

INCREMENTAL_ENCODING_UPDATE = f"""
SELECT load_month, origin, dest, count(*) AS added_flights, (sum(count(*)) OVER so_far)::BIGINT AS flights,
       sum(sum(delayed)) OVER so_far / sum(count(*)) OVER so_far AS delay_rate
FROM (SELECT *, date_trunc('month', loaded_at)::DATE AS load_month FROM ({FLIGHTS}))
GROUP BY load_month, origin, dest WINDOW so_far AS (PARTITION BY origin, dest ORDER BY load_month)"""
