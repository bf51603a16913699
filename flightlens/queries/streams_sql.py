"""DuckDB reference SQL for the output tables of ``flightlens.queries.streams`` after all input is processed."""

from flightlens.columns import WEATHER_COLUMNS
from flightlens.queries.cleaning_sql import FLIGHTS, expand_template
from flightlens.queries.evaluation_sql import LABEL_SCORES, confusion_metrics_sql
from flightlens.queries.exploration_sql import DELAY_AGGREGATES
from flightlens.queries.features_sql import IMPUTE_TRAIN_MEDIAN
from flightlens.queries.weather_sql import LATEST_STATION_DAYS

STREAM_CLEAN_FLIGHTS = f"""
SELECT flight_id, flight_date, origin, dest, airline, month, day_of_week, dep_hour, dep_delay_minutes,
       arr_delay_minutes, delayed
FROM ({FLIGHTS})"""

STREAM_ENRICH_WEATHER = f"""
SELECT flight_id, flight_date, origin, dest, delayed, {expand_template("@", WEATHER_COLUMNS)}
FROM ({FLIGHTS}) JOIN ({IMPUTE_TRAIN_MEDIAN}) USING (flight_id)"""

STREAM_ORIGIN_DAY_STATS = f"""
SELECT origin, flight_date, {DELAY_AGGREGATES}, max(arr_delay_minutes) AS max_arr_delay FROM ({FLIGHTS}) GROUP BY ALL"""

STREAM_STATION_UPSERT = f"SELECT * EXCLUDE (versions) FROM ({LATEST_STATION_DAYS})"

STREAM_MODEL_MONITOR = f"""
SELECT model, split, flight_date, count(*) AS n, {confusion_metrics_sql("score > 0.5")}
FROM ({LABEL_SCORES}) GROUP BY model, split, flight_date"""
