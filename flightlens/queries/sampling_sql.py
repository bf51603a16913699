"""DuckDB reference SQL for the queries in ``flightlens.queries.sampling`` that involve no random sampling."""

from flightlens.queries.cleaning_sql import FLIGHTS
from flightlens.queries.exploration_sql import DELAY_AGGREGATES

SPLIT = "CASE WHEN flight_date < DATE '2020-11-01' THEN 'train' ELSE 'test' END"

TIME_SPLIT_SUMMARY = f"""
SELECT {SPLIT} AS split, {DELAY_AGGREGATES}, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM ({FLIGHTS}) GROUP BY ALL"""
