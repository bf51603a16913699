"""DuckDB reference queries used to test ``flightlens.queries.exploration``."""

from flightlens.columns import DELAY_CAUSES
from flightlens.queries.cleaning_sql import FLIGHTS, expand_template

DELAY_AGGREGATES = "count(*) AS flights, sum(delayed)::BIGINT AS delayed_flights, avg(delayed) AS delay_rate"

_HUBS_CTES = f"""
f AS ({FLIGHTS}),
hubs AS (FROM f WHERE origin IN (SELECT origin FROM f GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 10))"""

EDA_REPORT = f"""
WITH {_HUBS_CTES}
SELECT section, item, count(*) AS flights, sum(delayed)::BIGINT AS delayed_flights,
       100 * avg(delayed) AS delay_pct
FROM (SELECT 'overall' AS section, 'all' AS item, delayed FROM f
      UNION ALL SELECT 'month', month::VARCHAR, delayed FROM f
      UNION ALL SELECT 'day_of_week', day_of_week::VARCHAR, delayed FROM f
      UNION ALL SELECT 'origin', origin, delayed FROM hubs)
GROUP BY ALL"""

DELAY_RATE_TOP_ORIGINS = (
    f"WITH {_HUBS_CTES} SELECT origin, {DELAY_AGGREGATES} FROM hubs GROUP BY origin"
)

DISTINCT_ORIGINS = (
    f"SELECT origin, count(*) AS flights FROM ({FLIGHTS}) GROUP BY origin"
)

TOP_AIRPORTS = f"""
WITH f AS ({FLIGHTS})
SELECT role, row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, code)::INT AS place, code,
       count(*) AS flights
FROM (SELECT 'origin' AS role, origin AS code FROM f UNION ALL SELECT 'dest', dest FROM f)
GROUP BY role, code QUALIFY place <= 10"""

BUSIEST_ORIGIN_FLIGHTS = f"""
WITH {_HUBS_CTES} SELECT flight_id, flight_date, origin, dest, airline, arr_delay_minutes, delayed FROM hubs"""

LABEL_RULE_COMPARISON = f"""
SELECT airline, count(*) AS flights, count(*) FILTER (arr_delay_minutes > 15) AS delayed_over,
       count(*) FILTER (arr_delay_minutes >= 15) AS delayed_from,
       delayed_over / flights AS rate_over, delayed_from / flights AS rate_from
FROM ({FLIGHTS}) GROUP BY airline"""

DEP_ARR_CORRELATION = f"""
SELECT count(*) AS flights, avg(dep_delay_minutes) AS mean_dep_delay, avg(arr_delay_minutes) AS mean_arr_delay,
       CASE WHEN count(DISTINCT dep_delay_minutes) > 1 AND count(DISTINCT arr_delay_minutes) > 1
            THEN corr(dep_delay_minutes, arr_delay_minutes) END AS correlation
FROM ({FLIGHTS})"""

DELAY_RATE_BY_SCHEDULE = f"""
WITH {_HUBS_CTES},
slots AS (SELECT origin, (day_of_week > 5)::TINYINT AS is_weekend, dep_hour, {DELAY_AGGREGATES} FROM hubs GROUP BY ALL)
SELECT slots.*, delay_rate / nullif(overall, 0) AS lift
FROM slots JOIN (SELECT origin, avg(delayed) AS overall FROM hubs GROUP BY origin) USING (origin)"""

DELAY_RATE_BY_CONGESTION = f"""
WITH f AS (SELECT *, count(*) OVER (PARTITION BY origin, flight_date) AS volume FROM ({FLIGHTS})),
medians AS (
    SELECT origin, median(volume::DOUBLE) AS median_volume
    FROM (SELECT DISTINCT origin, flight_date, volume FROM f) GROUP BY origin
)
SELECT origin, median_volume,
       count(*) FILTER (volume > median_volume) AS busy_flights,
       count(*) FILTER (volume <= median_volume) AS other_flights,
       avg(delayed) FILTER (volume > median_volume) AS busy_rate,
       avg(delayed) FILTER (volume <= median_volume) AS other_rate
FROM f JOIN medians USING (origin) GROUP BY origin, median_volume"""

ROUTE_DELAY_PROFILE = f"""
WITH routes AS (
    SELECT origin, dest, count(*) AS flights, count(DISTINCT airline) AS airlines, avg(delayed) AS delay_rate,
           median(arr_delay_minutes) FILTER (delayed = 1) AS median_late_minutes
    FROM ({FLIGHTS}) GROUP BY origin, dest
)
SELECT there.*, back.delay_rate AS return_delay_rate
FROM routes there LEFT JOIN routes back ON there.origin = back.dest AND there.dest = back.origin"""

AIRLINE_DELAY_CAUSES = f"""
WITH late AS (FROM ({FLIGHTS}) WHERE delayed = 1),
causes AS (
    SELECT airline, cause, count(*) FILTER (value > 0) AS flights, sum(value) AS minutes
    FROM ({expand_template("SELECT airline, '@' AS cause, @_delay AS value FROM late", DELAY_CAUSES, " UNION ALL ")})
    GROUP BY airline, cause
)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY airline), 0) AS minutes_share FROM causes"""

_LEGS_CTES = f"""
f AS ({FLIGHTS}),
legs AS (
    SELECT *, (row_number() OVER rotation)::INT AS leg_no, lag(flight_id) OVER rotation AS previous_flight_id,
           lag(arr_delay_minutes) OVER rotation AS previous_arr_delay,
           lag(dest) OVER rotation = origin AS connects
    FROM f WHERE tail_number IS NOT NULL AND dep_hour IS NOT NULL
    WINDOW rotation AS (PARTITION BY tail_number, flight_date ORDER BY departs, flight_id)
)"""

PREVIOUS_LEG_DELAY = f"""
WITH {_LEGS_CTES}
SELECT flight_id, f.delayed, leg_no, previous_flight_id, previous_arr_delay, connects
FROM f LEFT JOIN legs USING (flight_id)"""

DELAY_CHAINS = f"""
WITH {_LEGS_CTES},
series AS (
    SELECT *, max(CASE WHEN delayed = 1 AND previous_arr_delay > 15 AND connects THEN 0 ELSE leg_no END)
                  OVER (PARTITION BY tail_number, flight_date ORDER BY leg_no) AS first_leg
    FROM legs
)
SELECT first(flight_id ORDER BY leg_no) AS first_flight_id, last(flight_id ORDER BY leg_no) AS last_flight_id,
       tail_number, flight_date, first(origin ORDER BY leg_no) AS start_origin,
       last(dest ORDER BY leg_no) AS end_dest, count(*)::INT AS legs, sum(arr_delay_minutes) AS total_minutes
FROM series GROUP BY tail_number, flight_date, first_leg HAVING count(*) > 1"""

_DELAY_BAND_TEMPLATE = """CASE WHEN @ <= 15 THEN 'on_time' WHEN @ <= 30 THEN '16_to_30' WHEN @ <= 60 THEN '31_to_60'
                WHEN @ <= 120 THEN '61_to_120' ELSE 'over_120' END"""

DELAY_CARRYOVER = f"""
WITH {_LEGS_CTES},
pairs(previous_band, next_band, n) AS (
    SELECT {expand_template(_DELAY_BAND_TEMPLATE, ["previous_arr_delay", "arr_delay_minutes"])}, count(*) FROM legs WHERE connects GROUP BY ALL
)
SELECT previous_band, next_band, n AS legs, n / sum(n) OVER (PARTITION BY previous_band) AS share FROM pairs"""

ROUTE_HISTORY_FEATURES = f"""
WITH f AS ({FLIGHTS}),
closing AS (
    SELECT origin, dest, flight_date, arr_delay_minutes AS last_arr_delay FROM f
    QUALIFY row_number() OVER (
        PARTITION BY origin, dest, flight_date ORDER BY departs DESC NULLS LAST, flight_id DESC) = 1
),
history AS (
    SELECT flight_id, flight_date, origin, dest, count(*) OVER earlier AS history_flights,
           avg(delayed) OVER earlier AS history_delay_rate
    FROM f WINDOW earlier AS (
        PARTITION BY origin, dest ORDER BY flight_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT h.*, last_arr_delay
FROM history h ASOF LEFT JOIN closing c ON h.origin = c.origin AND h.dest = c.dest AND h.flight_date > c.flight_date"""
