"""Column names shared across pipeline stages."""

LABEL_COLUMN = "delayed"

# Required fields: a flight record missing any of these is unusable.
CRITICAL_COLUMNS = ("flight_date", "origin", "dest", "arr_delay_minutes")

# Reported causes of a late arrival; each has a column named "<cause>_delay".
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
DELAY_COLUMNS = (
    "dep_delay_minutes",
    "arr_delay_minutes",
    *(f"{cause}_delay" for cause in DELAY_CAUSES),
)

# Daily weather: temperatures, precipitation, snow depth, wind speed, direction and gust, pressure, sunshine.
WEATHER_MEASURES = (
    "tavg",
    "tmin",
    "tmax",
    "prcp",
    "snow",
    "wspd",
    "wdir",
    "wpgt",
    "pres",
    "tsun",
)

# Maps the origin and destination airport columns to the prefix of their weather columns.
ENDPOINT_PREFIXES = {"origin": "", "dest": "dest_"}
WEATHER_COLUMNS = tuple(
    prefix + measure
    for prefix in ENDPOINT_PREFIXES.values()
    for measure in WEATHER_MEASURES
)

# Features derived from the flight schedule alone.
BASELINE_FEATURES = (
    "airline_code",
    "origin_code",
    "dest_code",
    "month",
    "day_of_week",
    "dep_hour",
    "is_weekend",
    "route_freq",
)

# Features looked up from training set statistics.
ENGINEERED_FEATURES = ("origin_day_volume", "te_origin_month", "te_route")
ALL_FEATURES = (*BASELINE_FEATURES, *WEATHER_COLUMNS, *ENGINEERED_FEATURES)

# Grouping keys for evaluation. A run is the scores of one model on one split.
RUN_KEYS = ("model", "split")
