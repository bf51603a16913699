"""Normalize daily airport weather and join it to flights by origin and destination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.columns import ENDPOINT_PREFIXES, WEATHER_MEASURES
from flightlens.frames import available_columns, keep_latest, require_columns
from flightlens.functions.text import is_present, parse_date, parse_number
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.medians import value_counts

AIRPORT_DAY_KEYS = ("origin", "weather_date")

# Alternative column names used by data providers, in order of precedence.
COLUMN_ALIASES = {
    "weather_date": ("date", "time"),
    "origin": ("Origin", "station"),
    "wspd": ("wsp", "ws"),
    "wdir": ("wd",),
    "wpgt": ("gust",),
}


def parse_weather_feed(
    feed_df: DataFrame, version_column: str = "feed_id"
) -> DataFrame:
    """Convert a provider's feed to the standard schema, dropping rows without an airport or a date.

    A standard name takes precedence over its aliases. Missing measures are skipped and unknown columns dropped.
    """
    for name, aliases in COLUMN_ALIASES.items():
        matches = available_columns(feed_df, (name, *aliases))
        if matches and matches[0] != name:
            feed_df = feed_df.withColumnRenamed(matches[0], name)
    require_columns(feed_df, [*AIRPORT_DAY_KEYS, version_column], "the weather")
    parsed_df = feed_df.where(is_present(F.col("origin"))).select(
        "origin",
        parse_date(F.col("weather_date")).alias("weather_date"),
        version_column,
        *(
            parse_number(F.col(name)).alias(name)
            for name in available_columns(feed_df, WEATHER_MEASURES)
        ),
    )
    return parsed_df.where(F.col("weather_date").isNotNull())


def normalize_weather(feed_df: DataFrame, version_column: str = "feed_id") -> DataFrame:
    """Parse the feed and deduplicate by airport and day, keeping the entire highest-version row, nulls included."""
    return keep_latest(
        parse_weather_feed(feed_df, version_column), AIRPORT_DAY_KEYS, version_column
    ).drop(version_column)


def build_weather_lookup(feed_df: DataFrame, version_column: str = "feed_id") -> Lookup:
    """Build a lookup of normalized weather, with its size measured for joining."""
    return Lookup.build(normalize_weather(feed_df, version_column), AIRPORT_DAY_KEYS)


def weather_lookup_for(weather: Lookup, endpoint: str) -> Lookup:
    """Return a view of the lookup with the join keys and column prefix of ``endpoint`` (``origin`` or ``dest``)."""
    value_columns = [
        name for name in weather.frame.columns if name not in AIRPORT_DAY_KEYS
    ]
    return weather.view(
        {endpoint: "origin", "flight_date": "weather_date"},
        {ENDPOINT_PREFIXES[endpoint] + name: name for name in value_columns},
    )


def attach_weather(
    flights_df: DataFrame, weather: Lookup, like: DataFrame | None = None
) -> DataFrame:
    """Left join departure-day weather for origin and destination, preserving the row count. Missing values stay null."""
    joined_df = flights_df
    for endpoint in ENDPOINT_PREFIXES:
        joined_df = weather_lookup_for(weather, endpoint).attach(
            joined_df, like=flights_df if like is None else like
        )
    return joined_df


def attached_columns(weather: Lookup) -> list[str]:
    """Return the names of the measure columns that ``attach_weather`` adds."""
    return [
        prefix + name
        for prefix in ENDPOINT_PREFIXES.values()
        for name in available_columns(weather.frame, WEATHER_MEASURES)
    ]


def weather_value_counts(
    flights_df: DataFrame, weather: Lookup, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_counts`` for the columns that ``attach_weather`` would add, counting each flight once.

    Flights are pre-aggregated by airport and day, so only those counts are joined and unpivoted.
    """
    airport_by_prefix = F.map_from_arrays(
        F.lit(list(ENDPOINT_PREFIXES.values())), F.array(*ENDPOINT_PREFIXES)
    )
    airport_days_df = flights_df.select(
        *by, "flight_date", F.explode(airport_by_prefix).alias("prefix", "airport")
    )
    airport_days_df = airport_days_df.groupBy(*airport_days_df.columns).count()
    measures = available_columns(weather.frame, WEATHER_MEASURES)
    airport_weather = weather.view(
        {"airport": "origin", "flight_date": "weather_date"},
        dict(zip(measures, measures)),
    )
    counts_df = value_counts(
        airport_weather.attach(airport_days_df),
        [*by, "prefix"],
        measures,
        F.col("count"),
    )
    return counts_df.withColumn("column_name", F.concat("prefix", "column_name")).drop(
        "prefix"
    )
