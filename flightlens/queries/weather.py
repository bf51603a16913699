"""Queries for building airport weather data, joining it to flights and measuring its coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN, WEATHER_COLUMNS
from flightlens.frames import select_available
from flightlens.operators import stations, weather, weather_profile
from flightlens.plans import weather as jobs
from flightlens.plans.incremental import JoinedFlights
from flightlens.primitives.lookup import Lookup
from flightlens.queries import inputs
from flightlens.session import run_concurrently
from flightlens.sources.tables import read_table
from flightlens.storage.workspace import resolve_output_dir

_FLIGHT_COLUMNS = ("flight_id", "flight_date", "origin", "dest")
_JOINED_COLUMNS = (*_FLIGHT_COLUMNS, "month", LABEL_COLUMN, *WEATHER_COLUMNS)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listed airport to its nearest weather station."""
    return stations.nearest_station(
        read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "stations")
    )


def latest_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the station archive, keeping the latest record per station and date."""
    return stations.latest_station_days(read_table(spark, data_dir, "station_daily"))


def build_airport_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write 2020 daily weather for each listed airport from its nearest station's archive."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("airports", "stations", "station_daily")
    ]
    return jobs.build_airport_weather(
        *tables, resolve_output_dir(spark, out_dir, "weather")
    )


def normalize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the vendor weather feed to the standard schema and deduplicate by airport and date."""
    return weather.normalize_weather(read_table(spark, data_dir, "weather_feed"))


def join_flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the cleaned flights with observed origin and destination weather, without imputation."""
    return select_available(
        _join_flights_with_weather(spark, data_dir), _JOINED_COLUMNS
    )


def enrich_with_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned flights with origin and destination weather, imputing missing values with monthly medians."""
    output_path = resolve_output_dir(spark, out_dir, "enriched")
    return select_available(
        jobs.enrich_and_store(*_load_flights_and_weather(spark, data_dir), output_path),
        _JOINED_COLUMNS,
    )


def enrich_partitioned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned flights with weather, partitioned by origin, imputing missing values per origin."""
    output_path = resolve_output_dir(spark, out_dir, "enriched")
    return select_available(
        jobs.enrich_by_origin(*_load_flights_and_weather(spark, data_dir), output_path),
        _JOINED_COLUMNS,
    )


def enrich_from_station_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the airport weather file from the nearest stations, then write the cleaned flights enriched with it."""
    output_path = resolve_output_dir(spark, out_dir, "enriched")

    def build_archive_lookup() -> Lookup:
        build_airport_weather(spark, data_dir, f"{output_path}/weather")
        return jobs.load_airport_weather(spark, f"{output_path}/weather")

    join_inputs = run_concurrently(
        spark,
        [lambda: inputs.load_clean_flights(spark, data_dir), build_archive_lookup],
    )
    return select_available(
        jobs.enrich_and_store(*join_inputs, output_path), _JOINED_COLUMNS
    )


def refresh_revised_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_built: date = date(2020, 11, 1),
) -> DataFrame:
    """Join flights with weather loaded before ``first_built``, then apply later records to affected flights only."""
    feed = read_table(spark, data_dir, "weather_feed")
    is_initial_load = F.col("loaded_at") < first_built
    flights = inputs.flights(spark, data_dir).select(
        *_FLIGHT_COLUMNS, "month", LABEL_COLUMN
    )
    store = JoinedFlights.create(
        flights,
        feed.where(is_initial_load),
        resolve_output_dir(spark, out_dir, "joined"),
    )
    changed_df = store.refresh(feed.where(~is_initial_load))
    return select_available(
        changed_df,
        [*_FLIGHT_COLUMNS, "origin_changed", "dest_changed", *WEATHER_COLUMNS],
    )


def weather_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-null coverage of each weather column and identify all-null columns."""
    return weather_profile.column_coverage(_join_flights_with_weather(spark, data_dir))


def origin_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed weather coverage of each origin's flights, to show where more stations are needed."""
    return weather_profile.origin_coverage(
        inputs.flights(spark, data_dir), inputs.load_weather_lookup(spark, data_dir)
    )


def imputation_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare table-wide and per-origin imputation for each weather column."""
    flights = inputs.flights(spark, data_dir)
    return weather_profile.compare_imputation_modes(
        flights, inputs.load_weather_lookup(spark, data_dir)
    )


def delay_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay rates grouped by rain and snow conditions at the origin and destination."""
    return weather_profile.delay_rate_by_weather(
        _join_flights_with_weather(spark, data_dir)
    )


def approx_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly weather medians in a single pass."""
    return weather_profile.approx_monthly_medians(
        _join_flights_with_weather(spark, data_dir)
    )


def _join_flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.attach_weather(
        inputs.flights(spark, data_dir), inputs.load_weather_lookup(spark, data_dir)
    )


def _load_flights_and_weather(spark: SparkSession, data_dir: str) -> list:
    feed = read_table(spark, data_dir, "weather_feed")
    return run_concurrently(
        spark,
        [
            lambda: inputs.load_clean_flights(spark, data_dir),
            lambda: weather.build_weather_lookup(feed),
        ],
    )
