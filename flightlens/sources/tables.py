"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from flightlens.columns import WEATHER_MEASURES
from flightlens.errors import MissingInputError
from flightlens.storage.files import exists
from flightlens.storage.formats import scan_csv, scan_parquet
from flightlens.storage.staging import stage

# Maps the headers of the on-time performance extracts to standard column names.
FLIGHT_HEADERS = {
    "FlightDate": "flight_date",
    "Quarter": "quarter",
    "Month": "month",
    "DayOfMonth": "day_of_month",
    "DayOfWeek": "day_of_week",
    "IATA_Code_Operating_Airline": "airline",
    "Tail_Number": "tail_number",
    "Flight_Number_Operating_Airline": "flight_number",
    "Origin": "origin",
    "OriginCityName": "origin_city_name",
    "Dest": "dest",
    "DestCityName": "dest_city_name",
    "CRSDepTime": "crs_dep_time",
    "DepTime": "dep_time",
    "DepDelayMinutes": "dep_delay_minutes",
    "DepartureDelayGroups": "departure_delay_groups",
    "CRSArrTime": "crs_arr_time",
    "ArrTime": "arr_time",
    "ArrDelayMinutes": "arr_delay_minutes",
    "ArrivalDelayGroups": "arrival_delay_groups",
    "Cancelled": "cancelled",
    "CancellationCode": "cancellation_code",
    "Diverted": "diverted",
    "CarrierDelay": "carrier_delay",
    "WeatherDelay": "weather_delay",
    "NASDelay": "nas_delay",
    "SecurityDelay": "security_delay",
    "LateAircraftDelay": "late_aircraft_delay",
}

_ID = LongType()
_TEXT = StringType()
_NUMBER = DoubleType()
_MOMENT = TimestampNTZType()
_PLAN_FIELDS = (
    "flight_date",
    "airline",
    "flight_number",
    "origin",
    "dest",
    "crs_dep_time",
)
_FEED_FIELDS = (
    "station",
    "time",
    "tavg",
    "tmin",
    "tmax",
    "prcp",
    "snow",
    "wd",
    "wsp",
    "gust",
    "pres",
    "tsun",
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "flights_raw": _build_schema(
        flight_id=_ID,
        **dict.fromkeys(FLIGHT_HEADERS.values(), _TEXT),
        loaded_at=_MOMENT,
    ),
    "extract_lines": _build_schema(file_path=_TEXT, line_no=_ID, line_text=_TEXT),
    "planned_flights": _build_schema(plan_id=_ID, **dict.fromkeys(_PLAN_FIELDS, _TEXT)),
    "score_log": _build_schema(
        flight_id=_ID, model=_TEXT, split=_TEXT, score=_NUMBER, scored_at=_MOMENT
    ),
    "airports": _build_schema(code=_TEXT, lat=_NUMBER, lon=_NUMBER),
    "stations": _build_schema(
        station_id=_TEXT, station_name=_TEXT, lat=_NUMBER, lon=_NUMBER
    ),
    "station_daily": _build_schema(
        obs_id=_ID,
        station_id=_TEXT,
        time=DateType(),
        **dict.fromkeys(WEATHER_MEASURES, _NUMBER),
        loaded_at=_MOMENT,
    ),
    "weather_feed": _build_schema(
        feed_id=_ID, **dict.fromkeys(_FEED_FIELDS, _TEXT), loaded_at=_MOMENT
    ),
}

# Surrogate key columns, generated at load time if the CSV file does not have them.
_ROW_ID_COLUMNS = {
    "flights_raw": "flight_id",
    "planned_flights": "plan_id",
    "station_daily": "obs_id",
    "weather_feed": "feed_id",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, falling back to ``<name>.csv`` with a header row."""
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"):
        if exists(spark, path):
            return read_table_at(spark, path, name)
    raise MissingInputError(
        f"Input table {name} not found: no {name}.parquet or {name}.csv in {data_dir}"
    )


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the named input table from ``path``, as CSV if it ends in ``.csv`` and as Parquet otherwise."""
    return (
        _load_csv(scan_csv(spark, path), name)
        if path.endswith(".csv")
        else scan_parquet(spark, path)
    )


def _load_csv(raw_df: DataFrame, name: str) -> DataFrame:
    """Standardize column names, cast to the declared types, and generate row IDs in file order if missing."""
    raw_df = raw_df.toDF(
        *(FLIGHT_HEADERS.get(header, header) for header in raw_df.columns)
    )
    declared_fields = [field for field in SCHEMAS[name] if field.name in raw_df.columns]
    typed_df = raw_df.withColumns(
        {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in declared_fields
        }
    )
    if name not in _ROW_ID_COLUMNS or _ROW_ID_COLUMNS[name] in typed_df.columns:
        return typed_df
    return stage(
        typed_df.select(
            F.monotonically_increasing_id().alias(_ROW_ID_COLUMNS[name]), "*"
        )
    )
