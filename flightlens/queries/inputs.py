"""Loaders for the intermediate tables shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlens.columns import LABEL_COLUMN
from flightlens.evaluation.scores import label_scores
from flightlens.frames import select_available
from flightlens.functions.flights import DEFAULT_LABEL_RULE, LabelRule
from flightlens.models.bundle import ModelBundle
from flightlens.operators.cleaning import clean_completed_flights, clean_planned_flights
from flightlens.operators.encoding import encode_airline
from flightlens.operators.imputation import FilledWeather, enrich_with_weather
from flightlens.operators.sampling import time_split
from flightlens.operators.sequences import clean_timed_flights
from flightlens.operators.weather import build_weather_lookup
from flightlens.plans.training import FeatureTable, train_timetable_model
from flightlens.primitives.lookup import Lookup
from flightlens.session import run_concurrently
from flightlens.sources.tables import read_table
from flightlens.storage.staging import stage

_MODEL_COLUMNS = (
    "flight_id",
    "flight_date",
    "airline",
    "origin",
    "dest",
    "month",
    "day_of_week",
    "dep_hour",
    LABEL_COLUMN,
)


def flights(
    spark: SparkSession, data_dir: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Return the cleaned flights without materializing them, so each action reparses the raw data."""
    return clean_completed_flights(
        read_table(spark, data_dir, "flights_raw"), rule=rule
    )


def stage_flights(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = _MODEL_COLUMNS,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Materialize selected columns of the cleaned flights so multi-pass jobs parse the raw data only once."""
    return stage(select_available(flights(spark, data_dir, rule), columns))


def load_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all columns of the cleaned flights and add ``airline_code``."""
    return encode_airline(stage(flights(spark, data_dir)))


def load_timed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned flights with their tail numbers and scheduled times."""
    return clean_timed_flights(read_table(spark, data_dir, "flights_raw"))


def load_planned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid planned flights, deduplicated."""
    return clean_planned_flights(
        read_table(spark, data_dir, "planned_flights")
    ).distinct()


def load_weather_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Load the vendor weather feed as a lookup table keyed by airport and date."""
    return build_weather_lookup(read_table(spark, data_dir, "weather_feed"))


def load_enriched_flights(
    spark: SparkSession, data_dir: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Load the cleaned flights' model columns joined with vendor weather, imputed with monthly medians."""
    return stage(enrich_with_weather(*_load_flights_and_weather(spark, data_dir, rule)))


def load_flights_and_filled_weather(
    spark: SparkSession, data_dir: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> tuple[DataFrame, FilledWeather]:
    """Return both sides of the ``load_enriched_flights`` join, for jobs that join weather while building features."""
    staged_flights, weather = _load_flights_and_weather(spark, data_dir, rule)
    return staged_flights, FilledWeather.fit(staged_flights, weather)


def build_feature_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> FeatureTable:
    """Build all features for the enriched flights, fitting on the flights before the cutoff date."""
    staged_flights, weather = load_flights_and_filled_weather(spark, data_dir)
    return FeatureTable.build(time_split(staged_flights), path=path, weather=weather)


def build_timetable_model(
    spark: SparkSession, data_dir: str, output_path: str
) -> ModelBundle:
    """Train a logistic model on timetable features, save it under ``output_path`` and return the reloaded bundle."""
    return ModelBundle.load(
        spark, train_timetable_model(stage_flights(spark, data_dir), output_path)
    )


def load_labelled_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the logged scores joined with each flight's label and ``extra_columns``."""
    outcomes = flights(spark, data_dir)
    if "airline_code" in extra_columns:
        outcomes = encode_airline(outcomes)
    return label_scores(
        read_table(spark, data_dir, "score_log"), outcomes, extra_columns
    )


def _load_flights_and_weather(
    spark: SparkSession, data_dir: str, rule: LabelRule
) -> tuple[DataFrame, Lookup]:
    tasks = [
        lambda: stage_flights(spark, data_dir, rule=rule),
        lambda: load_weather_lookup(spark, data_dir),
    ]
    return tuple(run_concurrently(spark, tasks))
