"""Streaming queries that replay stored tables in batches, with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightlens.columns import CRITICAL_COLUMNS, LABEL_COLUMN, WEATHER_COLUMNS
from flightlens.frames import select_available
from flightlens.functions.flights import DEFAULT_LABEL_RULE, LabelRule
from flightlens.operators.cleaning import STATUS_FLAGS
from flightlens.operators.sampling import filter_split, time_split
from flightlens.queries import inputs
from flightlens.sources.tables import read_table
from flightlens.storage.workspace import resolve_output_dir
from flightlens.streaming.flights import (
    clean_arrivals,
    enrich_arrivals,
    save_weather_snapshot,
    track_origin_days,
)
from flightlens.streaming.monitor import monitor_models
from flightlens.streaming.replay import replay
from flightlens.streaming.scoring import score_arrivals
from flightlens.streaming.stations import upsert_readings

_FLIGHT_COLUMNS = ("flight_id", "flight_date", "origin", "dest")


def stream_clean_flights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Clean and label incoming flight records and append them to the output table."""
    output_path = resolve_output_dir(spark, out_dir, "clean-stream")
    flights = replay(
        partial(clean_arrivals, rule=rule),
        [read_table(spark, data_dir, "flights_raw")],
        output_path,
    )
    return flights.select(
        *_FLIGHT_COLUMNS,
        "airline",
        "month",
        "day_of_week",
        "dep_hour",
        "dep_delay_minutes",
        "arr_delay_minutes",
        LABEL_COLUMN
    )


def stream_enrich_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Join incoming flight records with weather, imputing missing values with precomputed training medians."""
    output_path = resolve_output_dir(spark, out_dir, "enrich-stream")
    train_df = filter_split(time_split(inputs.flights(spark, data_dir)), "train")
    save_weather_snapshot(
        train_df, inputs.load_weather_lookup(spark, data_dir), output_path
    )
    flights = replay(
        partial(enrich_arrivals, rule=rule),
        [read_table(spark, data_dir, "flights_raw")],
        output_path,
    )
    return select_available(flights, [*_FLIGHT_COLUMNS, LABEL_COLUMN, *WEATHER_COLUMNS])


def stream_origin_day_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Incrementally update each origin's daily flight count and delay rate, including late-arriving data."""
    output_path = resolve_output_dir(spark, out_dir, "origin-days")
    return replay(
        partial(track_origin_days, rule=rule),
        [_select_outcome_fields(spark, data_dir)],
        output_path,
    )


def stream_station_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, duplicate and revised readings, keeping the latest per station and date."""
    output_path = resolve_output_dir(spark, out_dir, "station-days")
    return replay(
        upsert_readings, [read_table(spark, data_dir, "station_daily")], output_path
    )


def stream_score_planned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each incoming planned flight once with the saved timetable model."""
    output_path = resolve_output_dir(spark, out_dir, "score-stream")
    job = partial(
        score_arrivals,
        bundle=inputs.build_timetable_model(spark, data_dir, output_path),
    )
    return replay(job, [read_table(spark, data_dir, "planned_flights")], output_path)


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Join the score and outcome streams and incrementally update each run's daily confusion matrix."""
    tables = [
        read_table(spark, data_dir, "score_log"),
        _select_outcome_fields(spark, data_dir),
    ]
    return replay(
        partial(monitor_models, rule=rule),
        tables,
        resolve_output_dir(spark, out_dir, "monitor"),
    )


def _select_outcome_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw flight records, selecting only the columns needed for filtering and labelling."""
    raw_df = read_table(spark, data_dir, "flights_raw")
    return select_available(
        raw_df, ["flight_id", *CRITICAL_COLUMNS, *STATUS_FLAGS, "loaded_at"]
    )
