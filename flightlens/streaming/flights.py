"""Streaming jobs that clean, enrich and aggregate raw flight records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.flights import DEFAULT_LABEL_RULE, LabelRule
from flightlens.operators.cleaning import cleaning_audit, clean_completed_flights
from flightlens.operators.imputation import TrainMedians
from flightlens.operators.profiling import delay_aggregates
from flightlens.operators.weather import (
    AIRPORT_DAY_KEYS,
    attach_weather,
    attached_columns,
    weather_value_counts,
)
from flightlens.primitives.lookup import Lookup
from flightlens.session import run_concurrently
from flightlens.storage.commits import pin_settings
from flightlens.storage.files import exists, write_report
from flightlens.storage.formats import scan_parquet
from flightlens.storage.merge_table import MergeTable, period_partition
from flightlens.streaming.runner import (
    append_batch,
    drain,
    read_appended_batches,
    read_input_stream,
)


def read_clean_flight_stream(
    spark: SparkSession, inbox: str, folder: str, rule: LabelRule
) -> DataFrame:
    """Return a stream of cleaned flights, pinning the label rule for the output in ``folder``."""
    pin_settings(spark, folder, label_rule=rule.name)
    return clean_completed_flights(
        read_input_stream(spark, inbox, "flights_raw"), rule=rule
    )


def clean_arrivals(
    spark: SparkSession, inbox: str, folder: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Clean new records and append them to ``flights``, appending each micro-batch's counts to ``audit``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            f"{folder}/flights": clean_completed_flights(batch_df, rule=rule),
            f"{folder}/audit": cleaning_audit(batch_df),
        }
        run_concurrently(
            spark,
            [partial(append_batch, df, path, batch_id) for path, df in outputs.items()],
        )

    pin_settings(spark, folder, label_rule=rule.name)
    raw_stream = read_input_stream(spark, inbox, "flights_raw")
    drain(raw_stream, folder, process_batch)
    if exists(spark, f"{folder}/audit"):
        audit_df = scan_parquet(spark, f"{folder}/audit").drop("batch_id")
        write_report(
            spark,
            folder,
            **audit_df.groupBy().sum().toDF(*audit_df.columns).first().asDict(),
        )
    return read_appended_batches(
        spark, f"{folder}/flights", clean_completed_flights(raw_stream).schema
    )


def save_weather_snapshot(train_df: DataFrame, weather: Lookup, folder: str) -> None:
    """Save the weather lookup and its training-set medians for use by ``enrich_arrivals``."""
    weather.save(f"{folder}/weather")
    medians = TrainMedians.from_counts(
        weather_value_counts(train_df, weather), attached_columns(weather)
    )
    medians.save(train_df.sparkSession, f"{folder}/medians.json")


def enrich_arrivals(
    spark: SparkSession, inbox: str, folder: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Join new cleaned flights to the weather snapshot, impute with the saved medians and append to ``flights``."""
    weather = Lookup.load(spark, f"{folder}/weather", AIRPORT_DAY_KEYS)
    medians = TrainMedians.load(spark, f"{folder}/medians.json")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            medians.transform(attach_weather(batch_df, weather)),
            f"{folder}/flights",
            batch_id,
        )

    stream = read_clean_flight_stream(spark, inbox, folder, rule)
    drain(stream, folder, process_batch)
    with_weather = stream.withColumns(
        dict.fromkeys(medians.medians, F.lit(None).cast("double"))
    )
    return read_appended_batches(spark, f"{folder}/flights", with_weather.schema)


def track_origin_days(
    spark: SparkSession, inbox: str, folder: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Upsert the flight count, delay rate and maximum delay per origin and flight date into ``origin_days``.

    The state store holds one row per origin and date, regardless of the number of flights.
    """
    keys = ["origin", "flight_date"]
    daily_stats = (
        read_clean_flight_stream(spark, inbox, folder, rule)
        .groupBy(*keys)
        .agg(*delay_aggregates(), F.max("arr_delay_minutes").alias("max_arr_delay"))
    )
    table = MergeTable(
        spark,
        f"{folder}/origin_days",
        daily_stats.schema,
        keys,
        period_partition("flight_date", "month"),
    )
    drain(
        daily_stats,
        folder,
        lambda batch_df, _: table.merge(batch_df),
        mode="update",
        state=True,
    )
    return table.read()
