"""Reproducible samples and train/test splits of the cleaned flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.operators import sampling
from flightlens.operators.profiling import delay_overview, split_summary
from flightlens.plans.exploration import DELAY_PAIR_COLUMNS
from flightlens.queries import inputs
from flightlens.storage.formats import write_csv
from flightlens.storage.workspace import resolve_output_dir

# Six times the maximum standard deviation of a binary delay label (50 percentage points).
_MARGIN_PCT = 300


def flight_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a 1% sample of the cleaned flights to CSV for quick experiments."""
    columns = (
        "flight_id",
        "flight_date",
        "origin",
        "dest",
        "airline",
        "arr_delay_minutes",
        LABEL_COLUMN,
    )
    sample = sampling.sample_fraction(inputs.stage_flights(spark, data_dir, columns))
    write_csv(sample, f"{resolve_output_dir(spark, out_dir, 'sample')}/sample.csv")
    return sample


def delay_pair_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10,000 pairs of departure and arrival delays for a scatter plot."""
    return sampling.sample_n(inputs.stage_flights(spark, data_dir, DELAY_PAIR_COLUMNS))


def sampled_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the exploratory delay rates from the 1% sample, each with a margin of error."""
    flights = inputs.stage_flights(
        spark, data_dir, ["flight_id", "month", "day_of_week", "origin", LABEL_COLUMN]
    )
    return delay_overview(sampling.sample_fraction(flights)).select(
        "section",
        "item",
        F.col("flights").alias("sampled_flights"),
        "delay_pct",
        (_MARGIN_PCT / F.sqrt("flights")).alias("margin_pct"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned flights 80/20 into train and test sets, stratified by the delay label."""
    return sampling.stratified_split(
        inputs.stage_flights(spark, data_dir, ["flight_id", LABEL_COLUMN])
    )


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned flights at the cutoff date and return each split's row count and delay rate."""
    return split_summary(sampling.time_split(inputs.flights(spark, data_dir)))
