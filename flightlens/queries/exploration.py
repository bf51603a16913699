"""Exploratory queries on arrival delays by airport, route, schedule and cause."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.columns import LABEL_COLUMN
from flightlens.operators import profiling, sequences
from flightlens.plans.exploration import write_eda_report
from flightlens.queries import inputs
from flightlens.storage.workspace import resolve_output_dir


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the EDA chart data: delay rate overall, by month, by day of week and for the busiest origins."""
    return write_eda_report(
        inputs.flights(spark, data_dir), resolve_output_dir(spark, out_dir, "eda")
    )


def delay_rate_top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate for the ten busiest origins."""
    return profiling.delay_rate_top_origins(inputs.flights(spark, data_dir))


def distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned flights per origin."""
    return profiling.distinct_origins(inputs.flights(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten busiest origins and the ten busiest destinations."""
    return profiling.top_airports(inputs.flights(spark, data_dir))


def busiest_origin_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned flights to departures from the ten busiest origins, for hub-level analysis."""
    hub_flights_df = profiling.keep_top_groups(
        inputs.flights(spark, data_dir), "origin"
    )
    return hub_flights_df.select(
        "flight_id",
        "flight_date",
        "origin",
        "dest",
        "airline",
        "arr_delay_minutes",
        LABEL_COLUMN,
    )


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's delay rate under the ``> 15`` and ``>= 15`` minute label definitions."""
    return profiling.label_rule_comparison(inputs.flights(spark, data_dir))


def dep_arr_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between departure delay and arrival delay."""
    return profiling.dep_arr_correlation(inputs.flights(spark, data_dir))


def delay_rate_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate by departure hour for the ten busiest origins, split by weekday and weekend."""
    return profiling.delay_rate_by_schedule(inputs.flights(spark, data_dir))


def delay_rate_by_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each origin's delay rate on days above its median flight volume with its rate on other days."""
    return profiling.delay_rate_by_congestion(inputs.flights(spark, data_dir))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each route: flight and airline counts, delay rate, median delay and the return route's delay rate."""
    return profiling.route_delay_profile(inputs.flights(spark, data_dir))


def airline_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by reported cause."""
    return profiling.airline_delay_causes(inputs.flights(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of arrival delay per origin."""
    return profiling.approx_delay_quantiles(inputs.flights(spark, data_dir))


def previous_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flight, return the arrival delay of the same aircraft's previous leg that day."""
    return sequences.previous_leg_delay(inputs.load_timed_flights(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of consecutive delayed legs in aircraft rotations, with their start, end and total delay."""
    return sequences.delay_chains(inputs.load_timed_flights(spark, data_dir))


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of an aircraft's next-leg delay band for each delay band of the previous leg."""
    return sequences.delay_carryover(inputs.load_timed_flights(spark, data_dir))


def route_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flight, compute its route's historical delay rate and most recent delay, using earlier days only."""
    return sequences.route_history(inputs.load_timed_flights(spark, data_dir))
