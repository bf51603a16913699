"""Profile weather data coverage and the relationship between weather and flight delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.columns import ENDPOINT_PREFIXES, WEATHER_COLUMNS
from flightlens.frames import available_columns, union_by_name
from flightlens.functions.flights import weather_condition
from flightlens.functions.statistics import ratio_or_zero
from flightlens.operators.imputation import compute_monthly_fills
from flightlens.operators.profiling import SKETCH_ACCURACY, delay_aggregates
from flightlens.operators.weather import attached_columns, weather_value_counts
from flightlens.primitives.lookup import Lookup
from flightlens.session import run_concurrently
from flightlens.storage.formats import create_small_table
from flightlens.storage.staging import checkpoint_and_measure


def column_coverage(joined_df: DataFrame) -> DataFrame:
    """Count the non-null values in each weather column; ``kept`` is true if there is at least one."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("flights"),
            F.count(name).alias("measured"),
        )
        for name in available_columns(joined_df, WEATHER_COLUMNS)
    ]
    non_null_count = F.col("measured")
    return (
        joined_df.agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .withColumns(
            {
                "measured_share": ratio_or_zero(non_null_count, F.col("flights")),
                "kept": non_null_count > 0,
            }
        )
    )


def origin_coverage(flights_df: DataFrame, weather: Lookup) -> DataFrame:
    """For each origin, count the flights with a weather match at each endpoint and the days without origin weather."""
    for endpoint in ENDPOINT_PREFIXES:
        date_lookup = weather.view(
            {endpoint: "origin", "flight_date": "weather_date"},
            {f"{endpoint}_day": "weather_date"},
        )
        flights_df = date_lookup.attach(flights_df)
    origin_matched = F.col("origin_day").isNotNull()
    dest_matched = F.col("dest_day").isNotNull()
    counts = {
        "flights": F.count("*"),
        "origin_matched": F.count_if(origin_matched),
        "dest_matched": F.count_if(dest_matched),
        "both_matched": F.count_if(origin_matched & dest_matched),
    }
    daily_df = flights_df.groupBy("origin", "flight_date").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return daily_df.groupBy("origin").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("*").alias("flight_days"),
        F.count_if(F.col("origin_matched") == 0).alias("days_without_weather"),
    )


def compare_imputation_modes(flights_df: DataFrame, weather: Lookup) -> DataFrame:
    """Compare table-wide and per-origin median imputation by nulls filled and mean absolute difference per column.

    All nulls for a given origin, month and column get the same two fill values, so neither imputed table is built.
    """
    spark = flights_df.sparkSession
    counts = checkpoint_and_measure(
        weather_value_counts(flights_df, weather, ["origin", "month"])
    )
    join_keys = ["column_name", "month"]

    def build_table_wide_lookup() -> Lookup:
        pooled_counts = checkpoint_and_measure(
            counts.frame.groupBy(*join_keys, "value").agg(
                F.sum("weight").alias("weight")
            )
        )
        return Lookup.build(
            compute_monthly_fills(pooled_counts).select(
                *join_keys, F.col("fill").alias("wide_fill")
            ),
            join_keys,
        )

    per_origin_df, table_wide_lookup = run_concurrently(
        spark,
        [lambda: compute_monthly_fills(counts, ["origin"]), build_table_wide_lookup],
    )
    all_columns_df = create_small_table(
        spark, [[name] for name in attached_columns(weather)], "column_name string"
    )
    null_count = F.col("gaps")
    abs_diff = F.abs(F.col("fill") - F.col("wide_fill"))
    count_sources = {
        "gaps": null_count,
        "filled_table_wide": F.col("wide_fill"),
        "filled_per_origin": F.col("fill"),
    }
    filled_by_both = F.sum(F.when(abs_diff.isNotNull(), null_count))
    return (
        union_by_name([table_wide_lookup.attach(per_origin_df), all_columns_df])
        .groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(value.isNotNull(), null_count).otherwise(0)).alias(name)
                for name, value in count_sources.items()
            ),
            F.try_divide(F.sum(null_count * abs_diff), filled_by_both).alias(
                "mean_abs_difference"
            ),
        )
    )


def delay_rate_by_weather(joined_df: DataFrame) -> DataFrame:
    """Compute the delay rate and mean arrival delay by origin and destination weather condition."""
    conditions = [
        weather_condition(F.col(f"{prefix}snow"), F.col(f"{prefix}prcp")).alias(
            f"{endpoint}_condition"
        )
        for endpoint, prefix in ENDPOINT_PREFIXES.items()
    ]
    return joined_df.groupBy(*conditions).agg(
        *delay_aggregates(), F.avg("arr_delay_minutes").alias("mean_arr_delay")
    )


def approx_monthly_medians(joined_df: DataFrame) -> DataFrame:
    """Approximate each weather column's monthly median in one pass and bounded memory using mergeable sketches."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("measured"),
            F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias("approx_median"),
        )
        for name in available_columns(joined_df, WEATHER_COLUMNS)
    ]
    return (
        joined_df.groupBy("month")
        .agg(F.array(*column_stats).alias("columns"))
        .select("month", F.inline("columns"))
    )
