"""Descriptive statistics for clean flights. Each query aggregates first, so only counts are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.columns import DELAY_CAUSES, LABEL_COLUMN
from flightlens.frames import shuffle_join, top_k_per_group
from flightlens.functions.flights import delay_label, is_weekend
from flightlens.functions.statistics import correlation
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.medians import weighted_medians
from flightlens.storage.staging import checkpoint

# At this accuracy, the quantile sketch has a rank error of at most 0.02%.
SKETCH_ACCURACY = 5_000

_MONTHS = 12


def delay_aggregates() -> list[Column]:
    """Return aggregate expressions for ``flights``, ``delayed_flights`` and their ratio, ``delay_rate``."""
    flight_count = F.count("*")
    delayed_count = F.sum(LABEL_COLUMN)
    return [
        flight_count.alias("flights"),
        delayed_count.alias("delayed_flights"),
        (delayed_count / flight_count).alias("delay_rate"),
    ]


def delay_rate(
    flights: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the flight count, delayed flight count and delay rate, overall or per group."""
    return flights.groupBy(*group_cols).agg(*delay_aggregates())


def distinct_origins(flights: DataFrame) -> DataFrame:
    """Count ``flights`` per origin, sorted by airport code."""
    return (
        flights.groupBy("origin").agg(F.count("*").alias("flights")).orderBy("origin")
    )


def delay_rate_top_origins(flights: DataFrame, k: int = 10) -> DataFrame:
    """Compute the delay rate at the ``k`` busiest origins, sorted by airport code."""
    return (
        delay_rate(flights, ["origin"])
        .orderBy(F.desc("flights"), "origin")
        .limit(k)
        .orderBy("origin")
    )


def top_k_counts(flights: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values of ``key`` with their flight counts, breaking ties by ascending value."""
    return (
        flights.groupBy(key)
        .agg(F.count("*").alias("flights"))
        .orderBy(F.desc("flights"), key)
        .limit(k)
    )


def keep_top_groups(flights: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Filter to rows whose ``key`` value is among the ``k`` most frequent."""
    return Lookup.build(top_k_counts(flights, key, k), [key]).attach(flights, "semi")


def top_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest origins and destinations, computed in a single pass over the flights."""
    airport_by_role = F.create_map(F.lit("origin"), "origin", F.lit("dest"), "dest")
    route_counts = flights.groupBy("origin", "dest").count()
    counts = route_counts.select(
        "count", F.explode(airport_by_role).alias("role", "code")
    )
    counts = counts.groupBy("role", "code").agg(F.sum("count").alias("flights"))
    ranked_df = top_k_per_group(counts, ["role"], [F.desc("flights"), "code"], k)
    return ranked_df.select("role", "place", "code", "flights")


def delay_overview(flights: DataFrame, num_origins: int = 10) -> DataFrame:
    """Compute the delay percentage overall, by month, by day of week and for the busiest origins in a single pass."""
    dimensions = {
        "overall": F.lit("all"),
        **{
            name: F.col(name).cast("string")
            for name in ("month", "day_of_week", "origin")
        },
    }
    dimension_map = F.map_from_arrays(
        F.lit(list(dimensions)), F.array(*dimensions.values())
    )
    totals = (
        delay_rate(flights, ["month", "day_of_week", "origin"])
        .select(
            "flights",
            "delayed_flights",
            F.explode(dimension_map).alias("section", "item"),
        )
        .groupBy("section", "item")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("delayed_flights").alias("delayed_flights"),
        )
    )
    return (
        top_k_per_group(
            totals, ["section"], [F.desc("flights"), "item"], max(num_origins, _MONTHS)
        )
        .where((F.col("section") != "origin") | (F.col("place") <= num_origins))
        .drop("place")
        .withColumn("delay_pct", 100 * F.col("delayed_flights") / F.col("flights"))
    )


def split_summary(flights: DataFrame) -> DataFrame:
    """Compute the row count, delay rate and date range of each split."""
    return flights.groupBy("split").agg(
        *delay_aggregates(),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )


def label_rule_comparison(flights: DataFrame) -> DataFrame:
    """Compare each airline's delay rate under the exclusive (> 15 minutes) and inclusive (>= 15 minutes) thresholds."""
    arr_delay = F.col("arr_delay_minutes")
    counts = flights.groupBy("airline").agg(
        F.count("*").alias("flights"),
        F.sum(delay_label(arr_delay)).alias("delayed_over"),
        F.sum(delay_label(arr_delay, inclusive=True)).alias("delayed_from"),
    )
    return counts.withColumns(
        {
            f"rate_{rule}": F.col(f"delayed_{rule}") / F.col("flights")
            for rule in ("over", "from")
        }
    )


def dep_arr_correlation(flights: DataFrame) -> DataFrame:
    """Return a single row with the mean departure and arrival delays and their correlation."""
    dep_delay = F.col("dep_delay_minutes")
    arr_delay = F.col("arr_delay_minutes")
    return flights.agg(
        F.count("*").alias("flights"),
        F.avg(dep_delay).alias("mean_dep_delay"),
        F.avg(arr_delay).alias("mean_arr_delay"),
        correlation(dep_delay, arr_delay).alias("correlation"),
    )


def delay_rate_by_schedule(flights: DataFrame, num_origins: int = 10) -> DataFrame:
    """Compute the busiest origins' delay rates by hour and weekend flag, with lift over each origin's overall rate."""
    weekend_flag = is_weekend(F.col("day_of_week")).alias("is_weekend")
    hourly_rates = checkpoint(delay_rate(flights, ["origin", weekend_flag, "dep_hour"]))
    flight_count = F.sum("flights")
    origin_totals = hourly_rates.groupBy("origin").agg(
        flight_count.alias("traffic"),
        (F.sum("delayed_flights") / flight_count).alias("origin_rate"),
    )
    top_origins = Lookup.build(
        origin_totals.orderBy(F.desc("traffic"), "origin").limit(num_origins),
        ["origin"],
    )
    lift = F.try_divide("delay_rate", "origin_rate")
    return top_origins.attach(hourly_rates, "inner").select(
        *hourly_rates.columns, lift.alias("lift")
    )


def delay_rate_by_congestion(flights: DataFrame) -> DataFrame:
    """Compare each origin's delay rate on days above its median daily volume with its rate on all other days."""
    daily_rates = checkpoint(delay_rate(flights, ["origin", "flight_date"]))
    volumes = daily_rates.select(
        "origin", F.col("flights").alias("value"), F.lit(1).alias("weight")
    )
    medians = Lookup.build(weighted_medians(volumes, ["origin"]), ["origin"])
    is_busy = F.col("flights") > F.col("median")
    bucket_filters = {"busy": is_busy, "other": ~is_busy}

    def sum_bucket(bucket: str, column: str) -> Column:
        return F.sum(F.when(bucket_filters[bucket], F.col(column)).otherwise(0))

    return (
        medians.attach(daily_rates)
        .groupBy("origin", F.col("median").alias("median_volume"))
        .agg(
            *(
                sum_bucket(bucket, "flights").alias(f"{bucket}_flights")
                for bucket in bucket_filters
            ),
            *(
                F.try_divide(
                    sum_bucket(bucket, "delayed_flights"), sum_bucket(bucket, "flights")
                ).alias(f"{bucket}_rate")
                for bucket in bucket_filters
            ),
        )
    )


def route_delay_profile(flights: DataFrame) -> DataFrame:
    """Compute per-route flight and airline counts, delay rate, median delay of late flights and return delay rate."""
    route_keys = ["origin", "dest"]
    late_minutes = F.when(F.col(LABEL_COLUMN) == 1, F.col("arr_delay_minutes")).alias(
        "value"
    )
    counts = checkpoint(
        flights.groupBy(*route_keys, "airline", late_minutes).agg(
            F.count("*").alias("weight")
        )
    )
    delayed_count = F.sum(
        F.when(F.col("value").isNotNull(), F.col("weight")).otherwise(0)
    )
    route_stats = counts.groupBy(*route_keys).agg(
        F.sum("weight").alias("flights"),
        F.count_distinct("airline").alias("airlines"),
        (delayed_count / F.sum("weight")).alias("delay_rate"),
    )
    medians = weighted_medians(counts, route_keys).select(
        *route_keys, F.col("median").alias("median_late_minutes")
    )
    return_rates = route_stats.select("dest", "origin", "delay_rate").toDF(
        *route_keys, "return_delay_rate"
    )
    return shuffle_join(
        shuffle_join(route_stats, medians, route_keys), return_rates, route_keys, "left"
    )


def airline_delay_causes(flights: DataFrame) -> DataFrame:
    """Compute the number of delayed flights and the share of delay minutes per airline and reported cause."""
    minutes_by_cause = {cause: F.col(f"{cause}_delay") for cause in DELAY_CAUSES}
    cause_aggs = [
        F.struct(
            F.lit(cause).alias("cause"),
            F.count_if(column > 0).alias("flights"),
            F.sum(column).alias("minutes"),
        )
        for cause, column in minutes_by_cause.items()
    ]
    return (
        flights.where(F.col(LABEL_COLUMN) == 1)
        .groupBy("airline")
        .agg(
            F.array(*cause_aggs).alias("causes"),
            sum(map(F.sum, minutes_by_cause.values())).alias("all_minutes"),
        )
        .select("airline", "all_minutes", F.inline("causes"))
        .withColumn("minutes_share", F.try_divide("minutes", "all_minutes"))
        .drop("all_minutes")
    )


def approx_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of arrival delay per origin using a mergeable quantile sketch."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "arr_delay_minutes", list(probabilities.values()), SKETCH_ACCURACY
    )
    return flights.groupBy("origin").agg(
        F.count("*").alias("flights"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )
