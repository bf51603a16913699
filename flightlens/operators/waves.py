"""Trailing-window departure statistics at each flight's origin airport."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.functions.flights import DELAY_THRESHOLD_MINUTES, minute_of_day
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.ordered import OrderedWindow
from flightlens.storage.staging import stage

WAVE_MINUTES = 120

_MINUTES_PER_DAY = 24 * 60


def hub_waves(flights_df: DataFrame, window_minutes: int = WAVE_MINUTES) -> DataFrame:
    """For each timed flight, aggregate other departures from its origin in the window before its scheduled time.

    ``wave_flights`` counts those departures, ``wave_late`` counts the ones over 15 minutes late, and
    ``wave_mean_delay`` is their mean departure delay. All three are null for a flight without a scheduled time.

    To avoid a self-join, time is bucketed into blocks of ``window_minutes``. Each window is then a suffix of one block
    plus a prefix of the next, and both come from running totals over a block's distinct event times.
    """
    delay = F.col("dep_delay_minutes")
    scheduled = F.unix_date("flight_date").cast(
        "bigint"
    ) * _MINUTES_PER_DAY + minute_of_day(F.col("departs"))
    flights_df = stage(
        flights_df.select(
            "flight_id", LABEL_COLUMN, "origin", delay, scheduled.alias("due")
        )
    )
    metrics = {
        "flights": F.lit(1),
        "late": (delay > DELAY_THRESHOLD_MINUTES).cast("int"),
        "delay": delay,
    }

    def build_event(event_time: Column, event_type: str) -> Column:
        values = (
            F.when(F.lit(event_type == "leaves"), value).otherwise(0).alias(name)
            for name, value in metrics.items()
        )
        window_keys = (
            F.when(F.lit(event_type == bound), F.col("due")).alias(bound)
            for bound in ("opens", "closes")
        )
        return F.struct(event_time.alias("moment"), *values, *window_keys)

    scheduled = F.col("due")
    events = F.array(
        build_event(scheduled + delay, "leaves"),
        build_event(scheduled - window_minutes, "opens"),
        build_event(scheduled, "closes"),
    )
    events_df = (
        flights_df.where(scheduled.isNotNull())
        .select("origin", F.inline(events))
        .groupBy("origin", "moment")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
        .withColumn("block", F.floor(F.col("moment") / window_minutes))
    )
    running_sums, block_totals = (
        {f"{name}_{suffix}": name for name in metrics}
        for suffix in ("so_far", "in_block")
    )
    events_df = OrderedWindow(
        ["origin", "block"], ["moment"], running_sums, block_totals
    ).apply(events_df)

    prefix_sums = {name: F.col(f"{name}_so_far") - F.col(name) for name in metrics}
    suffix_sums = {
        name: F.col(f"{name}_in_block") - prefix_sums[name] for name in metrics
    }
    partial_sums = F.array(
        F.struct(
            F.col("opens").alias("due"),
            *(suffix_sums[name].alias(name) for name in metrics),
        ),
        F.struct(
            F.col("closes").alias("due"),
            *(prefix_sums[name].alias(name) for name in metrics),
        ),
    )
    window_groups = (
        events_df.select("origin", F.inline(partial_sums))
        .where(scheduled.isNotNull())
        .groupBy("origin", "due")
    )
    joined_df = Lookup.build(
        window_groups.agg(*(F.sum(name).alias(name) for name in metrics)),
        ["origin", "due"],
    ).attach(flights_df)

    in_own_window = (scheduled - window_minutes <= scheduled + delay) & (
        scheduled + delay < scheduled
    )
    excluding_self = {
        name: F.col(name) - F.when(in_own_window, value).otherwise(0)
        for name, value in metrics.items()
    }
    return joined_df.select(
        "flight_id",
        LABEL_COLUMN,
        excluding_self["flights"].alias("wave_flights"),
        excluding_self["late"].alias("wave_late"),
        F.try_divide(excluding_self["delay"], excluding_self["flights"]).alias(
            "wave_mean_delay"
        ),
    )
