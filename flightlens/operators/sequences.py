"""Lag and cumulative features from an aircraft's earlier legs that day and from a route's previous days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.frames import available_columns, require_columns, union_by_name
from flightlens.functions.flights import clock_time
from flightlens.functions.text import null_if_missing
from flightlens.operators.cleaning import clean_completed_flights
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.ordered import OrderedWindow
from flightlens.storage.staging import stage

ROTATION_KEYS = ("tail_number", "flight_date")

# Inclusive upper bound of each arrival delay band, in minutes; anything longer is "over_120".
DELAY_BANDS = {"on_time": 15, "16_to_30": 30, "31_to_60": 60, "61_to_120": 120}

_LEG_COLUMNS = (
    "flight_id",
    *ROTATION_KEYS,
    "departs",
    "origin",
    "dest",
    "arr_delay_minutes",
    LABEL_COLUMN,
)


def clean_timed_flights(raw_df: DataFrame) -> DataFrame:
    """Clean flights, keeping ``tail_number`` and the scheduled ``departs`` and ``arrives`` times (hhmm)."""
    require_columns(raw_df, ["crs_dep_time"], "the flight records")
    column_specs = {
        "tail_number": ("tail_number", null_if_missing),
        "crs_dep_time": ("departs", clock_time),
        "crs_arr_time": ("arrives", clock_time),
    }
    flights_df = clean_completed_flights(raw_df, keep=list(column_specs))
    return flights_df.withColumns(
        {
            name: parse(F.col(source))
            for source, (name, parse) in column_specs.items()
            if source in flights_df.columns
        }
    )


def rotation_legs(flights_df: DataFrame) -> DataFrame:
    """Number each aircraft's daily legs by scheduled departure and add lag columns from the previous leg.

    Flights without a tail number or departure time belong to no rotation and are dropped. The input is
    scanned more than once, so it should be staged.
    """
    lag_columns = {
        "previous_flight_id": "flight_id",
        "previous_arr_delay": "arr_delay_minutes",
        "previous_delayed": LABEL_COLUMN,
        "previous_dest": "dest",
        **{
            f"previous_{name}": name
            for name in available_columns(flights_df, ["arrives"])
        },
    }
    running_sums = {"leg_no": "leg_no", "minutes_so_far": "arr_delay_minutes"}
    legs_df = flights_df.where(_has_rotation_fields()).withColumn("leg_no", F.lit(1))
    legs_df = OrderedWindow(
        ROTATION_KEYS,
        ["departs", "flight_id"],
        running=running_sums,
        previous=lag_columns,
    ).apply_to_stored(legs_df)
    return legs_df.withColumns(
        {
            "leg_no": F.col("leg_no").cast("int"),
            "connects": F.col("previous_dest") == F.col("origin"),
        }
    )


def previous_leg_delay(flights_df: DataFrame) -> DataFrame:
    """Return each timed flight with its leg number and the arrival delay of the previous leg."""
    flights_df = stage(flights_df.select(*_LEG_COLUMNS))
    columns = (
        "flight_id",
        LABEL_COLUMN,
        "leg_no",
        "previous_flight_id",
        "previous_arr_delay",
        "connects",
    )
    no_rotation_df = flights_df.where(~_has_rotation_fields()).select(
        "flight_id", LABEL_COLUMN
    )
    return union_by_name([rotation_legs(flights_df).select(*columns), no_rotation_df])


def delay_chains(flights_df: DataFrame) -> DataFrame:
    """Return one row per run of two or more consecutive delayed legs, each departing from the previous destination."""
    continues_chain = F.col("connects") & (F.col("previous_delayed") == 1)
    delayed_legs_df = (
        rotation_legs(stage(flights_df.select(*_LEG_COLUMNS)))
        .where(F.col(LABEL_COLUMN) == 1)
        .select(
            *_LEG_COLUMNS,
            "leg_no",
            F.when(continues_chain, 0).otherwise(1).alias("starts_chain"),
        )
    )
    numbered_df = OrderedWindow(
        ROTATION_KEYS, ["leg_no"], running={"chain_no": "starts_chain"}
    ).apply(delayed_legs_df)
    chains_df = numbered_df.groupBy(*ROTATION_KEYS, "chain_no").agg(
        F.min_by("flight_id", "leg_no").alias("first_flight_id"),
        F.max_by("flight_id", "leg_no").alias("last_flight_id"),
        F.min_by("origin", "leg_no").alias("start_origin"),
        F.max_by("dest", "leg_no").alias("end_dest"),
        F.count("*").cast("int").alias("legs"),
        F.sum("arr_delay_minutes").alias("total_minutes"),
    )
    return chains_df.where(F.col("legs") > 1).select(
        "first_flight_id",
        "last_flight_id",
        *ROTATION_KEYS,
        "start_origin",
        "end_dest",
        "legs",
        "total_minutes",
    )


def delay_carryover(flights_df: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between delay bands on an aircraft's connecting legs."""
    transitions_df = (
        rotation_legs(stage(flights_df.select(*_LEG_COLUMNS)))
        .where("connects")
        .groupBy(
            _delay_band("previous_arr_delay").alias("previous_band"),
            _delay_band("arr_delay_minutes").alias("next_band"),
        )
        .agg(F.count("*").alias("legs"))
    )
    return transitions_df.withColumn(
        "share", F.col("legs") / F.sum("legs").over(Window.partitionBy("previous_band"))
    )


def route_history(flights_df: DataFrame) -> DataFrame:
    """Return each timed flight with its route's flight count, delay rate and last delay as of the previous day.

    The window runs over one row per route and day rather than per flight, and the result is joined back.
    """
    route_day_keys = ("origin", "dest", "flight_date")
    flights_df = stage(
        flights_df.select(
            "flight_id", *route_day_keys, "departs", "arr_delay_minutes", LABEL_COLUMN
        )
    )
    daily_df = flights_df.groupBy(*route_day_keys).agg(
        F.count("*").alias("flights"),
        F.sum(LABEL_COLUMN).alias("late"),
        F.max_by("arr_delay_minutes", F.struct("departs", "flight_id")).alias(
            "closing_delay"
        ),
    )
    daily_df = OrderedWindow(
        ["origin", "dest"],
        ["flight_date"],
        running={"flights_so_far": "flights", "late_so_far": "late"},
        previous={"last_arr_delay": "closing_delay"},
    ).apply(daily_df)
    prior_count = F.col("flights_so_far") - F.col("flights")
    delay_rate = F.try_divide(F.col("late_so_far") - F.col("late"), prior_count)
    history_df = daily_df.select(
        *route_day_keys,
        prior_count.alias("history_flights"),
        delay_rate.alias("history_delay_rate"),
        "last_arr_delay",
    )
    joined_df = Lookup.build(history_df, route_day_keys).attach(
        flights_df.select("flight_id", *route_day_keys)
    )
    return joined_df.select(
        "flight_id",
        "flight_date",
        "origin",
        "dest",
        "history_flights",
        "history_delay_rate",
        "last_arr_delay",
    )


def _has_rotation_fields() -> Column:
    return F.col("tail_number").isNotNull() & F.col("departs").isNotNull()


def _delay_band(delay_column: str) -> Column:
    cases = (
        F.when(F.col(delay_column) <= upper_bound, name)
        for name, upper_bound in DELAY_BANDS.items()
    )
    return F.coalesce(*cases, F.lit("over_120"))
