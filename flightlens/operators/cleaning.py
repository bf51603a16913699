"""Clean raw flight records into completed, labelled flights.

Every step is a row-level expression, so cleaning needs no shuffle and works on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.columns import CRITICAL_COLUMNS, DELAY_COLUMNS, LABEL_COLUMN
from flightlens.frames import available_columns, require_columns, select_available
from flightlens.functions.flights import (
    DEFAULT_LABEL_RULE,
    LabelRule,
    calendar_parts,
    dep_hour,
)
from flightlens.functions.text import (
    is_present,
    null_if_missing,
    parse_date,
    parse_number,
)

# Flags that mark a flight as not completed.
STATUS_FLAGS = ("cancelled", "diverted")
SMALL_INT_COLUMNS = ("quarter", "month", "day_of_month", "day_of_week", *STATUS_FLAGS)

# Dropped from the clean table because they either leak the target or are not used by any model.
UNUSED_COLUMNS = (
    *STATUS_FLAGS,
    "cancellation_code",
    "departure_delay_groups",
    "arrival_delay_groups",
    "tail_number",
    "flight_number",
    "origin_city_name",
    "dest_city_name",
    "crs_dep_time",
    "crs_arr_time",
    "dep_time",
    "arr_time",
)

REMOVAL_RULES = ("missing_critical", "cancelled_or_diverted", "bad_date")


def drop_missing_critical(
    raw_df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Drop records with a missing value in any critical column. Raise if one of the columns is not in the schema."""
    return raw_df.where(_has_values(raw_df, columns))


def drop_cancelled_diverted(raw_df: DataFrame) -> DataFrame:
    """Drop cancelled and diverted flights. All records are kept if either status column is absent."""
    return raw_df.where(_is_completed(raw_df))


def coerce_delays(
    raw_df: DataFrame, columns: Sequence[str] = DELAY_COLUMNS
) -> DataFrame:
    """Parse the delay columns as minutes, defaulting missing or unparseable values to 0."""
    return raw_df.withColumns(
        {
            name: F.coalesce(parse_number(F.col(name)), F.lit(0.0))
            for name in available_columns(raw_df, columns)
        }
    )


def coerce_small_ints(
    raw_df: DataFrame, columns: Sequence[str] = SMALL_INT_COLUMNS
) -> DataFrame:
    """Cast calendar fields and flags to tinyint, truncating toward zero. Invalid or out-of-range values become 0."""
    return raw_df.withColumns(
        {name: _parse_small_int(name) for name in available_columns(raw_df, columns)}
    )


def coerce_codes(
    raw_df: DataFrame, columns: Sequence[str] = ("airline", "origin", "dest")
) -> DataFrame:
    """Normalize missing codes to null. Codes are never trimmed or case-folded."""
    return raw_df.withColumns(
        {
            name: null_if_missing(F.col(name))
            for name in available_columns(raw_df, columns)
        }
    )


def coerce_schedule(raw_df: DataFrame) -> DataFrame:
    """Parse ``flight_date`` as a date and add ``dep_hour`` if the scheduled departure time column exists."""
    parsed_cols = {"flight_date": parse_date(F.col("flight_date"))}
    if "crs_dep_time" in raw_df.columns:
        parsed_cols["dep_hour"] = dep_hour(F.col("crs_dep_time"))
    return raw_df.withColumns(parsed_cols)


def drop_unused_columns(flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop target-leaking and unused columns, except those listed in ``keep``."""
    return flights.drop(*(name for name in UNUSED_COLUMNS if name not in keep))


def parse_flights(raw_df: DataFrame) -> DataFrame:
    """Cast raw fields to their target types without dropping any rows or columns."""
    return coerce_schedule(coerce_codes(coerce_small_ints(coerce_delays(raw_df))))


def clean_completed_flights(
    raw_df: DataFrame, keep: Sequence[str] = (), rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Filter to valid records of completed flights, cast their columns and add the label.

    ``month`` and ``day_of_week`` are derived from the date because the reported values are sometimes wrong.
    Unrecognized columns pass through, as do any normally dropped columns listed in ``keep``.
    """
    flights = _filter_valid_dates(
        drop_cancelled_diverted(drop_missing_critical(raw_df))
    )
    flights = coerce_delays(coerce_small_ints(flights, ["quarter", "day_of_month"]))
    return drop_unused_columns(
        flights.withColumn(LABEL_COLUMN, rule.label(F.col("arr_delay_minutes"))), keep
    )


def clean_planned_flights(planned_df: DataFrame) -> DataFrame:
    """Return planned flights with a valid date and both airports, typed like clean flights. Duplicates are kept."""
    valid_df = _filter_valid_dates(
        drop_missing_critical(planned_df, ["flight_date", "origin", "dest"])
    )
    columns = (
        "plan_id",
        "flight_date",
        "airline",
        "origin",
        "dest",
        "month",
        "day_of_week",
        "dep_hour",
    )
    return select_available(valid_df, columns)


def cleaning_audit(raw_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count dropped records by first failed rule and kept records by data quality issue, overall or per group."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in raw_df.columns else F.lit(None).cast("string")

    outcome = (
        F.when(~_has_values(raw_df, CRITICAL_COLUMNS), "missing_critical")
        .when(~_is_completed(raw_df), "cancelled_or_diverted")
        .when(parse_date(F.col("flight_date")).isNull(), "bad_date")
        .otherwise("kept")
    )
    quality_flags = {
        "arrival_delay_zeroed": parse_number(F.col("arr_delay_minutes")).isNull(),
        "airline_missing": ~is_present(col_or_null("airline")),
        "dep_hour_missing": dep_hour(col_or_null("crs_dep_time")).isNull(),
    }
    return (
        raw_df.withColumns({"fate": outcome, **quality_flags})
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("rows_read"),
            *(
                F.count_if(F.col("fate") == name).alias(name)
                for name in (*REMOVAL_RULES, "kept")
            ),
            *(
                F.count_if((F.col("fate") == "kept") & F.col(name)).alias(name)
                for name in quality_flags
            ),
        )
    )


def _has_values(raw_df: DataFrame, columns: Sequence[str]) -> Column:
    require_columns(raw_df, columns, "the flight records")
    return reduce(and_, (is_present(F.col(name)) for name in columns))


def _is_completed(raw_df: DataFrame) -> Column:
    if len(available_columns(raw_df, STATUS_FLAGS)) < len(STATUS_FLAGS):
        return F.lit(True)
    # Fast path: nearly every flag is the string "0.00", and a string comparison costs half as much as parsing.
    return reduce(
        and_,
        (
            (F.col(name).cast("string") == "0.00") | (_parse_small_int(name) == 0)
            for name in STATUS_FLAGS
        ),
    )


def _parse_small_int(name: str) -> Column:
    return F.coalesce(
        parse_number(F.col(name)).try_cast("tinyint"), F.lit(0).cast("tinyint")
    )


def _filter_valid_dates(df: DataFrame) -> DataFrame:
    valid_df = coerce_schedule(coerce_codes(df, ["airline"])).where(
        F.col("flight_date").isNotNull()
    )
    return valid_df.withColumns(calendar_parts(F.col("flight_date")))
