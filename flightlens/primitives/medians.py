"""Exact medians computed from value counts, so that no task has to collect all the values in a group."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.frames import column_name_at_position, unpivot_columns
from flightlens.primitives.ordered import OrderedWindow
from flightlens.storage.staging import SizedTable, checkpoint_and_measure


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Return the row count, optionally weighted, as ``weight`` per group, ``column_name`` and ``value`` (even null)."""
    weight = F.lit(1) if weight is None else weight
    return (
        df.select(*group_cols, weight.alias("weight"), unpivot_columns(value_cols))
        .groupBy(*group_cols, "position", "value")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *group_cols,
            column_name_at_position(value_cols).alias("column_name"),
            "value",
            "weight"
        )
    )


def weighted_medians(
    counts: DataFrame | SizedTable, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``median`` of ``value`` weighted by ``weight``, and its total null weight as ``gaps``.

    An even count gives the mean of the two middle values, and an all-null group has a null median. Counts
    that are already checkpointed are assumed to have one row per group and value.
    """
    value, weight = F.col("value"), F.col("weight")
    if not isinstance(counts, SizedTable):
        counts = checkpoint_and_measure(
            counts.groupBy(*group_cols, "value").agg(F.sum(weight).alias("weight"))
        )
    with_non_null_weight = replace(
        counts,
        frame=counts.frame.withColumn("_known", F.when(value.isNotNull(), weight)),
    )
    cumulative_df = OrderedWindow(
        group_cols, ["value"], running={"_upto": "_known"}, totals={"_all": "_known"}
    ).apply(with_non_null_weight)
    midpoint_offset = 2 * F.col("_upto") - F.col("_all")
    lower = F.min(F.when(midpoint_offset >= 0, value))
    upper = F.min(F.when(midpoint_offset > 0, value))
    return cumulative_df.groupBy(*group_cols).agg(
        (lower / 2 + upper / 2).alias("median"),
        F.sum(F.when(value.isNull(), weight).otherwise(0)).alias("gaps"),
    )
