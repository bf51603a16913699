"""Skew-resistant window functions: running sums, group totals, lag and lead.

A standard window sorts each group in a single task, so it is used only for groups within the skew threshold.
Larger groups are range-partitioned into slices by sort key, and each slice is padded with two boundary rows
that aggregate the preceding and following slices. Applying the same window per slice then gives the same result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.frames import union_by_name
from flightlens.primitives.lookup import Lookup
from flightlens.session import get_skew_threshold
from flightlens.storage.staging import SizedTable, checkpoint, checkpoint_and_measure

_MAX_SLICES = 32_768


@dataclass(frozen=True)
class OrderedWindow:
    """Window columns partitioned by ``by`` and sorted ascending by ``order``, which must be unique within a group.

    Each mapping is from output column name to source column name: ``running`` is the cumulative sum including
    the current row, ``totals`` is the group total, and ``previous`` and ``following`` are the lag and lead
    values, which are null at the group boundaries.
    """

    by: Sequence[str]
    order: Sequence[str]
    running: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def apply(self, data: DataFrame | SizedTable) -> DataFrame:
        """Add the window columns, checkpointing the input first unless it is already a ``SizedTable``."""
        table = data if isinstance(data, SizedTable) else checkpoint_and_measure(data)
        if table.rows <= get_skew_threshold(table.frame.sparkSession):
            return self._window(self._with_sources(table.frame), self.by, self.order)
        return self.apply_to_stored(table.frame)

    def apply_to_stored(self, stored_df: DataFrame) -> DataFrame:
        """Like ``apply``, but without the initial checkpoint. The input must be cheap to read more than once."""
        df = self._with_sources(stored_df)
        skew_threshold = get_skew_threshold(stored_df.sparkSession)
        # Join on a hash of the group keys so that null keys match. A collision only causes a small group to be sliced.
        hashed_df = df.withColumn("_group", F.xxhash64(F.lit(0), *self.by))
        skewed_groups = Lookup.build(
            hashed_df.groupBy("_group").count().where(F.col("count") > skew_threshold),
            ["_group"],
        )
        if skewed_groups.is_empty:
            return self._window(df, self.by, self.order)
        skewed_row_count = skewed_groups.frame.agg(F.sum("count")).first()[0]
        num_slices = min(2 * math.ceil(skewed_row_count / skew_threshold), _MAX_SLICES)
        small_groups_df = self._window(
            skewed_groups.attach(hashed_df, "anti").drop("_group"), self.by, self.order
        )
        return small_groups_df.unionByName(
            self._in_slices(
                skewed_groups.attach(hashed_df, "semi").drop("_group"), num_slices
            )
        )

    def _with_sources(self, df: DataFrame) -> DataFrame:
        """Initialize each window column as a copy of its source, so that boundary rows can set them independently."""
        sources = {**self.running, **self.totals, **self.previous, **self.following}
        return df.withColumns({name: F.col(source) for name, source in sources.items()})

    def _window(
        self, df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: F.sum(name).over(running_window) for name in self.running}
            | {name: F.sum(name).over(full_window) for name in self.totals}
            | {name: F.lag(name).over(window) for name in self.previous}
            | {name: F.lead(name).over(window) for name in self.following}
        )

    def _in_slices(self, df: DataFrame, num_slices: int) -> DataFrame:
        # Range boundaries are sampled, so checkpoint the slice IDs to keep them stable across reads.
        partitioned_df = df.repartitionByRange(num_slices, *self.by, *self.order)
        sliced_df = checkpoint(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        sort_key = F.struct(*self.order)
        summary_df = checkpoint(
            sliced_df.groupBy(*self.by, "_slice").agg(
                *(F.sum(name).alias(name) for name in (*self.running, *self.totals)),
                *(F.max_by(name, sort_key).alias(name) for name in self.previous),
                *(F.min_by(name, sort_key).alias(name) for name in self.following),
            )
        )
        padded_df = union_by_name(
            [
                sliced_df.withColumn("_side", F.lit(0)),
                self._stand_ins(
                    summary_df, -1, [*self.running, *self.totals], list(self.previous)
                ),
                self._stand_ins(summary_df, 1, list(self.totals), list(self.following)),
            ]
        )
        result_df = self._window(
            padded_df, [*self.by, "_slice"], ["_side", *self.order]
        )
        return result_df.where(F.col("_side") == 0).drop("_slice", "_side")

    def _stand_ins(
        self,
        summary_df: DataFrame,
        side: int,
        sum_cols: list[str],
        neighbour_cols: list[str],
    ) -> DataFrame:
        """Build one boundary row per slice, aggregating all preceding (``side=-1``) or following (``side=1``) slices."""
        slice_window = Window.partitionBy(*self.by).orderBy(F.col("_slice") * -side)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        return summary_df.select(
            *self.by,
            "_slice",
            F.lit(side).alias("_side"),
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
            *(F.lag(name).over(slice_window).alias(name) for name in neighbour_cols),
        )


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, in ascending order of ``order_cols``."""
    numbered_df = OrderedWindow(
        group_cols, order_cols, running={output_col: output_col}
    ).apply(df.withColumn(output_col, F.lit(1)))
    return numbered_df.withColumn(output_col, F.col(output_col) - 1)
