"""Probability calibration with isotonic regression, fitted for many runs at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.columns import RUN_KEYS
from flightlens.frames import all_columns
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.ordered import add_row_number
from flightlens.session import get_skew_threshold

_NUM_SCORE_BUCKETS = 1024


@dataclass(frozen=True)
class IsotonicMapping:
    """A non-decreasing, piecewise linear mapping from score to probability for each run.

    The score range is split into 1,024 equal-width buckets. Each segment is replicated to every bucket it overlaps,
    so scores can be matched to segments with an equi-join.
    """

    segments: Lookup

    @classmethod
    def fit(cls, scored_df: DataFrame, by: Sequence[str] = RUN_KEYS) -> IsotonicMapping:
        """Fit a least-squares isotonic regression of ``label`` on ``score``. Scores lie in [0, 1] and are not binned.

        Adjacent violators can be pooled in any order, so slices of the scores are pooled in parallel first.
        Only the few resulting blocks are then merged in a single task per run.
        """
        points_df = scored_df.groupBy(*by, F.col("score").alias("low")).agg(
            F.max("score").alias("high"),
            F.count_if(F.col("label") == 1).alias("late"),
            F.count("*").alias("n"),
        )
        slice_id = F.floor(F.col("slice") / get_skew_threshold(scored_df.sparkSession))
        sliced_df = add_row_number(points_df, by, ["low"], "slice").withColumn(
            "slice", slice_id
        )
        blocks_df = _pool_adjacent_violators(
            _pool_adjacent_violators(sliced_df, [*by, "slice"]), by
        )

        endpoints = F.explode(F.array_distinct(F.array("low", "high"))).alias("score")
        knots_df = blocks_df.select(
            *by, endpoints, (F.col("late") / F.col("n")).alias("value")
        )
        window = Window.partitionBy(*by).orderBy("score")
        score = F.col("score")
        value = F.col("value")
        # Extend the first and last knot values as constants to sentinel bounds outside the score range.
        next_score = F.lead(score, 1, 2.0).over(window)
        next_value = F.lead(value).over(window)
        right_segment = _segment_struct(
            score, value, next_score, F.coalesce(next_value, value)
        )
        left_tail = F.when(
            F.lag(score).over(window).isNull(),
            _segment_struct(F.lit(-1.0), value, score, value),
        )
        knot_segments_df = knots_df.select(
            *by, F.array_compact(F.array(right_segment, left_tail)).alias("pieces")
        )
        segments_df = knot_segments_df.select(*by, F.inline("pieces"))
        buckets = F.explode(
            F.sequence(_score_bucket(F.col("start")), _score_bucket(F.col("end")))
        )
        return cls(Lookup.build(segments_df.withColumn("cell", buckets), [*by, "cell"]))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, by: Sequence[str] = RUN_KEYS
    ) -> IsotonicMapping:
        return cls(Lookup.load(spark, path, [*by, "cell"]))

    def save(self, path: str) -> None:
        self.segments.save(path)

    def transform(self, scored_df: DataFrame) -> DataFrame:
        """Add a calibrated ``probability`` column, which is null for runs that were not fitted."""
        score = F.col("score")
        start = F.col("start")
        end = F.col("end")
        candidates_df = self.segments.attach(
            scored_df.withColumn("cell", _score_bucket(score))
        )
        delta = (F.col("at_end") - F.col("at_start")) * (
            (score - start) / (end - start)
        )
        return candidates_df.where(
            start.isNull() | ((start <= score) & (score < end))
        ).select(
            *all_columns(scored_df),
            F.least(F.col("at_start") + delta, "at_end").alias("probability"),
        )


def _segment_struct(
    start: Column, start_value: Column, end: Column, end_value: Column
) -> Column:
    return F.struct(
        start.alias("start"),
        start_value.alias("at_start"),
        end.alias("end"),
        end_value.alias("at_end"),
    )


def _score_bucket(score: Column) -> Column:
    return F.floor(
        F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * _NUM_SCORE_BUCKETS
    )


def _pool_adjacent_violators(blocks_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge adjacent score blocks within each group until their delay rates are strictly increasing."""
    block_columns = ("low", "high", "late", "n")

    def pool_group(group: pa.Table) -> pa.Table:
        pooled: list[tuple] = []
        for low, high, positives, n in zip(
            *group.sort_by("low").select(block_columns).to_pydict().values()
        ):
            while pooled and pooled[-1][2] * n >= positives * pooled[-1][3]:
                low, _, prev_positives, prev_n = pooled.pop()
                positives = positives + prev_positives
                n = n + prev_n
            pooled.append((low, high, positives, n))
        return pa.table(
            {key: group[key][: len(pooled)] for key in by}
            | dict(zip(block_columns, zip(*pooled)))
        )

    projected_df = blocks_df.select(*by, *block_columns)
    return projected_df.groupBy(*by).applyInArrow(pool_group, projected_df.schema)
