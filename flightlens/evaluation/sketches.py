"""Approximate curves and areas from quantile sketches, for runs too large to sort.

The first pass computes approximate score quantiles per class, and the second counts the rows between those cut
points. Nothing larger than a sketch is shuffled. Each cut point gets its own bucket, so heavily tied scores are
counted exactly. Every other bucket holds only a small fraction of either class, which bounds the error.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.columns import RUN_KEYS
from flightlens.evaluation.curves import (
    average_precision,
    precision,
    roc_auc,
    roc_rates,
)
from flightlens.primitives.lookup import Lookup

# The sketch's rank error is 1 / _SKETCH_MARGIN of the distance between adjacent cut points.
_SKETCH_MARGIN = 4

# Relative widening of the AUC bounds, so that floating-point rounding cannot put the exact AUC outside them.
_ROUNDING_TOLERANCE = 1e-12


def build_approx_threshold_table(
    scored_df: DataFrame, by: Sequence[str], steps: int
) -> DataFrame:
    """Build a threshold table with at most ``4 * steps + 3`` buckets per group. Scans ``scored_df`` twice.

    The scores of each class are split into ``steps`` equal-frequency intervals. ``threshold`` is the score for a
    cut point's bucket and null for a bucket between two cut points. All counts are exact.
    """
    probabilities = F.lit(np.arange(1, steps) / steps)
    quantiles = F.percentile_approx("score", probabilities, steps * _SKETCH_MARGIN)
    label_cut_points = F.array_union(quantiles, F.array(F.min("score"), F.max("score")))
    cut_points_df = (
        scored_df.groupBy(*by, "label")
        .agg(label_cut_points.alias("cuts"))
        .groupBy(*by)
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("cuts")))).alias(
                "cuts"
            )
        )
    )

    # Binary search for the last cut point <= score, unrolled into column expressions.
    bucketed_df = (
        Lookup.build(cut_points_df, by).attach(scored_df).withColumn("slot", F.lit(0))
    )
    for bit in reversed(range((2 * steps + 1).bit_length())):
        probe = F.col("slot") + 2**bit
        should_advance = F.get("cuts", probe) <= F.col("score")
        bucketed_df = bucketed_df.withColumn(
            "slot", F.when(should_advance, probe).otherwise(F.col("slot"))
        )

    threshold = F.when(F.get("cuts", "slot") == F.col("score"), F.col("score"))
    counts_df = bucketed_df.groupBy(*by, "slot", threshold.alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )
    group_window = Window.partitionBy(*by)
    desc_window = group_window.orderBy(F.desc("slot"), F.asc_nulls_first("threshold"))
    return counts_df.withColumns(
        {
            "tp": F.sum("pos").over(desc_window),
            "fp": F.sum("neg").over(desc_window),
            "positives": F.sum("pos").over(group_window),
            "negatives": F.sum("neg").over(group_window),
        }
    )


def approx_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = RUN_KEYS, steps: int = 2000
) -> DataFrame:
    """Estimate ROC AUC and average precision per group, with guaranteed bounds on the AUC.

    The lower and upper bounds treat all pairs within a bucket between cut points as incorrectly or correctly
    ranked, and are about ``1 / steps`` apart. The estimates assume the classes are evenly mixed in such a bucket.
    """
    is_cut_point = F.col("threshold").isNotNull()
    midpoint_tp = F.col("tp") - (F.col("pos") - 1) / 2
    midpoint_precision = midpoint_tp / (midpoint_tp + F.col("fp") - F.col("neg") / 2)
    lower_bound = roc_auc(F.when(is_cut_point, 0.5).otherwise(0.0)) * (
        1 - _ROUNDING_TOLERANCE
    )
    upper_bound = roc_auc(F.when(is_cut_point, 0.5).otherwise(1.0)) * (
        1 + _ROUNDING_TOLERANCE
    )
    return (
        build_approx_threshold_table(scored_df, by, steps)
        .groupBy(*by)
        .agg(
            F.sum(F.col("pos") + F.col("neg")).alias("n"),
            F.sum("pos").alias("positives"),
            F.count("*").cast("int").alias("ranges"),
            roc_auc().alias("auc"),
            lower_bound.alias("auc_low"),
            F.when(upper_bound > 1, 1.0).otherwise(upper_bound).alias("auc_high"),
            average_precision(
                F.when(is_cut_point, precision()).otherwise(midpoint_precision)
            ).alias("ap"),
        )
    )


def threshold_sweep(
    scored_df: DataFrame, by: Sequence[str] = RUN_KEYS, steps: int = 400
) -> DataFrame:
    """Return at most ``2 * steps + 2`` exact curve points per group, about ``1 / steps`` apart in TPR and FPR."""
    points_df = (
        build_approx_threshold_table(scored_df, by, steps)
        .where(F.col("threshold").isNotNull())
        .withColumns(roc_rates())
    )
    return points_df.select(
        *by, "threshold", "tp", "fp", "tpr", "fpr", precision().alias("precision")
    )
