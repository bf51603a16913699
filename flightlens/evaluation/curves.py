"""Exact ROC and precision-recall curves and the areas under them. Scores are never binned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.columns import RUN_KEYS
from flightlens.functions.statistics import ratio_or_zero
from flightlens.primitives.ordered import OrderedWindow


def build_threshold_table(
    scored_df: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return label counts per group and distinct score, the basis for curves, areas and threshold selection.

    ``pos`` and ``neg`` are the counts at exactly this ``threshold``, and ``next_pos`` and ``next_neg`` the counts
    at the next lower one. ``tp`` and ``fp`` are cumulative counts at or above the threshold, and ``positives``
    and ``negatives`` are group totals.
    """
    counts_df = scored_df.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )
    desc_window = OrderedWindow(
        by,
        ["_descending"],
        running={"tp": "pos", "fp": "neg"},
        totals={"positives": "pos", "negatives": "neg"},
        following={"next_pos": "pos", "next_neg": "neg"},
    )
    return desc_window.apply(
        counts_df.withColumn("_descending", -F.col("threshold"))
    ).drop("_descending")


def precision() -> Column:
    """Return the precision at each row of a threshold table."""
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    """Return the recall at each row of a threshold table, or 0 if the group has no positives."""
    return ratio_or_zero(F.col("tp"), F.col("positives"))


def roc_rates() -> dict[str, Column]:
    """Return ``fpr`` and ``tpr`` for a threshold table; each is null if the group lacks the relevant class."""
    return {
        "fpr": F.try_divide("fp", "negatives"),
        "tpr": F.try_divide("tp", "positives"),
    }


def roc_auc(tie_credit: Column | float = 0.5) -> Column:
    """Return an aggregate for ROC AUC, the fraction of positive-negative pairs ranked correctly.

    The result is null if only one class is present. Pairs within the same threshold table row are ties and are
    weighted by ``tie_credit``. Products are computed as doubles to avoid overflow.
    """
    positives_above = F.col("tp") - F.col("pos") * (1.0 - tie_credit)
    return F.try_divide(
        F.sum(positives_above * F.col("neg")),
        F.sum("pos").cast("double") * F.sum("neg"),
    )


def average_precision(precision_at_row: Column | None = None) -> Column:
    """Return an aggregate for the mean precision at each positive's score, or 0 if there are no positives."""
    row_precision = precision() if precision_at_row is None else precision_at_row
    return ratio_or_zero(F.sum(F.col("pos") * row_precision), F.sum("pos"))


def ranking_aggregates() -> list[Column]:
    """Return the ``n``, ``positives``, ``auc`` and ``ap`` aggregates for a threshold table."""
    return [
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("positives"),
        roc_auc().alias("auc"),
        average_precision().alias("ap"),
    ]


def ranking_metrics(scored_df: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute ``n``, ``positives``, exact ROC AUC (``auc``) and average precision (``ap``) per group."""
    return build_threshold_table(scored_df, by).groupBy(*by).agg(*ranking_aggregates())


def roc_curve(
    thresholds_df: DataFrame,
    by: Sequence[str] = RUN_KEYS,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute ROC curve points from a threshold table, including a (0, 0) start point with a null threshold.

    With ``drop_intermediate``, an interior point is dropped if the steps before and after it are identical.
    """
    if drop_intermediate:
        is_same_step = F.col("pos").eqNullSafe(F.col("next_pos")) & F.col(
            "neg"
        ).eqNullSafe(F.col("next_neg"))
        thresholds_df = thresholds_df.where(_is_highest_threshold() | ~is_same_step)
    points_df = _with_start_point(
        thresholds_df, fp=0, tp=0, threshold=None
    ).withColumns(roc_rates())
    return points_df.select(*by, "fp", "tp", "threshold", "fpr", "tpr")


def pr_curve(thresholds_df: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Compute precision-recall points from a threshold table, including a point with no predicted positives."""
    points_df = thresholds_df.withColumns(
        {
            "flagged": F.col("tp") + F.col("fp"),
            "precision": precision(),
            "recall": recall(),
        }
    )
    start_point = {
        "flagged": 0,
        "tp": 0,
        "threshold": 1.0,
        "precision": 1.0,
        "recall": 0.0,
    }
    return _with_start_point(points_df, **start_point).select(*by, *start_point)


def _is_highest_threshold() -> Column:
    return (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))


def _with_start_point(points_df: DataFrame, **values: float | None) -> DataFrame:
    """Duplicate each group's highest-threshold row and override the copy's columns with ``values``.

    Uses explode instead of a union so that the input is scanned only once.
    """
    is_start = F.explode(
        F.when(_is_highest_threshold(), F.lit([False, True])).otherwise(F.lit([False]))
    )
    return points_df.withColumn("_start", is_start).withColumns(
        {
            name: F.when(F.col("_start"), value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
