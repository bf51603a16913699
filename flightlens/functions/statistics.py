"""Ratios, correlation and classification metrics that handle empty and constant input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def correlation(x: Column, y: Column) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant, where ``corr`` would fail."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    return F.when(F.abs(coefficient) <= 1, coefficient).when(
        ~F.isnan(coefficient), F.signum(coefficient)
    )


def apply_threshold(
    score: Column, threshold: Column | float = 0.5, inclusive: bool = True
) -> Column:
    """Return whether the score is at or above the threshold, or strictly above it if not ``inclusive``."""
    return score >= threshold if inclusive else score > threshold


def predicted_class(score: Column) -> Column:
    """Return the classifier's default prediction: 1 for a score above 0.5, else 0."""
    return apply_threshold(score, inclusive=False).cast("tinyint")


def classification_rates() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from the ``tn``, ``fp``, ``fn`` and ``tp`` columns."""
    tn, fp, fn, tp = (F.col(name) for name in ("tn", "fp", "fn", "tp"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
