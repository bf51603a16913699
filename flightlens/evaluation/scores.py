"""Join logged scores to labels and compute classification metrics at a fixed threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN, RUN_KEYS
from flightlens.frames import shuffle_join
from flightlens.functions.statistics import apply_threshold, classification_rates

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1")


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the logged scores in [0, 1]. Duplicate rows are kept."""
    return score_log_df.where(F.col("score").between(0, 1)).select(
        "flight_id", *RUN_KEYS, "score"
    )


def label_scores(
    score_log_df: DataFrame, flights_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join valid scores to cleaned flights, adding each flight's ``label`` and ``extra_columns``.

    The few distinct scores per flight are collected first. This deduplicates them before the shuffle and lets the
    join reuse the same partitioning.
    """
    labels_df = flights_df.select(
        "flight_id", F.col(LABEL_COLUMN).alias("label"), *extra_columns
    )
    scores_df = (
        filter_valid_scores(score_log_df)
        .groupBy("flight_id")
        .agg(F.collect_set(F.struct(*RUN_KEYS, "score")).alias("scores"))
    )
    return shuffle_join(
        scores_df.select("flight_id", F.inline("scores")), labels_df, ["flight_id"]
    )


def confusion_matrix(
    scored_df: DataFrame, by: Sequence[str] = RUN_KEYS, prediction: Column | None = None
) -> DataFrame:
    """Compute ``n`` and the confusion matrix per group. By default, scores above 0.5 are predicted positive."""
    prediction = (
        apply_threshold(F.col("score"), inclusive=False)
        if prediction is None
        else prediction
    )
    is_positive = F.col("label") == 1
    conditions = (
        ~prediction & ~is_positive,
        prediction & ~is_positive,
        ~prediction & is_positive,
        prediction & is_positive,
    )
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        *(
            F.count_if(cond).alias(name)
            for name, cond in zip(CONFUSION_COLUMNS, conditions)
        )
    )


def classification_metrics(
    scored_df: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the confusion matrix with accuracy, precision, recall and F1; a zero denominator gives 0."""
    return confusion_matrix(scored_df, by).withColumns(classification_rates())


def calibration(
    scored_df: DataFrame, by: Sequence[str] = RUN_KEYS, bins: int = 10
) -> DataFrame:
    """Compare the mean score with the observed delay rate per group and equal-width score bin."""
    bin_index = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    binned_df = scored_df.groupBy(*by, bin_index.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("delay_rate"),
    )
    return binned_df.withColumn(
        "overestimate", F.col("mean_score") - F.col("delay_rate")
    )
