"""Evaluation queries over logged model scores. A run is one model's scores on one split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import RUN_KEYS
from flightlens.evaluation import curves, groups, scores, sketches
from flightlens.evaluation.calibration import IsotonicMapping
from flightlens.evaluation.differences import auc_differences
from flightlens.evaluation.scores import CONFUSION_COLUMNS, METRIC_COLUMNS
from flightlens.evaluation.thresholds import (
    LOW_THRESHOLD,
    best_f1,
    fixed,
    model_default,
    operating_points,
    recall_target,
    smoothed_f1,
)
from flightlens.operators.sampling import CUTOFF
from flightlens.plans.experiments import write_group_metrics
from flightlens.queries import inputs
from flightlens.storage.staging import stage
from flightlens.storage.workspace import resolve_output_dir


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the logged scores to each flight's ground-truth label."""
    return inputs.load_labelled_scores(
        spark, data_dir, "flight_date", "origin", "airline_code"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, accuracy, precision, recall and F1 at the default threshold."""
    return scores.classification_metrics(inputs.load_labelled_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed delay rate in ten equal-width score bins."""
    return scores.calibration(inputs.load_labelled_scores(spark, data_dir))


def recalibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration per run on flights before the cutoff, save it and apply it to all scores."""
    labelled_df = inputs.load_labelled_scores(spark, data_dir, "flight_date")
    is_held_out = (F.col("flight_date") >= CUTOFF).alias("held_out")
    scores_df = stage(
        labelled_df.select("flight_id", *RUN_KEYS, is_held_out, "score", "label")
    )
    mapping = IsotonicMapping.fit(scores_df.where(~F.col("held_out")))
    mapping.save(f"{resolve_output_dir(spark, out_dir, 'calibration')}/mapping")
    return mapping.transform(scores_df)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant intermediate points."""
    return curves.roc_curve(_thresholds(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision-recall curve."""
    return curves.pr_curve(_thresholds(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all runs by exact ROC AUC, average precision and classification metrics at the default threshold."""
    points_df = operating_points(
        _thresholds(spark, data_dir), {"default": model_default()}
    )
    return points_df.select(*RUN_KEYS, "n", "positives", *METRIC_COLUMNS, "auc", "ap")


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant difference in AUC on the flights that both scored."""
    return auc_differences(inputs.load_labelled_scores(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each run."""
    points_df = operating_points(_thresholds(spark, data_dir), {"best_f1": best_f1()})
    f1 = smoothed_f1(F.col("precision"), F.col("recall"))
    return points_df.select(
        *RUN_KEYS, "threshold", "precision", "recall", f1.alias("f1")
    )


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's highest and lowest thresholds that achieve at least 60% recall."""
    rules = {pick: recall_target(pick=pick) for pick in ("highest", "lowest")}
    points_df = operating_points(_thresholds(spark, data_dir), rules)
    return points_df.select(
        *RUN_KEYS, F.col("rule").alias("pick"), "threshold", "precision", "recall", "f1"
    )


def metrics_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and metrics at 0.35, 0.5 and its best-F1 threshold."""
    rules = {"low": fixed(LOW_THRESHOLD), "half": fixed(0.5), "best_f1": best_f1()}
    return operating_points(_thresholds(spark, data_dir), rules).select(
        *RUN_KEYS, "rule", "threshold", *CONFUSION_COLUMNS, *METRIC_COLUMNS
    )


def per_origin_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each run on its five busiest origins, using the run's global best-F1 threshold."""
    path = f"{resolve_output_dir(spark, out_dir, 'group-metrics')}/per_origin.csv"
    return write_group_metrics(
        _stage_scores(spark, data_dir, "origin"), "origin", path
    ).drop("threshold")


def per_airline_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each run on its five busiest airlines, using the run's global best-F1 threshold."""
    path = f"{resolve_output_dir(spark, out_dir, 'group-metrics')}/per_airline.csv"
    return write_group_metrics(
        _stage_scores(spark, data_dir, "airline_code"), "airline_code", path
    ).drop("threshold")


def per_group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a threshold for each origin and airline with enough flights, and compare its F1 with the global one's."""
    return groups.group_thresholds(
        _stage_scores(spark, data_dir, "origin", "airline_code")
    )


def monthly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by month to detect seasonal drift."""
    return groups.monthly_metrics(_stage_scores(spark, data_dir, "flight_date"))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC and average precision from a sketch, with guaranteed bounds on the AUC."""
    return sketches.approx_ranking_metrics(_stage_scores(spark, data_dir))


def approx_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's curves for plotting, to a small set of thresholds that approximates the full curves."""
    return sketches.threshold_sweep(_stage_scores(spark, data_dir))


def _thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.build_threshold_table(inputs.load_labelled_scores(spark, data_dir))


def _stage_scores(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    return stage(
        inputs.load_labelled_scores(spark, data_dir, *details).drop("flight_id")
    )
