import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.evaluation.curves import (
    pr_curve,
    ranking_metrics,
    ranking_aggregates,
    roc_curve,
    build_threshold_table,
)
from flightlens.evaluation.scores import classification_metrics
from flightlens.evaluation.sketches import approx_ranking_metrics, threshold_sweep
from flightlens.storage.formats import create_small_table
from tests.support import average_precision, pairwise_auc, rows

SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.5, 0.35, 0.3, 0.2, 0.1]
LABELS = [1, 1, 0, 0, 1, 0, 1, 0, 0, 0]


def create_scores_df(spark, **models):
    records = [
        (name, "test", *pair)
        for name, columns in models.items()
        for pair in zip(*columns)
    ]
    return create_small_table(
        spark, records, "model string, split string, score double, label int"
    )


def test_pr_curve_keeps_endpoint_when_score_equals_one(spark):
    curve_df = pr_curve(
        build_threshold_table(create_scores_df(spark, sure=([1.0, 0.0], [0, 1])))
    )
    assert rows(curve_df.drop("model", "split")) == [
        (0, 0, 1.0, 1.0, 0.0),
        (1, 0, 1.0, 0.0, 0.0),
        (2, 1, 0.0, 0.5, 1.0),
    ]


def test_ranking_aggregates_do_not_overflow_with_trillions_of_rows(spark):
    thresholds_df = build_threshold_table(
        create_scores_df(spark, example=(SCORES, LABELS))
    )
    scaled_df = thresholds_df.withColumns(
        {name: F.col(name) * 10**12 for name in ("pos", "neg", "tp", "fp")}
    )
    assert tuple(scaled_df.agg(*ranking_aggregates()).first()) == pytest.approx(
        (10**13, 4 * 10**12, 3 / 4, 115 / 168)
    )


@pytest.fixture(scope="module")
def hard_runs():
    """Return score distributions that equal-width bins handle poorly: tight clusters, many ties and rare positives."""
    rng = np.random.default_rng(4)
    risk = rng.random(20_000)
    labels = (rng.random(risk.size) < risk**3).astype(int)
    rare_labels = (risk > 0.999).astype(int)
    distributions = {
        "smooth": (risk, labels),
        "clustered": (0.3 + risk * 1e-9, labels),
        "tied": (np.where(rng.random(risk.size) < 0.6, 0.5, risk.round(1)), labels),
        "rare": (
            np.minimum(risk + rng.normal(0, 0.001, risk.size), 1).clip(0),
            rare_labels,
        ),
    }
    return {
        name: (scores.tolist(), outcomes.tolist())
        for name, (scores, outcomes) in distributions.items()
    }


def test_exact_and_approx_ranking_metrics_match_reference(spark, hard_runs):
    scores_df = create_scores_df(spark, **hard_runs)
    exact = {row["model"]: row for row in ranking_metrics(scores_df).collect()}
    estimates = {
        row["model"]: row for row in approx_ranking_metrics(scores_df).collect()
    }
    for name, (scores, labels) in hard_runs.items():
        expected = (pairwise_auc(labels, scores), average_precision(labels, scores))
        estimate = estimates[name]
        assert (exact[name]["auc"], exact[name]["ap"]) == pytest.approx(expected)
        assert (estimate["auc"], estimate["ap"]) == pytest.approx(expected, abs=0.001)
        assert (estimate["n"], estimate["positives"]) == (len(labels), sum(labels))
        for auc in (expected[0], estimate["auc"]):
            assert (
                estimate["auc_low"]
                <= auc
                <= estimate["auc_high"]
                <= estimate["auc_low"] + 0.001
            )
        assert estimate["ranges"] <= 8003


def test_threshold_sweep_is_exact_at_thresholds_and_within_tolerance_elsewhere(
    spark, hard_runs
):
    sweep_pdf = threshold_sweep(create_scores_df(spark, **hard_runs)).toPandas()
    for name, columns in hard_runs.items():
        scores, labels = map(np.array, columns)
        points = sweep_pdf[sweep_pdf["model"] == name]
        assert len(points) <= 802 and scores.min() in set(points["threshold"]) <= set(
            scores
        )
        distances = []
        for label, count_col, rate_col in [(1, "tp", "tpr"), (0, "fp", "fpr")]:
            sorted_scores = np.sort(scores[labels == label])
            assert (
                points[count_col]
                == len(sorted_scores) - sorted_scores.searchsorted(points["threshold"])
            ).all()
            exact_rates = 1 - sorted_scores.searchsorted(np.unique(scores)) / len(
                sorted_scores
            )
            distances.append(np.abs(exact_rates[:, None] - points[rate_col].to_numpy()))
        assert np.maximum(*distances).min(axis=1).max() <= 0.005
