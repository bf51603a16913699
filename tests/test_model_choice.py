"""Test score calibration and model comparison."""

import numpy as np
import pandas as pd
import pytest

from flightlens.evaluation.calibration import IsotonicMapping
from flightlens.evaluation.differences import auc_differences
from flightlens.models.boosting import BoostedTrees
from flightlens.operators.sampling import time_split
from flightlens.queries import evaluation
from flightlens.storage.formats import create_small_table
from tests.support import approx_rows, collect_column_by_id, rows, table

SCORES_SCHEMA = (
    "flight_id bigint, model string, split string, score double, label tinyint"
)


def test_isotonic_calibration_matches_min_max_formula_and_interpolates(
    spark, tmp_path, either_plan
):
    rng = np.random.default_rng(1)
    scores = rng.integers(5, 60, 300) / 64
    labels = (rng.random(300) < scores).astype(int)
    knots = np.unique(scores)
    fitted = [
        max(
            min(labels[(low <= scores) & (scores <= high)].mean() for high in knots[i:])
            for low in knots[: i + 1]
        )
        for i in range(len(knots))
    ]
    calibration_rows = [
        (0, "m", "test", score, label)
        for score, label in zip(scores.tolist(), labels.tolist())
    ]
    IsotonicMapping.fit(
        create_small_table(
            spark, [*calibration_rows, (0, "one", "test", 1.0, 1)], SCORES_SCHEMA
        )
    ).save(str(tmp_path))

    input_scores = [("m", step / 256) for step in range(257)] + [
        ("one", 0.0),
        ("one", 1.0),
        ("unfitted", 0.5),
    ]
    df = create_small_table(
        spark,
        [(n, model, "test", score, 0) for n, (model, score) in enumerate(input_scores)],
        SCORES_SCHEMA,
    )
    actual = collect_column_by_id(
        IsotonicMapping.load(spark, str(tmp_path)).transform(df), "probability"
    )
    assert actual == pytest.approx(
        [*np.interp(np.arange(257) / 256, knots, fitted), 1.0, 1.0, None]
    )


def test_mean_calibrated_probability_equals_delay_rate(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = evaluation.recalibrate_scores(spark, data_dir).toPandas()
    means = (
        result[~result["held_out"]]
        .groupby(["model", "split"])[["probability", "label"]]
        .mean()
    )
    assert len(result) == evaluation.label_scores(spark, data_dir).count()
    assert means["probability"].tolist() == pytest.approx(means["label"].tolist())


def test_auc_differences_match_pairwise_reference(spark, either_plan):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 80)
    scores = {
        "B": (rng.integers(0, 4, 80) + 2 * labels) / 8,
        "a": rng.integers(0, 8, 80) / 8,
    }
    score_rows = [
        (n, model, "test", float(model_scores[n]), int(labels[n]))
        for model, model_scores in scores.items()
        for n in range(80)
    ]
    score_rows += [
        (99, "a", "test", 0.5, 1),
        (100, "a", "train", 0.2, 1),
        (100, "B", "train", 0.2, 1),
    ]
    score_rows += [
        (n, model, "small", n / 999, n % 2) for n in (200, 201, 202) for model in "xy"
    ]
    concordance = [
        (np.sign(model_scores[labels == 1][:, None] - model_scores[labels == 0]) + 1)
        / 2
        for model_scores in scores.values()
    ]
    placement_diffs = [
        (concordance[0] - concordance[1]).mean(axis=axis) for axis in (0, 1)
    ]
    std_error = float(
        np.sqrt(sum(diff.var(ddof=1) / len(diff) for diff in placement_diffs))
    )
    assert rows(
        auc_differences(create_small_table(spark, score_rows, SCORES_SCHEMA))
    ) == approx_rows(
        ("small", "x", "y", 3, 1, 0.5, 0.5, None, None),
        (
            "test",
            "B",
            "a",
            80,
            labels.sum(),
            concordance[0].mean(),
            concordance[1].mean(),
            std_error,
            True,
        ),
        ("train", "B", "a", 1, 1, None, None, None, None),
    )
