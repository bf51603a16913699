"""Test the tree model queries at full model size, using held-out AUC."""

import pytest

from flightlens.models.boosting import MAX_TREES, earliest_stopping_round
from flightlens.models.bundle import ModelBundle
from flightlens.queries import modelling

pytestmark = pytest.mark.slow


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def assert_auc_above(scores, min_auc):
    assert scores["flight_id"].is_unique and scores["score"].between(0, 1).all()
    assert (scores["predicted"] == (scores["score"] > 0.5)).all()
    ranks = scores["score"].rank()
    is_delayed = scores["delayed"] == 1
    assert (ranks[is_delayed].mean() - (is_delayed.sum() + 1) / 2) / (
        ~is_delayed
    ).sum() > min_auc


def test_forest_scores(spark, data_root, tmp_path):
    scores = modelling.forest_scores(spark, str(data_root / "sf0.1"), str(tmp_path))
    assert_auc_above(scores.toPandas(), 0.63)
    assert (
        ModelBundle.load(spark, f"{tmp_path}/models").classifiers["forest"].trees == 400
    )


def test_boosted_scores(spark, data_root):
    assert_auc_above(
        modelling.boosted_scores(spark, str(data_root / "sf0.1")).toPandas(), 0.65
    )


def test_both_forests_rank_dep_hour_above_is_weekend(spark, data_dir):
    result = (
        modelling.forest_feature_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert result["feature_set"].value_counts().to_dict() == {
        "weather": 29,
        "baseline": 8,
    }
    for _, importances in result.groupby("feature_set")["importance"]:
        assert (
            importances.sum() == pytest.approx(1)
            and importances["dep_hour"] > 3 * importances["is_weekend"]
        )
    weather_importances = result.loc[result["feature_set"] == "weather", "importance"]
    assert weather_importances["te_route"] > 3 * weather_importances["is_weekend"]


def test_early_stopping(spark, data_root):
    losses = modelling.boosting_early_stopping(
        spark, str(data_root / "sf0.001")
    ).toPandas()["holdout_loss"]
    assert len(losses) == min(earliest_stopping_round(losses.tolist()), MAX_TREES)


@pytest.mark.parametrize(
    "query, overall",
    [
        (modelling.baseline_experiment, "split = 'test'"),
        (modelling.weather_experiment, "rule = 'default'"),
        (modelling.time_split_experiment, "rule = 'default'"),
        (modelling.per_group_experiment, "group_name = 'all'"),
    ],
)
def test_all_experiment_models_beat_random_baseline(spark, data_dir, query, overall):
    assert query(spark, data_dir).where(overall).toPandas()["auc"].min() > 0.57
