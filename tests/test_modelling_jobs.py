"""Test the orchestration of the modelling jobs on synthetic tables."""

from threading import Barrier

import pytest

from flightlens.functions.flights import LabelRule
from flightlens.models.forest import BASELINE_TREES, WEATHER_TREES, Forest
from flightlens.operators.sampling import stratified_split, time_split
from flightlens.plans.training import FeatureTable
from flightlens.queries import inputs, modelling
from flightlens.storage.staging import stage
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import rows

LABEL_RULE = LabelRule(15, inclusive=True)


class StopBeforeTraining(Exception):
    """Raised to abort an experiment just before training and expose its feature table."""


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return str(
        write_tables(generate_edge_case_tables(), tmp_path_factory.mktemp("tables"))
    )


def test_forests_train_concurrently_and_map_to_correct_feature_sets(
    spark, data_dir, monkeypatch
):
    barrier = Barrier(2)
    original_fit = Forest.fit
    features_by_num_trees = {}

    def fit_small_forest(train, features, trees):
        features_by_num_trees[trees] = sorted(features)
        barrier.wait(30)
        return original_fit(train, features, trees=2, depth=2)

    monkeypatch.setattr(Forest, "fit", fit_small_forest)
    result = modelling.forest_feature_importance(spark, data_dir).toPandas()
    expected = {
        "baseline": features_by_num_trees[BASELINE_TREES],
        "weather": features_by_num_trees[WEATHER_TREES],
    }
    assert result.groupby("feature_set")["feature"].apply(sorted).to_dict() == expected


@pytest.fixture(scope="module")
def enriched(spark, data_dir):
    return inputs.load_enriched_flights(spark, data_dir, LABEL_RULE)


@pytest.fixture(scope="module")
def stratified(enriched):
    return FeatureTable.build(stratified_split(enriched))
