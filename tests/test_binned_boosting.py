"""Tests for histogram-based gradient boosting on synthetic flights, with MLlib's regression tree as a reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from flightlens.models import boosting
from flightlens.models.binning import fit_bin_edges
from flightlens.models.layout import with_feature_vector
from flightlens.models.trees import TreeEnsemble, find_best_splits
from flightlens.operators.sampling import stratified_sample_condition
from flightlens.storage.staging import stage
from tests.support import collect_column_by_id

FEATURES = ["dep_hour", "month", "prcp"]


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(8)
    flights_pdf = pd.DataFrame(
        rng.integers(0, [24, 12, 5], (3000, 3)), columns=FEATURES
    )
    is_delayed = (
        rng.random(len(flights_pdf))
        < flights_pdf["dep_hour"] / 60 + flights_pdf["prcp"] / 10
    )
    return stage(
        spark.createDataFrame(
            flights_pdf.assign(
                flight_id=flights_pdf.index, delayed=is_delayed.astype(int)
            )
        )
    )


def test_bin_edges_use_distinct_values_or_quantiles_by_cardinality(spark):
    flights_df = spark.range(100).selectExpr(
        "id AS many", "least(id, 2) AS few", "7 AS constant"
    )
    bin_edges = fit_bin_edges(flights_df, ["many", "few", "constant"], bins=4)
    assert [edges.tolist() for edges in bin_edges] == [
        [24.5, 49.5, 74.5],
        [0.5, 1.5],
        [],
    ]


def test_boosting_step_matches_hessian_weighted_regression_tree(spark, train):
    model = boosting.BoostedTrees.fit(train, FEATURES, max_trees=2, learning_rate=0.5)
    first_pred, second_pred = (
        TreeEnsemble([tree]).prediction(spark, FEATURES) for tree in model.trees.members
    )
    prob = 1 / (1 + F.exp(-model.prior - 0.5 * first_pred))
    df = train.where(
        ~stratified_sample_condition(train, boosting.HOLDOUT_FRACTION, "holdout")
    )
    df = df.withColumns({"second": second_pred, "curvature": prob * (1 - prob)})
    df = with_feature_vector(
        stage(df.withColumn("label", (F.col("delayed") - prob) / F.col("curvature"))),
        FEATURES,
    )
    tree = DecisionTreeRegressor(
        weightCol="curvature", maxDepth=7, minInstancesPerNode=20
    ).fit(df)
    assert collect_column_by_id(df, "second") == pytest.approx(
        collect_column_by_id(tree.transform(df), "prediction"), abs=1e-5
    )


def test_each_additional_tree_runs_one_job_per_level(spark, train):
    sc, job_counts = spark.sparkContext, []
    for num_trees in (1, 3):
        sc.setLocalProperty("spark.jobGroup.id", f"{num_trees} boosted trees")
        boosting.BoostedTrees.fit(train, FEATURES, max_trees=num_trees, max_depth=3)
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{num_trees} boosted trees"))
        )
    assert job_counts[1] - job_counts[0] == 2 * 3


def test_loaded_mllib_trees_match_mllib_predictions(spark, train, tmp_path):
    features_df = with_feature_vector(train, FEATURES)
    mllib_model = GBTRegressor(
        labelCol="delayed", maxIter=2, maxDepth=3, stepSize=1
    ).fit(features_df)
    mllib_model.save(f"{tmp_path}/trees")
    actual_df = train.withColumn(
        "prediction",
        TreeEnsemble.load(spark, f"{tmp_path}/trees").prediction(spark, FEATURES),
    )
    assert collect_column_by_id(actual_df, "prediction") == pytest.approx(
        collect_column_by_id(mllib_model.transform(features_df), "prediction")
    )


def test_histograms_stay_exact_when_bin_exceeds_rows_per_flush():
    num_rows = 3 * boosting._ROWS_PER_FLUSH + 5
    matrix = np.zeros((3, num_rows), np.uint8)
    matrix[0, :2], matrix[1], matrix[2, -1] = 1, 1, 1
    histograms = boosting._compute_histograms(
        [2], boosting.init_tree(), [0], (matrix, np.zeros(num_rows))
    )
    assert histograms.tolist() == np.outer([1, 0.25, 0.5], [num_rows - 3, 2]).tolist()


def test_model_is_independent_of_partitioning_and_block_size(train, monkeypatch):
    expected = boosting.BoostedTrees.fit(
        train, FEATURES, max_trees=2, max_depth=2
    ).trees.members
    monkeypatch.setattr(boosting, "training_tasks", lambda *_: 5)
    monkeypatch.setattr(boosting, "_SUMS_PER_REDUCER", 2)
    monkeypatch.setattr(boosting, "_ROWS_PER_BLOCK", 250)
    actual = boosting.BoostedTrees.fit(
        train, FEATURES, max_trees=2, max_depth=2
    ).trees.members
    assert [tree.tolist() for tree in actual] == [tree.tolist() for tree in expected]


def test_root_stats_aggregate_across_all_blocks():
    rng = np.random.default_rng(4)
    num_rows = 3 * boosting._ROWS_PER_FLUSH + 5
    matrix = rng.integers([[1], [9], [2], [2]], size=(4, num_rows)).astype(np.uint8)
    chunks = (
        np.split(values, [7, 40_000, 40_001], axis=-1)
        for values in (matrix, np.zeros(num_rows))
    )
    blocks = zip(*chunks)
    root_stats = boosting._compute_root_stats([1, 9], next(blocks), blocks)

    *features, labels, _ = matrix[:, matrix[-1] == 0]
    row_stats = (np.ones(len(labels)), np.full(len(labels), 0.25), labels - 0.5)
    expected = [
        np.concatenate(
            [np.bincount(feature_bins, stat) for feature_bins in features]
        ).tolist()
        for stat in row_stats
    ]
    assert root_stats[:, :-2].tolist() == expected
    assert root_stats[:2, -2:] == pytest.approx(
        np.outer([1, np.log(2)], np.bincount(matrix[-1]))
    )


def test_split_search_on_concatenated_histograms_matches_per_feature_search():
    rng = np.random.default_rng(5)
    bins_per_feature = [1, 40, 3, 17]
    num_leaves = 11
    num_rows = 900
    leaf_ids = np.append(
        rng.integers(num_leaves - 1, size=num_rows - 1), num_leaves - 1
    )
    row_stats = [
        np.ones(num_rows),
        rng.integers(1, 16, num_rows) / 64,
        rng.integers(-63, 64, num_rows) / 64,
    ]
    histograms = np.zeros((3, num_leaves, len(bins_per_feature), max(bins_per_feature)))
    for feature, num_bins in enumerate(bins_per_feature):
        np.add.at(
            histograms,
            (slice(None), leaf_ids, feature, rng.integers(num_bins, size=num_rows)),
            row_stats,
        )
    concatenated = np.concatenate(
        [
            histograms[:, :, feature, :num_bins]
            for feature, num_bins in enumerate(bins_per_feature)
        ],
        axis=-1,
    )
    expected = find_best_splits(
        histograms, np.indices((num_leaves, len(bins_per_feature)))[1], 20
    )
    assert (
        boosting._find_best_splits(bins_per_feature, concatenated, 20).tolist()
        == expected.tolist()
    )
