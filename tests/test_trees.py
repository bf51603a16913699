"""Test random forests and gradient boosting on synthetic flights with a nonlinear signal."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from flightlens.errors import TrainingDataError
from flightlens.models.boosting import (
    HOLDOUT_FRACTION,
    BoostedTrees,
    earliest_stopping_round,
)
from flightlens.models.forest import Forest
from flightlens.models.layout import with_feature_vector
from flightlens.models.logistic import LogisticModel
from flightlens.operators.sampling import stratified_sample_condition
from flightlens.session import GROUP_ROWS_KEY, overridden
from flightlens.storage.staging import stage
from tests.support import collect_column_by_id, pairwise_auc

FEATURES = ["dep_hour", "prcp", "noise", "constant"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return train and test flights that are mostly delayed on dry evenings and wet mornings."""
    rng = np.random.default_rng(6)
    num_rows = 4000
    flights_pdf = pd.DataFrame(
        {
            "flight_id": range(num_rows),
            "constant": 1.0,
            "noise": rng.integers(0, 5, num_rows),
        }
    )
    flights_pdf["dep_hour"], flights_pdf["prcp"] = rng.integers(
        0, 24, num_rows
    ), rng.integers(0, 2, num_rows)
    at_risk = (flights_pdf["dep_hour"] > 15) != (flights_pdf["prcp"] > 0)
    flights_pdf["delayed"] = (
        rng.random(num_rows) < np.where(at_risk, 0.7, 0.05)
    ).astype(int)
    df = stage(spark.createDataFrame(flights_pdf))
    return df.where("flight_id < 3000"), df.where("flight_id >= 3000")


@pytest.mark.parametrize(
    "fit", [partial(Forest.fit, trees=30), partial(BoostedTrees.fit, max_trees=6)]
)
def test_trees_learn_signal_and_reproduce_scores_after_reload_or_refit(
    spark, planted, tmp_path, fit
):
    train_df, test_df = planted
    model = fit(train_df, FEATURES)
    scores = collect_column_by_id(model.score(test_df.drop("delayed")), "score")
    assert 0 <= min(scores) and max(scores) <= 1
    assert pairwise_auc(collect_column_by_id(test_df, "delayed"), scores) > 0.8

    model.save(spark, str(tmp_path))
    assert collect_column_by_id(
        type(model).load(spark, str(tmp_path)).score(test_df), "score"
    ) == pytest.approx(scores, abs=1e-12)
    assert collect_column_by_id(
        fit(train_df.repartition(7), FEATURES).score(test_df), "score"
    ) == pytest.approx(scores, abs=1e-12)


@pytest.fixture(scope="module")
def repeated(spark):
    """Return flights with duplicate feature rows, a delay rate linear over eight hours and a 300-value feature."""
    rng = np.random.default_rng(7)
    flights_pdf = pd.DataFrame({"flight_id": range(24_000)})
    flights_pdf["dep_hour"], flights_pdf["route_freq"] = (
        flights_pdf["flight_id"] % 8,
        flights_pdf["flight_id"] % 600 // 2,
    )
    flights_pdf["delayed"] = (
        rng.random(len(flights_pdf)) < 0.05 + 0.07 * flights_pdf["dep_hour"]
    ).astype(int)
    return stage(spark.createDataFrame(flights_pdf)), flights_pdf


@pytest.mark.parametrize(
    "fit",
    [
        LogisticModel.fit,
        partial(Forest.fit, trees=5, depth=5),
        partial(BoostedTrees.fit, max_trees=2),
    ],
)
def test_fit_is_independent_of_group_row_limit(spark, repeated, fit):
    train_df = repeated[0]
    features = ["dep_hour", "route_freq"]
    with overridden(spark, {GROUP_ROWS_KEY: "1000"}):
        low_limit_model = fit(train_df, features)
    expected = collect_column_by_id(
        fit(train_df, features).score(train_df.where("flight_id < 600")), "score"
    )
    assert collect_column_by_id(
        low_limit_model.score(train_df.where("flight_id < 600")), "score"
    ) == pytest.approx(expected, abs=1e-9)


def test_forest_scores_match_class_balanced_delay_rates(spark, repeated):
    train_df, flights_pdf = repeated
    with overridden(spark, {GROUP_ROWS_KEY: "1000"}):
        forest = Forest.fit(train_df, ["dep_hour"], trees=20)
    rates = flights_pdf.groupby("dep_hour")["delayed"].mean()
    base_rate = flights_pdf["delayed"].mean()
    balanced_rates = (
        rates / base_rate / (rates / base_rate + (1 - rates) / (1 - base_rate))
    )
    assert collect_column_by_id(
        forest.score(train_df.where("flight_id < 8")), "score"
    ) == pytest.approx(balanced_rates.tolist(), abs=0.01)


def test_feature_importance_is_share_of_total_impurity_decrease(
    spark, planted, tmp_path
):
    forest = Forest.fit(planted[0], FEATURES, trees=10, depth=3)
    forest.save(spark, str(tmp_path))
    splits_df = (
        spark.read.parquet(f"{tmp_path}/grove-0/data")
        .select("nodeData.*")
        .where("leftChild >= 0")
    )
    impurity_decrease = dict(
        splits_df.groupBy("split.featureIndex")
        .agg(F.expr("sum(gain * impurityStats[0])"))
        .collect()
    )
    expected = {
        name: impurity_decrease.get(index, 0) / sum(impurity_decrease.values())
        for index, name in enumerate(FEATURES)
    }
    assert dict(
        forest.feature_importance(spark).drop("place").collect()
    ) == pytest.approx(expected)


def test_feature_importances_are_ranked_and_sum_to_one(spark, planted):
    forest = Forest.fit(planted[0], FEATURES, trees=30)
    importances = forest.feature_importance(spark).toPandas()
    assert forest.trees == 30
    assert importances["feature"].tolist()[:2] == ["constant", "noise"]
    assert importances["place"].tolist() == [1, 2, 3, 4]
    assert (importances["importance"][0], importances["importance"].sum()) == (
        0,
        pytest.approx(1),
    )


def test_regression_tree_on_binary_label_matches_classification_tree(planted):
    train_df = with_feature_vector(planted[0], FEATURES).withColumn(
        "weight", 1.0 + F.col("delayed")
    )
    options = {"labelCol": "delayed", "weightCol": "weight", "maxDepth": 2}
    classification_df = (
        DecisionTreeClassifier(**options).fit(train_df).transform(train_df)
    )
    regression_df = DecisionTreeRegressor(**options).fit(train_df).transform(train_df)
    expected = collect_column_by_id(
        classification_df.withColumn("score", vector_to_array("probability")[1]),
        "score",
    )
    assert collect_column_by_id(regression_df, "prediction") == pytest.approx(expected)


@pytest.mark.parametrize("fit", [LogisticModel.fit, Forest.fit, BoostedTrees.fit])
@pytest.mark.parametrize("condition", ["delayed = 0", "delayed = 1", "false"])
def test_training_requires_both_classes(planted, fit, condition):
    with pytest.raises(TrainingDataError, match="both delayed and on-time"):
        fit(planted[0].where(condition), FEATURES)


def test_early_stopping_triggers_ten_rounds_after_last_improvement_above_tolerance():
    assert (
        earliest_stopping_round([])
        == earliest_stopping_round([0.5] * 10)
        == earliest_stopping_round([0.5] * 30)
        == 11
    )
    assert earliest_stopping_round([0.5, 0.4, *[0.4 - 5e-8] * 20]) == 12
    assert earliest_stopping_round([0.5, *[0.6] * 9, 0.4, 0.6]) == 21
    assert earliest_stopping_round([0.5, *[0.6] * 10, 0.4]) == 11


def test_boosting_starts_from_prior_and_scales_each_tree_by_learning_rate(planted):
    train_df = planted[0]
    fit_pdf = train_df.where(
        ~stratified_sample_condition(train_df, HOLDOUT_FRACTION, "holdout")
    ).toPandas()
    rates = fit_pdf.groupby("prcp")["delayed"].mean()
    prior = np.mean(collect_column_by_id(train_df, "delayed"))
    probs = np.full(2, prior)
    for _ in range(2):
        probs = 1 / (
            1
            + (1 - probs)
            / probs
            * np.exp(-0.08 * (rates - probs) / (probs * (1 - probs)))
        )
    scored_df = BoostedTrees.fit(train_df, ["prcp"], max_trees=2).score(train_df)
    assert dict(
        scored_df.select("prcp", "score").distinct().collect()
    ) == pytest.approx(probs.to_dict())


def test_saved_model_matches_final_round_of_learning_curve(spark, planted, tmp_path):
    train_df = planted[0].where("flight_id < 300")
    BoostedTrees.fit(train_df, FEATURES, max_depth=2, learning_rate=0.8).save(
        spark, str(tmp_path)
    )
    model = BoostedTrees.load(spark, str(tmp_path))
    curve = model.learning_curve(spark).toPandas()
    assert curve["round_no"].tolist() == list(
        range(1, earliest_stopping_round(curve["holdout_loss"].tolist()) + 1)
    )
    assert curve.index[curve["is_best"]].tolist() == [curve["holdout_loss"].idxmin()]
    assert curve["train_loss"].is_monotonic_decreasing and model.trees.treeWeights == [
        0.8
    ] * len(curve)

    log_loss = -F.log(
        F.when(F.col("delayed") == 1, F.col("score")).otherwise(1 - F.col("score"))
    )
    grouped_by_holdout = model.score(train_df).groupBy(
        stratified_sample_condition(train_df, HOLDOUT_FRACTION, "holdout")
    )
    losses = dict(grouped_by_holdout.agg(F.avg(log_loss)).collect())
    assert curve[["train_loss", "holdout_loss"]].iloc[-1].tolist() == pytest.approx(
        [losses[False], losses[True]]
    )
