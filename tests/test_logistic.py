"""Compare the logistic regression jobs with an in-memory reference solver fitted on features computed by DuckDB."""

import numpy as np
import pandas as pd
import pytest

from flightlens.columns import ALL_FEATURES, BASELINE_FEATURES
from flightlens.models import grouped
from flightlens.models.bundle import ModelBundle
from flightlens.plans.comparisons import FEATURE_SETS
from flightlens.queries import features_sql, modelling, streams
from flightlens.queries.cleaning_sql import CLEAN_FLIGHTS
from flightlens.storage.files import read_json
from tests.support import (
    ReferenceLogisticRegression,
    average_precision,
    pairwise_auc,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


def load_feature_splits(data_dir, cutoff="2020-11-01"):
    """Return the train split, the test split and the names of the selected features."""
    sql = features_sql.WEATHER_FEATURES.replace("2020-11-01", cutoff)
    details_sql = f"(SELECT flight_id, flight_date, origin FROM ({CLEAN_FLIGHTS}))"
    flights = (
        run_sql(data_dir, f"FROM ({sql}) JOIN {details_sql} USING (flight_id)")
        .to_pandas()
        .dropna(axis="columns")
    )
    feature_cols = [name for name in ALL_FEATURES if name in flights]
    return (
        flights[flights["split"] == "train"],
        flights[flights["split"] == "test"],
        feature_cols,
    )


def approx_auc_metrics(model: ReferenceLogisticRegression, test: pd.DataFrame):
    scores = model.score(test)
    return pytest.approx(
        (
            pairwise_auc(test["delayed"], scores),
            average_precision(test["delayed"], scores),
        ),
        rel=1e-3,
    )


def test_coefficients_match_reference_solver(spark, data_dir, tmp_path):
    train, _, feature_cols = load_feature_splits(data_dir)
    result = modelling.fit_logistic(spark, str(data_dir), str(tmp_path)).toPandas()
    assert result["feature"].tolist() == [*feature_cols, "intercept"]
    np.testing.assert_allclose(
        result["coefficient"],
        ReferenceLogisticRegression(train, feature_cols).terms,
        atol=1e-3,
    )
    np.testing.assert_allclose(result["odds_ratio"], np.exp(result["coefficient"]))
    saved_model = ModelBundle.load(spark, f"{tmp_path}/models").classifiers["logreg"]
    assert [*saved_model.coefficients.values(), saved_model.intercept] == result[
        "coefficient"
    ].tolist()


def test_ablation(spark, data_dir):
    train, test, feature_cols = load_feature_splits(data_dir)
    results = {
        row["feature_set"]: row
        for row in modelling.feature_set_ablation(spark, str(data_dir)).collect()
    }
    assert [results[name]["features"] for name in FEATURE_SETS] == [8, 17, 26, 29]
    for name, row in results.items():
        model = ReferenceLogisticRegression(
            train,
            [feature for feature in FEATURE_SETS[name] if feature in feature_cols],
        )
        assert (row["n"], row["positives"]) == (len(test), test["delayed"].sum())
        assert (row["auc"], row["ap"]) == approx_auc_metrics(model, test)


def test_backtest(spark, data_dir):
    results = modelling.rolling_time_backtest(spark, str(data_dir)).collect()
    assert [row["cutoff"].month for row in results] == [9, 10, 11, 12]
    for cutoff, *counts, auc, ap in results:
        train, holdout, feature_cols = load_feature_splits(data_dir, cutoff.isoformat())
        test = holdout[
            holdout["flight_date"].map(lambda day: day.replace(day=1)) == cutoff
        ]
        assert counts == [len(train), len(test), test["delayed"].sum()]
        assert (auc, ap) == approx_auc_metrics(
            ReferenceLogisticRegression(train, feature_cols), test
        )


@pytest.mark.parametrize(
    "query, column",
    [
        (modelling.per_airline_models, "airline_code"),
        (modelling.per_origin_models, "origin"),
    ],
)
def test_models_per_group(spark, data_dir, tmp_path, query, column):
    train, test, feature_cols = load_feature_splits(data_dir)
    global_model = ReferenceLogisticRegression(train, feature_cols)
    results = query(spark, str(data_dir), str(tmp_path)).collect()
    assert {row[0] for row in results} == {*train[column], *test[column]}
    for group, train_count, test_count, *aucs in results:
        group_train, group_test = (
            train[train[column] == group],
            test[test[column] == group],
        )
        assert (train_count, test_count) == (len(group_train), len(group_test))
        if min(train_count, test_count) < 200:
            assert aucs == [None, None]
        else:
            expected = [
                pairwise_auc(group_test["delayed"], m.score(group_test))
                for m in (
                    ReferenceLogisticRegression(group_train, feature_cols),
                    global_model,
                )
            ]
            assert aucs == pytest.approx(expected, rel=1e-3)
    saved_model = ModelBundle.load(spark, f"{tmp_path}/models").classifiers["own"]
    assert (
        saved_model.models.frame.count()
        == sum(row["own_auc"] is not None for row in results)
        > 1
    )


def test_grouped_fit_converges_for_large_separable_and_tiny_groups(spark, monkeypatch):
    monkeypatch.setattr(grouped, "GROUPS_PER_BATCH", 2)
    rng = np.random.default_rng(5)
    group_keys = ["crowded"] * 5000 + ["separable"] * 300 + ["tiny"] * 2
    flights = pd.DataFrame(
        {
            "group": group_keys,
            "x": rng.standard_cauchy(len(group_keys)),
            "constant": 0.1,
        }
    )
    flights["copy"] = flights["x"] * 2
    noise = rng.normal(0, 2, len(group_keys)) * (flights["group"] == "crowded")
    flights["delayed"] = [*(flights["x"] + noise > 1).astype(int)[:-2], 0, 1]
    features = ["x", "copy", "constant"]
    df = spark.createDataFrame(flights).repartition(5)
    scored = grouped.GroupedLogistic.fit(df, features, "group").score(df).toPandas()
    for _, group_rows in scored.groupby("group"):
        np.testing.assert_allclose(
            group_rows["score"],
            ReferenceLogisticRegression(group_rows, features).score(group_rows),
            atol=1e-5,
        )


@pytest.fixture(scope="module")
def timetable(data_dir):
    """Return the reference model fitted on timetable features, and the features of the planned flights."""
    sql = f"""FROM ({features_sql.TIMETABLE_FEATURES})
        WHERE flight_id IN (SELECT flight_id FROM ({CLEAN_FLIGHTS}) WHERE flight_date < '2020-11-01')"""
    train = run_sql(data_dir, sql).to_pandas()
    planned_flights = (
        run_sql(data_dir, features_sql.PLANNED_FLIGHT_FEATURES)
        .to_pandas()
        .set_index("plan_id")
        .sort_index()
    )
    median = train["dep_hour"].median()
    return ReferenceLogisticRegression(
        train.fillna(median), BASELINE_FEATURES
    ), planned_flights.fillna(median)


@pytest.mark.parametrize(
    "query", [modelling.score_planned_flights, streams.stream_score_planned]
)
def test_planned_flights_are_scored_exactly_once(spark, data_dir, timetable, query):
    model, planned_flights = timetable
    result = query(spark, str(data_dir)).toPandas().sort_values("plan_id")
    assert result["plan_id"].tolist() == planned_flights.index.tolist()
    np.testing.assert_allclose(result["score"], model.score(planned_flights), rtol=1e-4)
    assert (result["predicted"] == (result["score"] > 0.5)).all()


def test_prediction_drivers_rank_features_by_odds_factor(spark, data_dir, timetable):
    model, planned_flights = timetable
    result = modelling.prediction_drivers(spark, str(data_dir)).toPandas()
    factors = result.pivot(index="plan_id", columns="feature", values="odds_factor")[
        model.features
    ]
    np.testing.assert_allclose(
        factors, np.exp(model.design(planned_flights) * model.terms)[:, :-1], rtol=1e-3
    )
    ranked = result.sort_values(
        ["plan_id", "odds_factor", "feature"], ascending=[True, False, True]
    )
    assert ranked["place"].tolist() == list(range(1, 9)) * len(planned_flights)


def test_sequence_model_beats_naive_baselines_on_held_out_legs(
    spark, data_dir, tmp_path
):
    legs = modelling.delay_sequence_model(
        spark, str(data_dir), str(tmp_path)
    ).toPandas()
    assert legs["flight_id"].is_unique and legs["leg_no"].min() == 2
    assert legs["flight_date"].min().isoformat() >= "2020-11-01"
    report = read_json(spark, f"{tmp_path}/report.json")
    rmse = report["rmse_minutes"]
    residuals = legs["predicted_arr_delay"] - legs["arr_delay_minutes"]
    assert rmse["model"] == pytest.approx(np.sqrt((residuals**2).mean()))
    assert rmse["model"] < min(rmse["training_mean"], rmse["previous_leg"])
    assert report["auc"] == pytest.approx(pairwise_auc(legs["delayed"], legs["score"]))
    assert report["auc"] > max(
        0.65, pairwise_auc(legs["delayed"], legs["previous_arr_delay"])
    )
